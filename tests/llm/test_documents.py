"""Operators on documents against plain Python versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionstats.llm import decontamination, language, licences, mixing, ngram_join, quality, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node int, gram string"
TOKENIZER = f"{os.environ.get('TOKENIZER_DIR', '')}/word_bpe_49k.json"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rnd = random.Random(3)
    vocabulary = ["Wald", "river", "stone", "été", "blue", "to", "of", "and", "ñandú", "x1", "light,"]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(40):
        words = [rnd.choice(vocabulary) + rnd.choice(["", "", str(rnd.randrange(50))]) for _ in range(rnd.choice([1, 2, 3, 60, 120]))]
        rows.append((i * 10, " ".join(words)))
        for copy in range(rnd.choice([0, 0, 1, 4])):
            changed = list(words)
            for _ in range(copy):
                changed[rnd.randrange(len(changed))] = f"new{rnd.randrange(999)}"
            rows.append((i * 10 + copy + 1, "\t".join(changed).upper() if copy == 1 else " ".join(changed)))
    return [*rows, (900, None), (901, ""), (902, " \n "), (903, "one"), (904, "One"), (905, "long " * 30_000),
            (906, "<|endoftext|> <|ENDOFTEXT|> it's 12.5…"), (907, "same text here"), (907, "same text here"), (None, "no id at all")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None, None, 1, "g") for i, t in made_up_texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_groups(rows, width=3, percent=90):
    """Set sizes and least reachable ids by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + width]) for i in range(max(len(w) - width + 1, 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (i, _) in zip(group, rows, strict=True):
        if i is not None:
            least[g] = min(least.get(g, i), i)
    return sorted((-1 if i is None else i, len(s), least.get(g, -1)) for g, s, (i, _) in zip(group, sets, rows, strict=True))


def test_ngram_join_equals_all_pairs(docs, empty):
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_shingles, -1 if r.component_id is None else r.component_id)
                 for r in ngram_join.similar_documents(docs).collect())
    assert got == sorted((i, n, c) for i, n, c in plain_groups(made_up_texts()))
    assert ngram_join.similar_documents(empty).collect() == []


def test_one_document_of_each_group_stays(docs):
    """Near copies here share 80% of their five-word n-grams."""
    kept = ngram_join.one_of_each_group(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    groups = plain_groups(made_up_texts(), 5, 80)
    assert groups != plain_groups(made_up_texts(), 5, 90)
    assert set(ids) - {None} == {i for i, _, c in groups if i == c and i >= 0}
    assert ids.count(907) == 1


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_token_files_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer

    from regionstats.session import Workspace

    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = sorted(((-1 if i is None else i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])
                  for i, t in made_up_texts())
    index = token_files.write_token_files(docs, TOKENIZER, Workspace(spark, "test"))
    got = sorted((r.start, -1 if r.doc_id is None else r.doc_id, list(r.ids)) for r in token_files.read_token_files(index).collect())
    assert [(i, ids) for _, i, ids in got] == want
    assert [s for s, _, _ in got] == [sum(len(ids) for _, ids in want[:k]) for k in range(len(want))]
    sums = sorted((r.start, r.n_tokens, r.ids_crc32) for r in token_files.record_digests(index).collect())
    assert [c for _, _, c in sums] == [zlib.crc32(np.array(ids, "<u4").tobytes()) for _, ids in want]
    assert token_files.token_records(empty, TOKENIZER).collect() == []


def test_damaged_record_is_noticed(tmp_path):
    import pyarrow as pa

    data = bytearray(token_files.frame(b"12345678"))
    (tmp_path / "good").write_bytes(data)
    data[14] ^= 1
    (tmp_path / "bad").write_bytes(data)
    assert token_files.read_record(pa.OSFile(str(tmp_path / "good")), 0) == b"12345678"
    with pytest.raises(ValueError, match="damaged record data"):
        token_files.read_record(pa.OSFile(str(tmp_path / "bad")), 0)


def test_near_copies_go_by_row_not_by_id(spark):
    a, unique = (" ".join(f"{x}{i}" for i in range(30)) for x in "au")
    rows = [(1, a), (5, a), (5, unique), (None, a), (None, unique + " more"), (None, "alone"), (8, "b c"), (8, "b c"), (9, None), (9, "")]
    kept = ngram_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, a), (5, unique), (None, "alone"), (8, "b c"), (9, None), (9, "")], key=str)


@pytest.mark.parametrize("part_words", [2_000_000, 20])
def test_benchmark_search_equals_brute_force(spark, docs, empty, part_words):
    texts = [t for _, t in made_up_texts() if t]
    long = max((t for t in texts if len(t) < 5000), key=len).split()
    items = [(1, " ".join(long[5:30])), (2, " ".join(long[20:29])), (3, "one"), (4, None), (5, "..."), (10, " ".join(long[5:30])),
             (None, long[0]), (6, "long long")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple, set] = {}
    for i, t in items:
        w = split(t)
        for k in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).update([] if i is None else [str(i)])
    want = []
    for i, t in made_up_texts():
        w, hit, found = split(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if (own := windows.get(tuple(w[k:k + n]))) is not None:
                    hit.update(range(k, k + n))
                    found |= own
        want.append((-1 if i is None else i, len(w), len(hit), len(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    marked = decontamination.search_items(docs.select("doc_id", "text"), benchmark, part_words=part_words)
    assert sorted((-1 if r.doc_id is None else r.doc_id, len(set(r._items))) for r in marked.collect()) == sorted(
        (i, n) for i, _, _, n in want)
    if part_words > 20:
        report = decontamination.contamination(docs, benchmark).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_hit, r.n_items) for r in report) == sorted(want)
        both = next(r for r in report if r.n_items > 1)
        assert both.items_sha256 == hashlib.sha256(b"1,10,2").hexdigest() and both.contaminated
        clean = {r.items_sha256 for r in report if not r.contaminated}
        assert clean == {hashlib.sha256(b"").hexdigest()}
        assert decontamination.contamination(empty, benchmark).collect() == []
        assert decontamination.without_contaminated(docs, benchmark).columns == docs.columns
        unnamed = benchmark.filter("item_id is null")
        assert decontamination.without_contaminated(docs, unnamed).filter(F.lower("text").contains(long[0].lower() + " ")).isEmpty()


def test_mix_keeps_all_and_meets_the_limit(spark, empty):
    rows = [(i, f"w {i} " * (1 + i % 5), None, "large" if i % 10 else ("small" if i % 20 else None), None, 1, "g") for i in range(4000)]
    rows.append((None, None, None, "tiny", None, 1, "g"))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(docs, repetitions=3.0, block_tokens=500).collect()
    assert {r.doc_id for r in got} == {r[0] for r in rows}
    tokens = lambda r: max(len((r.text or "").split()), 1)
    total = sum(map(tokens, got))
    for source in ("large", "small", None):
        own = [r for r in got if r.source == source]
        once = sum(tokens(r) for r in own if r._epoch == 0)
        assert once == sum(max(len((t or "").split()), 1) for _, t, _, s, *_ in rows if s == source)
        assert sum(map(tokens, own)) <= 3 * once + 10
        assert sum(map(tokens, own)) / total == pytest.approx(own[0]._weight, rel=0.03)
    assert max(r._block for r in got) == pytest.approx(total / 500, abs=2)
    assert mixing.mix_sources(empty).collect() == []


def test_files_of_a_mix_keep_its_order(spark, tmp_path):
    """Also with input columns named like those of the mix."""
    rows = [(i, f"w{i} b c", "ab"[i % 9 == 0], "x", 7) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _weight string, _block int")
    mixing.mixed(docs).write.parquet(str(tmp_path / "mix"))
    written = spark.read.parquet(str(tmp_path / "mix"))
    assert written.columns == docs.columns
    records = token_files.token_records(written, TOKENIZER, order=F.struct("_metadata.file_name", "_metadata.row_index"))
    ids = [r.doc_id for r in records.orderBy("start").collect()]
    want = mixing.mix_sources(docs.drop("_weight", "_block")).orderBy("_block", "_place")
    assert ids == [r.doc_id for r in want.collect()] and ids != sorted(ids)


def test_entropy_target(spark):
    rows = [(i, "a b c", None, "ab"[i % 8 == 0], None, 1, "g") for i in range(800)]
    got = {r.source: r._weight for r in mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), entropy=0.6).collect()}
    assert -sum(w * np.log(w) for w in got.values()) == pytest.approx(0.6, abs=1e-4)


def test_licence_notices(spark, docs, empty):
    filler = " ".join(f"word{i}" for i in range(50))
    rows = [(1, f"{filler}\nReleased under the MIT License.\n{filler}"), (2, "licensed UNDER cc by-nc 4.0"), (3, f"{filler} MIT License"),
            (4, filler + " Licensed under the Apache License, Version 2.0. " + filler + " released under the MIT license"), (5, None), (6, "a b")]
    got = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence, r.first_word, r.containment) for r in got) == [
        (1, "MIT", 50, 1.0), (2, "CC-BY-NC-4.0", 0, 1.0), (4, "Apache-2.0", 50, 1.0), (4, "MIT", 108, 1.0)]
    assert licences.licence_notices(empty).collect() == []


def test_each_licence_is_told_from_the_others(spark):
    notices = [(name, text) for name, texts in licences.TEMPLATES.items() for text in texts]
    notices += [("All-Rights-Reserved", "All rights reserved."), ("CC0-1.0", "CC0 1.0 Universal"),
                ("LGPL", "you can redistribute it under the terms of the GNU Lesser General Public License as published by the "
                         "Free Software Foundation; either version 2.1"),
                ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."), ("AGPL", "Licensed under the GNU Affero General Public License v3"),
                ("Unlicense", "This is free and unencumbered software released into the public domain.")]
    filler = " ".join(f"word{i}" for i in range(21))
    rows = [(2 * i + k, f"{filler} {text} {filler}" if k else text) for i, (_, text) in enumerate(notices) for k in (0, 1)]
    got = licences.licence_notices(spark.createDataFrame([*rows, (-1, "all rights"), (-2, "reserved all rights")], "doc_id long, text string"))
    assert sorted((r.doc_id, r.licence) for r in got.collect()) == [(i, notices[i // 2][0]) for i, _ in rows]


def test_licence_bands_retrieve_all_that_plain_search_finds(spark):
    """Notices with words changed, cut off or repeated in short texts, against containment computed for all templates."""
    rnd = random.Random(11)
    templates = [(name, re.findall("[a-z0-9]+", text.lower())) for name, texts in licences.TEMPLATES.items() for text in texts]

    def runs(words: list[str], width: int) -> set[tuple[str, ...]]:
        return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}

    rows, want = [], {}
    for i in range(400):
        words = [f"w{rnd.randrange(99)}" for _ in range(rnd.randrange(20))] + list(rnd.choice(templates)[1]) + ["end"] * rnd.randrange(9)
        if rnd.random() < 0.5:
            words[rnd.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
        for name, template in templates:
            width = min(len(template), 5)
            share = len(runs(template, width) & runs(words, width)) / len(runs(template, width))
            if share >= 0.8:
                want[i, name] = max(share, want.get((i, name), 0))
    got = {(r.doc_id, r.licence): r.containment for r in licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(want) > 200 and got == want


def test_licence_notices_far_into_long_texts(spark):
    filler = " ".join(f"word{i}" for i in range(40_000))
    text = f"{filler} released under the MIT license {filler}"
    docs = spark.createDataFrame([(1, text), (1, text), (2, filler)], "doc_id long, text string")
    assert [tuple(r) for r in licences.licence_notices(docs).collect()] == [(1, "MIT", 1, 40_000, 1.0)]
    assert licences.licence_notices(docs, {"none": ["?"]}).collect() == []


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_languages_of_held_out_documents(spark, data_root, docs):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = language.predict_languages(table).join(table.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null").collect()
    assert len(got) > 200 and np.mean([r.lang == r.lang_pred for r in got]) >= 0.97
    odd = {r.doc_id: r for r in language.predict_languages(docs).collect()}
    assert odd[900].lang_pred == odd[901].lang_pred == "und" and odd[900].score == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_languages_of_long_and_unlabelled_texts(spark):
    texts = {"en": "the river and the stone were blue in the light of the morning ", "de": "der Wald und das Haus waren nicht weit von hier "}
    rows = [(i, texts[lang] * (500 if lang == "de" else 5), lang) for i in range(40) for lang in [("en", "de")[i % 2]]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(r.lang_pred == ("en", "de")[r.doc_id % 2] for r in language.predict_languages(labelled).collect())
    rest = spark.createDataFrame([(100, None, None), (101, "12 + 3", None), (102, "один", None)], labelled.schema)
    for docs in (labelled.withColumn("lang", F.lit(None).cast("string")), labelled.filter("lang = 'de'"), labelled):
        kept = language.in_a_known_language(docs.unionByName(rest))
        assert sorted(r.doc_id for r in kept.collect()) == sorted([r.doc_id for r in docs.collect()] + [102])


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_languages_of_many_scripts(spark):
    """Sentences made up for the test; the last word of each is left to tell them apart."""
    texts = {"hi": "यह एक छोटी कहानी है। लड़का नदी के पास रहता था।", "th": "นี่คือเรื่องสั้น เด็กชายอาศัยอยู่ใกล้แม่น้ำ", "zh": "这是一个很短的故事。男孩住在河边，每天都去学校。",
             "ja": "これは短い話です。少年は川の近くに住んでいました。", "ta": "இது ஒரு சிறிய கதை. சிறுவன் ஆற்றின் அருகே வாழ்ந்தான்.", "ru": "Это короткая история. Мальчик жил у реки.",
             "en": "This is a short story. The boy lived near the river."}
    rows = [(i, text[i % 5:], lang) for i, (lang, text) in enumerate(sorted(texts.items()) * 12)]
    got = language.predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {i: lang for i, _, lang in rows}


def test_quality_learns_from_long_texts(spark):
    rows = [(i, ("a calm and clear account of the river " if i % 2 else "buy now cheap pills click here ") * 1500) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int")
    assert all(r.predicted == r.doc_id % 2 for r in quality.predict_quality(docs, labels).collect())


def test_lattice_sums_all_segmentations():
    pieces = language.piece_table(["a", "b", "ab", "▁", "▁a"])
    rng = np.random.default_rng(1)
    scores = rng.random((len(pieces.hashes) + language.BLOCKS, 2))
    x = language.lattice(["ab", "ba", "q"], pieces)
    by_text = {}
    for text in ("a", "b", "ab", "▁", "▁a"):
        one = language.piece_table([text]).hashes[0]
        by_text[text] = scores[np.flatnonzero(pieces.hashes == one)[0]]
    s = by_text
    want = [s["▁"] * s["a"] * s["b"] + s["▁a"] * s["b"] + s["▁"] * s["ab"], s["▁"] * s["b"] * s["a"], s["▁"] * scores[len(pieces.hashes)]]
    assert np.allclose(language._forward(x, scores)[np.arange(3), x.size], want)


def test_quality_of_held_out_documents(spark, data_root, docs):
    tables = [spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels")]
    got = quality.predict_quality(*tables).join(tables[1], "doc_id").filter("held_out").collect()
    assert len(got) > 500 and np.mean([r.quality == r.predicted for r in got]) >= 0.97
    odd = quality.predict_quality(docs, tables[1].limit(0)).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
