"""Exact copies, repeated stretches and token alignment against plain Python versions on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from bisect import bisect_left
from collections import Counter

import duckdb
import numpy as np
import pytest

from regionstats.llm import exact_copies, periodic_runs, token_alignment

SCHEMA = "doc_id long, text string, keep_id string, runs string, place int, n_a string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def rows_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, 1, None) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


# ------------------------------------------------------------------ exact copies

def copied_texts() -> list[tuple[int | None, str | None]]:
    rnd = random.Random(5)
    long = "".join(rnd.choice("ab c") for _ in range(9000))
    texts = [None, "", " ", "\n\t", "x", "x ", "x" * 64, "x" * 65, "x" * 512, " x", long, long + "d", long[:-1],
             long.replace(" ", "\n"), "é", "é", "a b", "a b", "a\x1cb", *["shared by many"] * 50]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    return [*rows, (7, "again"), (7, "again"), (7, "another text"), (None, "again"), (None, "no id"), (None, "no id")]


def test_exact_copies_equal_plain_grouping(spark, empty):
    rows = copied_texts()
    groups: dict[str, list[int | None]] = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = Counter()
    for ids in groups.values():
        keep = min((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids)) for i in ids)
    for first_digit in (1, 64):
        got = exact_copies.exact_copies(rows_of(spark, rows), first_digit)
        assert got.columns == ["doc_id", "runs", "place", "n_a", "keep_id", "group_size", "kept"]
        found = got.collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == want
        stay = [r for r in found if r.kept]
        assert len(stay) == len(groups) and all(r.doc_id == r.keep_id for r in stay)
    assert exact_copies.exact_copies(empty).collect() == []


def test_exact_copies_equal_their_sql(spark, data_root):
    tables = f"{data_root}/sf0.001"
    want = duckdb.sql(exact_copies.EXACT_COPIES_SQL.replace("FROM documents", f"FROM '{tables}/documents.parquet'"))
    got = exact_copies.exact_copies_from_tables(spark, tables)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())


# ------------------------------------------------------------------ repeated stretches

def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run by comparing all words at all distances, the least period first."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repeating_texts(count: int) -> list[tuple[int, str | None]]:
    rnd = random.Random(11)
    rows: list[tuple[int, str | None]] = [(-1, None), (-2, ""), (-3, " \n "), (-4, "one"), (-5, "a " * 6), (-6, "ha  ha\nha ha ha"),
                                          (-7, "été " * 9 + "x"), (-8, "y" * 300), (-8, "to be " * 3000)]
    for i in range(count):
        words: list[str] = []
        for _ in range(rnd.randrange(1, 6)):
            period = [rnd.choice(["a", "b", "A", "long-word"]) for _ in range(rnd.randrange(1, 15))]
            words += period * rnd.choice([1, 1, 3, 4, 6]) + period[:rnd.randrange(len(period))]
        rows.append((i, rnd.choice(["", " "]) + rnd.choice([" ", "\t\n"]).join(words)))
    return rows


def test_runs_equal_plain_search(spark, empty):
    rows = repeating_texts(400)
    got = {(r.doc_id, len(r.runs), r.collapsed): [tuple(x) for x in r.runs]
           for r in periodic_runs.collapse_runs(rows_of(spark, rows)).collect()}
    assert sum(map(len, got.values())) > 300
    want = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        want[i, len(runs), " ".join(w for k, w in enumerate(words) if k not in gone)] = runs
    assert got == want
    assert periodic_runs.run_report(empty).collect() == []


def test_report_names_the_most_repeated_run(spark):
    text = " ".join(["a b"] * 4 + ["x"] + ["c"] * 6 + ["y"] + ["d"] * 6)
    row = periodic_runs.run_report(rows_of(spark, [(1, text), (2, None)])).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 9, 6, 1, 6000)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,8,2\n9,6,1\n16,6,1\n").hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"a b x c y d").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(row[1]) == (2, 0, None, None, None, None, nothing, nothing)


def test_a_block_is_found_where_it_occurs_again():
    ids = np.array([5, 6, 1, 5, 6, 2, 5, 6, 0, 0, 0, 0, 0, 0])
    squares = np.concatenate(([0], np.cumsum(ids * ids)))
    block, distance = periodic_runs.occurrences(ids, squares, np.array([0]), 2)
    assert list(zip(block.tolist(), distance.tolist(), strict=True)) == [(0, 3)]


# ------------------------------------------------------------------ token alignment

def test_galloping_gives_ranks():
    rnd = random.Random(2)
    for _ in range(300):
        long = sorted(rnd.sample(range(400), rnd.randrange(1, 200)))
        short = sorted(rnd.sample(range(long[-1] + 1), min(rnd.randrange(1, 9), long[-1] + 1)))
        ranks = [bisect_left(long, x) for x in short]
        start = [rnd.randrange(rank + 1) for rank in ranks]
        assert token_alignment.gallop(*map(np.array, (short, long, start))).tolist() == ranks


def mixed_texts() -> list[tuple[int | None, str | None]]:
    texts = [None, "", " ", "  ", "a", "trailing ", "trailing  ", "  leading", "Two  spaces\n\nlines \t tabs", "unbelievably 12345 don't",
             "<|endoftext|> <s>x</s> <0x0A>", "an odd   space  here 　x", "already ▁ marked", "été für das Öl”, ja",
             "日本語のテキスト です。", "नमस्ते दुनिया", "zero\x00byte \x1f x", "😀 é \u0085 y", "Привет мир",
             "word " * 300, "q" * 2000, "same text here", "same text here"]
    return [*enumerate(texts), (3, "an id again"), (None, "no id at all")]


def plain_alignment(rows):
    """Whole texts encoded at once; all token pairs of a document compared by their byte ranges."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    found = []
    for _, text in rows:
        if not text:
            found.append(None)
            continue
        enc = a.encode(" " + text, add_special_tokens=False)
        whole = (" " + text).encode()
        ends_a, at = [], 0
        for name in enc.tokens:
            at += len(name)
            ends_a.append(at)
        assert decoders.ByteLevel().decode(enc.tokens) == " " + text
        ids_b, ends_b, joined = b.encode(text), [], b""
        for i in ids_b:
            p = b.id_to_piece(i)
            joined += bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
            ends_b.append(len(joined))
        if joined != whole:
            found.append(None)
            continue
        links = [(enc.ids[i], ids_b[k]) for i in range(len(enc.ids)) for k in range(len(ids_b))
                 if max([0, *ends_a][i], [0, *ends_b][k]) < min(ends_a[i], ends_b[k])]
        groups, i, k = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, enc.ids[i:x])) + "|" + ",".join(map(str, ids_b[k:y])))
            i, k = x, y
        found.append((len(enc.ids), len(ids_b), groups, links))
    counts = Counter(pair for f in found if f for pair in set(f[3]))
    best: dict[int, int] = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return [(i, f[0], f[1], len(f[2]), len(f[3]), sum(counts[p] == best[p[0]] for p in f[3]),
             sum(counts[p] for p in f[3]), ";".join(f[2])) if f else (i, 0, 0, 0, 0, 0, 0, "")
            for (i, _), f in zip(rows, found, strict=True)]


def test_alignment_equals_comparing_all_tokens(spark, empty):
    files = (f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model")
    rows = mixed_texts()
    want = Counter(plain_alignment(rows))
    got = token_alignment.align_tokens(rows_of(spark, rows), *files).collect()
    assert Counter(map(tuple, got)) == want
    hashed = token_alignment.align_tokens(rows_of(spark, rows), *files, hashed=True).collect()
    assert (Counter(r.groups for r in hashed)
            == Counter(r.groups and hashlib.sha256(r.groups.encode()).hexdigest() for r in got))
    assert token_alignment.align_tokens(empty, *files).collect() == []
