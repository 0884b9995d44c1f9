"""Alignment of two tokenizers over the same texts, by the places where tokens end.

The ends of both token lists are sorted byte offsets. Each end of the shorter list is sought in the longer
one by galloping: steps that double, then binary search within the last step.
Ends found in both lists cut the text into groups; the ranks of two neighbouring ends give the tokens of the
other list that overlap the token between them.

No token of either tokenizer goes on over a space that follows a letter, so texts are cut there, and every
distinct piece of a slice of texts is encoded and aligned once.

Links are counted over the whole corpus without broadcasting the counts, which may be large: every slice
sends its distinct pairs of ids to be counted and gets their counts back. A frequent pair is one row for each
slice.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionstats.llm.memory import frees_memory
from regionstats.llm.tables import documents
from regionstats.llm.words import column_buffers
from regionstats.session import Workspace

SLICE_BYTES = 2 << 20
#: Bytes that end a character which is not white space, if the byte before is none of ``SPACE_MIDDLES``.
_SOLID = np.ones(256, dtype=bool)
_SOLID[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = False
#: The bytes before the last one of all white space beyond ASCII.
SPACE_MIDDLES = (0xC2, 0x9A, 0x80, 0x81)


def gallop(values: np.ndarray, into: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For every value, the first place from ``start`` on where ``into``, which ascends, is not less.

    Steps from ``start`` double until they pass the value; binary search goes on within the last step. All values
    take their steps together. The last place of ``into`` is the last answer.
    """
    low, high, step = start.copy(), start.copy(), 1
    live = np.flatnonzero(into[high] < values)
    while len(live):
        low[live] = high[live] + 1
        high[live] = np.minimum(high[live] + step, len(into) - 1)
        live = live[into[high[live]] < values[live]]
        step *= 2
    live = np.flatnonzero(low < high)
    while len(live):
        middle = (low[live] + high[live]) // 2
        less = into[middle] < values[live]
        low[live[less]], high[live[~less]] = middle[less] + 1, middle[~less]
        live = live[low[live] < high[live]]
    return low


class Strings(NamedTuple):
    """Byte strings by number."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, strings: list[bytes]) -> Strings:
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        return cls(np.frombuffer(b"".join(strings), np.uint8), np.cumsum(sizes) - sizes, sizes)

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        """The bytes of those strings, one after another."""
        sizes = self.sizes[numbers]
        return self.data[np.arange(sizes.sum()) + np.repeat(self.starts[numbers] - (np.cumsum(sizes) - sizes), sizes)]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``bounds``."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])


class Tokens(NamedTuple):
    """Token ids of some pieces of text: piece ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    strings: Strings

    @classmethod
    def of(cls, lists: list[list[int]], strings: Strings) -> Tokens:
        bounds = np.concatenate(([0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))))
        return cls(np.fromiter(chain.from_iterable(lists), np.int64, int(bounds[-1])), bounds, strings)

    def give_back(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether the tokens of each piece have its bytes."""
        sizes = _sums(self.strings.sizes[self.ids], self.bounds)
        same = sizes == np.diff(offsets)
        differ = self.strings.joined(self.ids[np.repeat(same, np.diff(self.bounds))]) != data[np.repeat(same, np.diff(offsets))]
        same[np.repeat(np.flatnonzero(same), sizes[same])[differ]] = False
        return same

    def without(self, bad: np.ndarray) -> Tokens:
        """The same with no tokens in the ``bad`` pieces."""
        n = np.diff(self.bounds)
        return Tokens(self.ids[~np.repeat(bad, n)], np.concatenate(([0], np.cumsum(np.where(bad, 0, n)))), self.strings)


class Aligned(NamedTuple):
    """Links of overlapping tokens and ends of groups, for pieces of text in turn.

    Piece ``i`` has ``pairs[bounds[i]:bounds[i + 1]]``, each ``a << 32 | b``, ``n_groups[i]`` and ``groups[i]``.
    """

    pairs: np.ndarray
    bounds: np.ndarray
    n_groups: np.ndarray
    groups: list[bytes]


@lru_cache(maxsize=1)
def _numbers(size: int) -> Strings:
    """Numbers below ``size`` as text, with a comma."""
    return Strings.of([b"%d," % i for i in range(size)])


def align(a: Tokens, b: Tokens) -> Aligned:
    """Align two token lists of the same pieces of text by the places where their tokens end.

    In ``groups`` each group ends with a semicolon.
    """
    short, long = (b, a) if len(a.ids) > len(b.ids) else (a, b)
    ends, all_ends = (np.cumsum(x.strings.sizes[x.ids]) for x in (short, long))
    rank = gallop(ends, all_ends, np.repeat(long.bounds[:-1], np.diff(short.bounds)))
    common = all_ends[rank] == ends if len(ends) else np.zeros(0, dtype=bool)

    first = np.concatenate(([0], (rank + common)[:-1]))[:len(rank)]
    n = rank - first + 1
    i = np.repeat(np.arange(len(rank)), n)
    k = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
    i, k = (k, i) if short is b else (i, k)

    group = np.cumsum(common) - common
    all_groups = np.searchsorted(rank[common], np.arange(len(long.ids)))
    group_a, group_b = (all_groups, group) if short is b else (group, all_groups)
    side = np.concatenate((2 * group_a, 2 * group_b + 1))
    order = np.argsort(side, kind="stable")
    numbers, side = np.concatenate((a.ids, b.ids))[order], side[order]
    names = _numbers(max(len(a.strings.sizes), len(b.strings.sizes)))
    text, ends = names.joined(numbers), np.cumsum(names.sizes[numbers])
    last = np.flatnonzero(np.diff(side, append=-1))
    text[ends[last] - 1] = np.where(side[last] % 2, ord(";"), ord("|"))
    cuts = np.concatenate(([0], ends))[a.bounds + b.bounds].tolist()
    text = text.tobytes()
    return Aligned(a.ids[i] << 32 | b.ids[k], np.concatenate(([0], np.cumsum(n)))[short.bounds],
                   _sums(common, short.bounds), [text[x:y] for x, y in pairwise(cuts)])


class Tokenizers:
    """A byte-level tokenizer (A) and a sentencepiece one (B) with the bytes of each of their tokens."""

    def __init__(self, byte_level_json: str, pieces_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
        # byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = {chr(x): x for x in printable}
        letters |= {chr(0x100 + i): x for i, x in enumerate(x for x in range(256) if x not in letters.values())}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.strings_a = Strings.of([bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode()
                                     for name in names])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.strings_b = Strings.of([bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p)
                                     else p.replace("▁", " ").encode() for p in pieces])
        self.space = self.b.piece_to_id("▁")

    def encode(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Both tokenizers' ids of texts that start with a space."""
        a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        # the tokenizer adds the first space by itself, but none to an empty text
        b = [ids or [self.space] for ids in self.b.encode([t[1:] for t in texts], num_threads=1)]
        return Tokens.of(a, self.strings_a), Tokens.of(b, self.strings_b)


@lru_cache(maxsize=1)
def _tokenizers(byte_level_json: str, pieces_model: bytes) -> Tokenizers:
    """One pair for each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizers(byte_level_json, pieces_model)


def cut_texts(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Cut every text, after a space put before it, at spaces that follow something other than white space.

    Returns the place of every text's first piece (and the end) and the pieces. Null and empty texts have none.
    """
    texts = pc.if_else(pc.equal(pc.fill_null(texts, ""), ""), "", pc.binary_join_element_wise(" ", texts, ""))
    offsets, raw = column_buffers(texts)
    data, offsets = raw[offsets[0]:offsets[-1]], offsets - offsets[0]
    cut = data == 0x20
    cut[1:] &= _SOLID[data[:-1]]
    cut[2:] &= (data[1:-1] < 0x80) | ~np.isin(data[:-2], SPACE_MIDDLES)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
    return np.searchsorted(starts, offsets), pieces.dictionary_encode()


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def _merged(owner: np.ndarray, item: np.ndarray, times: np.ndarray, items: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``(owner, item)`` in order, with their summed ``times``."""
    keys, at = np.unique(owner * items + item, return_inverse=True)
    return keys // items, keys % items, np.bincount(at, times, len(keys)).astype(np.int64)


DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups string, places array<int>, times array<int>"
SCHEMA = f"slice long, doc_id long, {DOCUMENT}, place int, pair long, n_docs long"


def _describe(ids: pa.Array, texts: pa.Array, number: int, tokenizers: Tokenizers, hashed: bool) -> Iterator[pa.RecordBatch]:
    """Rows of a slice: one for each document, then one for each distinct pair of linked ids."""
    bounds, coded = cut_texts(texts)
    code, rows = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), len(texts)
    a, b = tokenizers.encode(coded.dictionary.to_pylist())
    offsets, data = column_buffers(coded.dictionary)
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    bad = ~(a.give_back(data, offsets) & b.give_back(data, offsets))
    a, b = a.without(bad), b.without(bad)
    known = align(a, b)
    whole = _sums(bad[code], bounds) == 0
    sizes = np.diff(known.bounds)
    counts = [np.where(whole, _sums(n[code], bounds), 0)
              for n in (np.diff(a.bounds), np.diff(b.bounds), known.n_groups, sizes)]
    strings, groups = np.array(known.groups, dtype=object), []
    for ok, first, end in zip(whole.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        text = b"".join(strings[code[first:end]])[:-1] if ok else b""
        groups.append(hashlib.sha256(text).hexdigest() if hashed and text else text.decode())

    # links of each document: distinct pieces first, then the pairs in them
    owner = np.repeat(np.arange(rows), np.diff(bounds))
    good = whole[owner]
    owner, piece, times = _merged(owner[good], code[good], np.ones(int(good.sum())), len(sizes) or 1)
    pairs, slot = np.unique(known.pairs, return_inverse=True)
    n = sizes[piece]
    first = known.bounds[piece] - (np.cumsum(n) - n)
    owner, place, times = _merged(np.repeat(owner, n), slot[np.arange(n.sum()) + np.repeat(first, n)],
                                  np.repeat(times, n), len(pairs) or 1)
    ends = np.searchsorted(owner, np.arange(rows + 1))
    n_docs = np.bincount(place, minlength=len(pairs))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(rows, number)), ids, *map(pa.array, counts), pa.array(groups, pa.string()),
         _lists(place, ends), _lists(times, ends), pa.nulls(rows, pa.int32()), *[pa.nulls(rows, pa.int64())] * 2],
        names=_NAMES)
    used = np.flatnonzero(n_docs)
    blank = [pa.nulls(len(used), t) for t in (*[pa.int64()] * 5, pa.string(), *[pa.list_(pa.int32())] * 2)]
    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), number)), *blank, pa.array(used, pa.int32()),
                                      pa.array(pairs[used]), pa.array(n_docs[used])], names=_NAMES)


_NAMES = [field.split()[0] for field in SCHEMA.split(", ")]


def align_tokens(docs: DataFrame, byte_level_file: str, pieces_file: str, hashed: bool = False) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for every row of ``docs``.

    Texts are encoded after a space, without special tokens, by a byte-level tokenizer (A) and a sentencepiece
    one (B). ``groups`` lists the ids between two common ends as ``a1,a2|b1;a3|b2,b3``, or its SHA-256 if ``hashed``.
    ``n_links`` counts pairs of overlapping tokens. The count of a pair of ids is the number of rows that hold it
    linked: ``count_sum`` sums it over the links, ``n_best`` counts links whose count is the highest of their A id.
    A null or empty text, or one whose tokens don't give back its bytes, has zeros and an empty ``groups``.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))

    @frees_memory
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, number = _tokenizers(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum(np.diff(column_buffers(batch.column(1))[0]))
            row = 0
            while row < batch.num_rows:
                before = ends[row - 1] if row else 0
                stop = min(int(np.searchsorted(ends, before + SLICE_BYTES)) + 1, batch.num_rows)
                part = batch.slice(row, stop - row)
                yield from _describe(part.column(0), part.column(1), number, tokenizers, hashed)
                row, number = stop, number + 1

    work = Workspace(spark, "token_alignment")
    rows = work.save(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                     .mapInArrow(describe, SCHEMA), "rows")
    pairs = rows.filter("place IS NOT NULL").select("slice", "place", "pair", "n_docs")
    counts = pairs.groupBy("pair").agg(F.sum("n_docs").alias("count"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = counts.select("pair", "count", (F.col("count") == F.max("count").over(same_a)).alias("best"))
    values = pairs.select("slice", "place", "pair").join(counts, "pair").select("slice", "place", "count", "best")

    def add(left: pa.Table, right: pa.Table) -> pa.Table:
        place = right.column("place").to_numpy()
        count, best = np.zeros((2, int(place.max(initial=-1)) + 1), dtype=np.int64)
        count[place], best[place] = right.column("count").to_numpy(), right.column("best").to_numpy()
        lists = left.column("places").combine_chunks()
        places, times = lists.flatten().to_numpy(), left.column("times").combine_chunks().flatten().to_numpy()
        bounds = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
        kept = left.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        return (kept.append_column("n_best", pa.array(_sums(best[places] * times, bounds)))
                .append_column("count_sum", pa.array(_sums(count[places] * times, bounds)))
                .append_column("groups", left.column("groups")))

    texts = rows.filter("place IS NULL").select(F.col("slice").alias("owner"), "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups",
                                                "places", "times")
    return work.finish(texts.groupBy("owner").cogroup(values.groupBy("slice")).applyInArrow(
        add, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"))


def token_alignment_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers overlap in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(documents(spark, tables_dir), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model",
                        hashed=True).withColumnRenamed("groups", "groups_sha256")
