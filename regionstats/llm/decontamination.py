"""Search of benchmark passages in documents with the Wu-Manber algorithm on words.

A passage is a run of ``WINDOW`` consecutive words of a benchmark item (or the
whole item if it is shorter). For every passage length there is a shift table
over blocks of two words: it says how far the search may jump ahead because no
passage can end sooner. Where the shift is zero, the hash of the last block
selects the passages to test, and these are compared word by word.

The search runs over many stretches of text at a time, each with a cursor of its
own. A large benchmark is searched in parts of bounded size, one after another
over the same rows, so no limit is set on its number of items.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.llm.memory import frees_memory
from regionstats.llm.tables import documents, read_table
from regionstats.llm.words import LETTER_WORDS, Words, combine, word_batches

WINDOW = 10
SHIFT_BITS = 18
STRETCH = 256
PART_WORDS = 2_000_000


class Passages(NamedTuple):
    """Passages of one length, sorted by the hash of their last block.

    ``owner[i]`` is the place in ``items`` of the item that has passage ``i``.
    """

    words: np.ndarray
    suffix: np.ndarray
    owner: np.ndarray
    shift: np.ndarray


def _block(hashes: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    return combine([hashes[ends - k] for k in range(size - 1, -1, -1)])


def _tables(texts: list[str], window: int) -> list[Passages]:
    """Search tables for all passages of the items, a table for each length."""
    by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for w in word_batches(pa.array(texts, pa.string()), LETTER_WORDS):
        for i, (a, b) in enumerate(zip(w.bounds[:-1], w.bounds[1:], strict=True)):
            if b > a:
                n = min(window, b - a)
                rows = np.lib.stride_tricks.sliding_window_view(w.hashes[a:b], n)
                by_length.setdefault(int(n), []).append((rows, np.full(len(rows), w.first_row + i)))
    tables = []
    for n, found in sorted(by_length.items()):
        words, owner = (np.concatenate(x) for x in zip(*found, strict=True))
        size = min(2, n)
        shift = np.full(1 << SHIFT_BITS, n - size + 1, dtype=np.int16)
        for end in range(size - 1, n):
            block = combine([words[:, end - k] for k in range(size - 1, -1, -1)])
            np.minimum.at(shift, (block >> np.uint64(64 - SHIFT_BITS)).astype(np.int64), n - 1 - end)
        order = np.argsort(block, kind="stable")
        tables.append(Passages(words[order], block[order], owner[order], shift))
    return tables


def _occurrences(w: Words, p: Passages) -> tuple[np.ndarray, np.ndarray]:
    """``(end, passage)`` of every occurrence; ``end`` is the place of its last word in ``w.hashes``."""
    n = p.words.shape[1]
    size = min(2, n)
    sizes = np.maximum(np.diff(w.bounds) - n + 1, 0)
    stretches = -(-sizes // STRETCH)
    nth = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    at = np.repeat(w.bounds[:-1], stretches) + n - 1 + nth * STRETCH
    stop = np.minimum(at + STRETCH, np.repeat(w.bounds[1:], stretches))
    hits = []
    while len(at):
        block = _block(w.hashes, at, size)
        jump = p.shift[(block >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)]
        hits.append(at[jump == 0])
        at = at + np.maximum(jump, 1)
        live = at < stop
        at, stop = at[live], stop[live]
    ends = np.concatenate(hits) if hits else at
    block = _block(w.hashes, ends, size)
    first, last = np.searchsorted(p.suffix, block, "left"), np.searchsorted(p.suffix, block, "right")
    found = [(ends[:0], ends[:0])]
    step = 0
    while len(ends := ends[(live := first + step < last)]):
        first, last = first[live], last[live]
        tested = first + step
        same = np.ones(len(ends), dtype=bool)
        for k in range(n):
            same &= w.hashes[ends - k] == p.words[tested, n - 1 - k]
        found.append((ends[same], tested[same]))
        step += 1
    ends, which = (np.concatenate(x) for x in zip(*found, strict=True))
    return ends, which


def _searcher(shared: Broadcast) -> Callable[[Column], Column]:
    """Spans of hit words in a text, and the ids of the items found, for one part of the benchmark."""

    @frees_memory
    def search(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, tables = shared.value
        for texts in parts:
            spans, found = ([[] for _ in range(len(texts))] for _ in range(2))
            for w in word_batches(texts, LETTER_WORDS):
                for p in tables:
                    ends, which = _occurrences(w, p)
                    if len(ends):
                        n = p.words.shape[1]
                        row = np.searchsorted(w.bounds, ends, side="right") - 1
                        for r in np.unique(row):
                            own = row == r
                            last = np.unique(ends[own]) - w.bounds[r]
                            spans[w.first_row + r] += np.stack((last - n + 1, last), 1).ravel().tolist()
                            items = names[np.unique(p.owner[which[own]])].tolist()
                            found[w.first_row + r] += [item for item in items if item is not None]
            yield pa.StructArray.from_arrays(
                [pa.array(spans, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.string()))], ["spans", "items"])

    return F.arrow_udf(search, "spans array<long>, items array<string>")


def search_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                 part_words: int = PART_WORDS) -> DataFrame:
    """``docs`` with two more columns: ``_spans``, places of hit words, and ``_items``, ids of items found.

    ``_spans`` holds first and last places of runs of hit words in turn. Words are runs of
    ASCII letters and digits and of all characters beyond ASCII, in lower case. Items
    without words are not searched; those without an id mark words, but add nothing to ``_items``.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string")).dropna(subset="text")
    parts = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // (6 * part_words)) or 1
    found = []
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        names = np.array([r.item for r in rows], dtype=object)
        shared = docs.sparkSession.sparkContext.broadcast((names, _tables([r.text for r in rows], window)))

        found.append(_searcher(shared)(F.col("text").cast("string")))
    return docs.withColumn("_found", F.array(*found)).withColumns(
        {"_spans": F.flatten("_found.spans"), "_items": F.flatten("_found.items")}).drop("_found")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """What every document shares with the benchmark.

    ``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)``: words of the document,
    those inside a passage of an item, items with a passage in it, SHA-256 of their ids
    (sorted as text, joined by commas) and whether any word was hit. A null or empty text has
    no words. Rows that repeat an id are reported one by one.
    """
    place = 1

    @frees_memory
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = np.concatenate([np.diff(w.bounds) for w in word_batches(batch.column(place), LETTER_WORDS)]
                                     or [np.zeros(0, np.int64)])
            hit, count, digest = [], [], []
            for spans, items in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                total, reached = 0, -1
                for a, b in sorted(zip(spans[::2], spans[1::2], strict=True)):
                    total += max(b - max(a - 1, reached), 0)
                    reached = max(reached, b)
                names = sorted(set(items))
                hit.append(total)
                count.append(len(names))
                digest.append(hashlib.sha256(",".join(names).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(hit, pa.int64()), pa.array(count, pa.int64()),
                 pa.array(digest), pa.array([h > 0 for h in hit])],
                names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return search_items(rows, benchmark, window).mapInArrow(
        report, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark, with their columns."""
    found = search_items(docs.select(F.struct("*").alias("row"), "text"), benchmark)
    return found.filter(F.size("_spans") == 0).select("row.*")


def contamination_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    return contamination(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
