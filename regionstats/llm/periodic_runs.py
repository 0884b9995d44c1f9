"""Stretches of text that repeat with a fixed period, found by block convolution.

A run of period q that lasts at least four periods holds, at the scale with blocks of B <= q < 2B
words, two neighbouring blocks that occur again q words later. For every block the sums of squared
differences to all places from B to 2B words on are a convolution. It is computed exactly, with
integers modulo a prime, by a number-theoretic transform; where a sum is zero, the block occurs
again. The distances found are then extended to whole runs by comparing words.

Only blocks whose words all occur again soon enough are transformed, and distances that are
multiples of a shorter period already found are passed over. Work and memory grow with the words
of a text times the logarithm of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionstats.llm.memory import frees_memory
from regionstats.llm.words import SPACED_WORDS, combine, word_batches

#: 15 * 2**27 + 1 has transforms of up to 2**27 numbers; 31 generates all its residues.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
LEAST_PERIODS = 4
LEAST_WORDS = 6
TRANSFORMED_AT_ONCE = 1 << 18

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, dtype=np.int64)
    while len(powers) < half:
        powers = np.concatenate((powers, powers * pow(root, len(powers), PRIME) % PRIME))
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """The transform of every row, in bit-reversed order."""
    shape, half = rows.shape, rows.shape[1] // 2
    while half:
        parts = rows.reshape(len(rows), -1, 2, half)
        a, b = parts[:, :, 0], parts[:, :, 1]
        rows = np.stack(((a + b) % PRIME, (a - b) % PRIME * _roots(half, False) % PRIME), axis=2).reshape(shape)
        half //= 2
    return rows


def _untransform(rows: np.ndarray) -> np.ndarray:
    """The rows of which ``rows`` are the transforms."""
    shape, half = rows.shape, 1
    while half < shape[1]:
        parts = rows.reshape(len(rows), -1, 2, half)
        a, b = parts[:, :, 0], parts[:, :, 1] * _roots(half, True) % PRIME
        rows = np.stack(((a + b) % PRIME, (a - b) % PRIME), axis=2).reshape(shape)
        half *= 2
    return rows * pow(shape[1], -1, PRIME) % PRIME


def occurrences(ids: np.ndarray, squares: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(block, distance)`` where a block of ``size`` words occurs again ``size`` to ``2 * size - 1`` words later.

    ``squares`` are running sums of squared ids; both arrays go on ``3 * size`` places beyond the last block.
    """
    begin = blocks[:, None] * size
    pattern = np.zeros((len(blocks), 2 * size), dtype=np.int64)
    pattern[:, -np.arange(size) % (2 * size)] = ids[begin + np.arange(size)]
    later = ids[begin + size + np.arange(2 * size)]
    products = _untransform(_transform(pattern) * _transform(later) % PRIME)[:, :size]
    own = squares[begin + size] - squares[begin]
    place = begin + size + np.arange(size)
    which, shift = np.nonzero((own + squares[place + size] - squares[place] - 2 * products) % PRIME == 0)
    return blocks[which], shift + size


def _extend(ids: np.ndarray, low: int, high: int, distance: int) -> Iterator[tuple[int, int, int]]:
    """Runs of period ``distance`` whose words from ``low`` to ``high`` equal those ``distance`` later."""
    differ = low + np.flatnonzero(ids[low:high] != ids[low + distance:high + distance])
    edges = np.concatenate(([low - 1], differ, [high]))
    equal = np.diff(edges) - 1
    least = max((LEAST_PERIODS - 1) * distance, LEAST_WORDS - distance)
    for i in np.flatnonzero(equal >= least):
        yield int(edges[i]) + 1, int(equal[i]) + distance, distance


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """``(start, length, period)`` of all runs in a sequence of words, by start and period.

    A run has the least period possible, lasts ``LEAST_PERIODS`` periods and ``LEAST_WORDS`` words or more and
    can't be extended. ``longest`` is the greatest length that a run can have, all words by default.
    """
    count, longest = len(words), min(longest or len(words), len(words))
    runs: set[tuple[int, int, int]] = set()
    if longest < LEAST_WORDS:
        return np.zeros((0, 3), dtype=np.int64)
    _, ids = np.unique(words, return_inverse=True)
    order = np.argsort(ids, kind="stable")
    again = np.full(count, count, dtype=np.int64)
    same = np.flatnonzero(np.diff(ids[order]) == 0)
    again[order[same]] = order[same + 1] - order[same]
    # ids from 1 up, then zeros, which equal no word
    ids = np.concatenate((ids + 1, np.zeros(longest + 4, dtype=np.int64)))
    squares = np.concatenate(([0], np.cumsum(ids * ids % PRIME)))
    reach = np.zeros(count, dtype=np.int64)
    size = 1
    while LEAST_PERIODS * size <= longest:
        near = again[:count // size * size].reshape(-1, size).max(axis=1) < 2 * size
        # where a run found before covers all distances, they are multiples of its period
        near &= reach[:len(near) * size:size] < (np.arange(len(near)) + 3) * size - 1
        near[1:-1] &= near[:-2] | near[2:]
        blocks = np.flatnonzero(near)
        found = [(blocks[:0], blocks[:0])]
        at_once = max(TRANSFORMED_AT_ONCE // (2 * size), 1)
        for i in range(0, len(blocks), at_once):
            block, distance = occurrences(ids, squares, blocks[i:i + at_once], size)
            new = reach[block * size] < (block + 1) * size + distance
            found.append((block[new], distance[new]))
        block, distance = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((block, distance))
        block, distance = block[order], distance[order]
        first = np.flatnonzero((np.diff(distance, prepend=-1) != 0) | (np.diff(block, prepend=-2) != 1))
        last = np.append(first[1:], len(block)) - 1
        here = set()
        for a, b in zip(first[last > first], last[last > first], strict=True):
            d = int(distance[a])
            here.update(_extend(ids, max(int(block[a]) - 1, 0) * size, min((int(block[b]) + 2) * size, count - d), d))
        for start, length, _ in here:
            reach[start] = max(reach[start], start + length)
        reach = np.maximum.accumulate(reach)
        runs |= here
        size *= 2
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), dtype=np.int64).reshape(-1, 3)


def _without_repeats(w, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of the texts without the ``dropped`` words, one space between the others."""
    kept = np.flatnonzero(~dropped)
    row = np.searchsorted(w.bounds, kept, side="right") - 1
    data, edge = w.data.copy(), np.zeros(len(w.data) + 1, dtype=np.int8)
    edge[w.starts[kept]] += 1
    edge[w.ends[kept]] -= 1
    used = np.cumsum(edge[:-1], dtype=np.int8) > 0
    gaps = w.ends[kept[:-1]][row[:-1] == row[1:]]
    data[gaps], used[gaps] = 0x20, True
    # the last byte of a row's last kept word ends its text
    ends = np.concatenate(([0], np.cumsum(used)))
    filled = np.searchsorted(row, np.arange(len(w.bounds) - 1), side="right")
    return np.concatenate(([0], np.where(filled > 0, ends[w.ends[kept[filled - 1]]] if len(kept) else 0, 0))), data[used]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space. ``runs`` holds the stretches that repeat a
    period at least four times over at least six words, by start and period. ``collapsed`` is the text without the
    words that repeat: of every run its first period stays; words are joined by one space. A null text or
    one without words has no runs and an empty ``collapsed``. Rows that repeat an id are treated one by one.
    """

    @frees_memory
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in word_batches(batch.column(1), SPACED_WORDS, lower=False):
                sizes = np.diff(w.bounds)
                row = np.repeat(np.arange(len(sizes)), sizes)
                # words of different texts never count as equal
                runs = find_runs(combine([row.astype(np.uint64), w.hashes]), int(sizes.max(initial=0)))
                start, length, period = runs.T
                change = np.zeros(len(row) + 1, dtype=np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                offsets, data = _without_repeats(w, np.cumsum(change[:-1]) > 0)
                owner = np.searchsorted(w.bounds, start, side="right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(x) for x in (start - w.bounds[owner], length, period)], ["start", "length", "period"])
                texts = pa.LargeStringArray.from_buffers(
                    len(sizes), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(w.first_row, len(sizes)),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(start, w.bounds), pa.int32()), spans),
                     texts.cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(search, f"doc_id long, runs {RUNS}, collapsed string")


def _most_repeated(runs: Column) -> Column:
    """The run with the greatest length for its period; of several the first, then that of the least period."""

    def compare(a: Column, b: Column) -> Column:
        left, right = a.length * b.period, b.length * a.period
        return (F.when(left != right, F.when(left > right, -1).otherwise(1))
                .when(a.start != b.start, F.when(a.start < b.start, -1).otherwise(1))
                .otherwise(F.signum(a.period - b.period).cast("int")))

    return F.get(F.array_sort(runs, compare), F.lit(0))


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its most repeated one, and SHA-256 of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), _most_repeated(F.col("runs")).alias("run"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "run.start", "run.length", "run.period",
                        F.expr("run.length * 1000 div run.period").alias("exponent_milli"), "runs_sha256",
                        "collapsed_sha256")
