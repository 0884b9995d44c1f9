"""Word hashing over whole Arrow string columns.

Texts are cut into words by a table of byte classes and every word becomes one
64-bit hash, computed for many documents at a time with numpy. All characters
above U+007F are made of bytes from 0x80 up, so a class of bytes decides the
same way as the class of characters it stands for.

``word_batches`` walks a column in slices of about a megabyte of text, which
keeps memory bounded whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 20
LONG_WORD = 256

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def _byte_class(separators: list[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[separators] = False
    return table


#: Everything but the space and the control characters from tab to carriage return.
SPACED_WORDS = _byte_class([0x20, *range(0x09, 0x0E)])
#: ASCII letters in lower case.
ASCII_LETTERS = _byte_class([b for b in range(256) if not 0x61 <= b <= 0x7A])
#: ASCII letters in lower case and every character beyond ASCII.
WIDE_LETTERS = _byte_class([b for b in range(0x80) if not 0x61 <= b <= 0x7A])
#: ASCII letters and digits and every character beyond ASCII.
LETTER_WORDS = _byte_class([b for b in range(0x80) if not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of consecutive rows: row ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``.

    ``starts`` and ``ends`` are byte positions in ``data``, the text as it was hashed.
    """

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * _M1
    h = (h ^ (h >> np.uint64(27))) * _M2
    return h ^ (h >> np.uint64(31))


def combine(columns: list[np.ndarray]) -> np.ndarray:
    """One hash per row from several hashes, sensitive to their order."""
    out = columns[0]
    for c in columns[1:]:
        out = mix(out * _GOLDEN + c)
    return out


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of every span, eight at a time. ``data`` has eight spare bytes at its end."""
    lanes = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=data.data, strides=(1,))
    size = ends - starts
    out = size.astype(np.uint64)
    long_words = np.flatnonzero(size > LONG_WORD)
    live = None
    at = 0
    while True:
        if at == 0:
            left, s = size, starts
        else:
            live = np.flatnonzero(size > at) if live is None else live[size[live] > at]
            if len(long_words):
                live = live[size[live] <= LONG_WORD]
            if not len(live):
                break
            left, s = size[live] - at, starts[live] + at
        lane = lanes[s] & _TAIL[np.minimum(left, 8)]
        if at == 0:
            out = mix(out * _GOLDEN + lane)
        else:
            out[live] = mix(out[live] * _GOLDEN + lane)
        at += 8
    for i in long_words:
        out[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].data)
    return out


def column_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and bytes of a string column; nulls are empty."""
    if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
        kind = np.int32
    else:
        column, kind = column.cast(pa.large_string()), np.int64
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type)
                                  or pa.types.is_large_string(column.type) else b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    off = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return off.astype(np.int64), raw


def word_batches(column: pa.Array, word_bytes: np.ndarray = SPACED_WORDS,
                 slice_bytes: int = SLICE_BYTES, split_after: np.ndarray | None = None,
                 whole: tuple[bytes, ...] = (), lower: bool = True) -> Iterator[Words]:
    """Hash the words of a string column, a slice of rows at a time and in lower case unless told otherwise.

    With ``split_after``, a class of bytes, words are also cut between a byte of it and an
    ASCII byte outside it. A slice that holds one of ``whole`` is neither cut so nor lower-cased.

    A slice ends with the row that takes it past ``slice_bytes``, so a very
    long text forms a slice of its own together with the few rows before it.
    """
    offsets, raw = column_buffers(column)
    rows, row = len(column), 0
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="left"))
        stop = min(max(stop, row + 1), rows)
        lo, hi = offsets[row], offsets[stop]
        data = np.zeros(hi - lo + 8, dtype=np.uint8)
        plain = not lower or any(x in raw[lo:hi].tobytes() for x in whole)
        data[:hi - lo] = raw[lo:hi] if plain else _LOWER[raw[lo:hi]]
        inside = word_bytes[data[:hi - lo]]
        local = offsets[row:stop + 1] - lo
        cut = np.zeros(hi - lo + 1, dtype=bool)
        cut[local] = True
        cut[1:-1] |= inside[1:] != inside[:-1]
        if split_after is not None and not plain:
            member = split_after[data[:hi - lo]]
            cut[1:-1] |= member[:-1] & ~member[1:] & (data[1:hi - lo] < 0x80)
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        keep = inside[starts] if len(starts) else np.zeros(0, dtype=bool)
        starts, ends = starts[keep], ends[keep]
        hashes = _hash_spans(data, starts, ends) if len(starts) else np.zeros(0, dtype=np.uint64)
        yield Words(row, np.searchsorted(starts, local), hashes, data, starts, ends)
        row = stop


class HashSlots:
    """Numbers 64-bit keys in the order they come: a dictionary held in sorted arrays.

    Recent keys are merged into a small level first and from there into a large one.
    """

    def __init__(self):
        self.count = 0
        self._levels = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))] * 2

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key, or -1 where it is not known yet."""
        out = np.full(len(keys), -1, dtype=np.int64)
        for known, slot in self._levels:
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                out = np.where(known[at] == keys, slot[at], out)
        return out

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Number new, distinct keys."""
        slots = np.arange(self.count, self.count + len(keys))
        self.count += len(keys)
        self._merge(1, keys, slots)
        if len(self._levels[1][0]) > 100_000:
            self._merge(0, *self._levels[1])
            self._levels[1] = (keys[:0], slots[:0])
        return slots

    def _merge(self, level: int, keys: np.ndarray, slots: np.ndarray) -> None:
        keys, slots = (np.concatenate(x) for x in zip(self._levels[level], (keys, slots), strict=True))
        order = np.argsort(keys, kind="stable")
        self._levels[level] = (keys[order], slots[order])


def spelled(w: Words, places: np.ndarray) -> list[str]:
    """The words at ``places`` as text."""
    raw = w.data.tobytes()
    return [raw[a:b].decode("utf-8", "replace")
            for a, b in zip(w.starts[places].tolist(), w.ends[places].tolist(), strict=True)]
