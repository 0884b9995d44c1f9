"""Token ids of documents in binary record files with an offset index.

A record is framed like this, all numbers little-endian:

    length of the data   8 bytes
    masked CRC-32 of the length field   4 bytes
    data: the ids, 2 bytes each when the vocabulary allows it, else 4
    masked CRC-32 of the data   4 bytes

The mask rotates the checksum and adds a constant, so that data which itself
holds checksums does not check itself. The index is a Parquet table with the
file, offset and global token position of every record: readers can take the
records in any order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionstats.llm.files import new_file, open_input, open_output
from regionstats.llm.tables import documents
from regionstats.llm.words import ASCII_LETTERS, HashSlots, spelled, word_batches
from regionstats.session import Workspace

END_ID = 2
CACHED_PIECES = 2_000_000


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    size = struct.pack("<Q", len(data))
    return b"".join((size, struct.pack("<I", masked_crc(size)), data, struct.pack("<I", masked_crc(data))))


def read_record(file: pa.NativeFile, offset: int) -> bytes:
    """The data of the record at ``offset``; raises ValueError if a checksum differs."""
    file.seek(offset)
    head = file.read(12)
    size, crc = struct.unpack("<QI", head) if len(head) == 12 else (0, -1)
    if crc != masked_crc(head[:8]):
        raise ValueError(f"damaged record length at offset {offset}")
    body = file.read(size + 4)
    if len(body) != size + 4 or struct.unpack("<I", body[size:])[0] != masked_crc(body[:size]):
        raise ValueError(f"damaged record data at offset {offset}")
    return body[:size]


class WordEncoder:
    """Encodes texts with a tokenizer that ignores case, drops white space and ends a token where letters end.

    The ids of a text are then those of its pieces in turn, so every distinct piece is
    encoded once and kept, up to ``CACHED_PIECES`` of them. The ids are the same as those
    of the whole text. Texts with a special token written out are cut at white space only.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = tuple(t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values())
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._clear()

    def _clear(self) -> None:
        self.slots = HashSlots()
        self.ids, self.begin = np.zeros(0, self.dtype), np.zeros(1, np.int64)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> np.ndarray:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        self.begin = np.concatenate((self.begin, self.begin[-1] + np.cumsum(size)))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), self.dtype, int(size.sum()))))
        return self.slots.add(keys)

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text of the column; none for a null."""
        for w in word_batches(column, split_after=ASCII_LETTERS, whole=self.special):
            keys, first, at = np.unique(w.hashes, return_index=True, return_inverse=True)
            if self.slots.count > CACHED_PIECES:
                self._clear()
            slots = self.slots.find(keys)
            new = np.flatnonzero(slots < 0)
            if len(new):
                slots[new] = self._learn(keys[new], spelled(w, first[new]))
            piece = slots[at]
            begin = self.begin[piece]
            size = self.begin[piece + 1] - begin
            ends = np.concatenate(([0], np.cumsum(size)))
            ids = self.ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
            bounds = ends[w.bounds].tolist()
            for a, b in pairwise(bounds):
                yield ids[a:b]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each worker process, with the pieces it has met."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_file: str, work: Workspace, end_id: int = END_ID,
                      order: Column | None = None) -> DataFrame:
    """Write every text as a record and return the index.

    ``(doc_id, file, offset, start, n_tokens, width)``: ``start`` counts the ids of all
    records before this one, ``width`` the bytes of an id. Records stand in ascending ``order``,
    ``doc_id`` by default, nulls first; rows that repeat an id each have a record. A null or empty
    text is a record with ``end_id`` alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    folder = f"{work.path}/records"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, path, offset, start = _encoder(vocabulary.value), None, new_file(folder, ".rec"), 0, 0
        kind = np.dtype(encoder.dtype).newbyteorder("<")
        end = np.array([end_id], kind).tobytes()
        try:
            for batch in batches:
                out = out or open_output(path)
                offsets, starts, sizes = [], [], []
                for ids in encoder.encode(batch.column(1)):
                    record = frame(ids.astype(kind, copy=False).tobytes() + end)
                    out.write(record)
                    offsets.append(offset)
                    starts.append(start)
                    sizes.append(len(ids) + 1)
                    offset, start = offset + len(record), start + len(ids) + 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([path] * batch.num_rows), pa.array(offsets, pa.int64()),
                     pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array([len(end)] * batch.num_rows, pa.int32()), batch.column(2)],
                    names=["doc_id", "file", "offset", "start", "n_tokens", "width", "order"])
        finally:
            if out:
                out.close()

    order = F.col("doc_id").cast("long") if order is None else order
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), order.alias("order"))
               .repartitionByRange("order").sortWithinPartitions("order"))
    kind = ordered.schema["order"].dataType.simpleString()
    parts = work.save(ordered.mapInArrow(
        write, f"doc_id long, file string, offset long, start long, n_tokens long, width int, order {kind}"), "parts")
    files = parts.groupBy("file").agg(F.max("order").alias("last"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy(F.col("last").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return work.save(parts.join(files, "file").select(
        "doc_id", "file", "offset", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "width"), "index")


def read_token_files(index: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` of the records that ``index`` names, in the order it names them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for doc_id, name, offset, start, _, width in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name != path:
                    path, file = name, open_input(name)
                ids = np.frombuffer(read_record(file, offset), f"<u{width}").astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id], pa.int64()), pa.array([start], pa.int64()),
                     pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(ids))],
                    names=["doc_id", "start", "ids"])

    columns = ("doc_id", "file", "offset", "start", "n_tokens", "width")
    return index.select(*columns).mapInArrow(read, "doc_id long, start long, ids array<int>")


def record_digests(index: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` taken from the files: sizes and checksums of the stored ids.

    ``ids_crc32`` is the CRC-32 of the ids as unsigned 32-bit little-endian integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            sizes, sums = [], []
            for name, offset, width in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "width")),
                                           strict=True):
                if name != path:
                    path, file = name, open_input(name)
                ids = np.frombuffer(read_record(file, offset), f"<u{width}")
                sizes.append(len(ids))
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(sizes, pa.int64()),
                 pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return index.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_records(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = END_ID,
                  order: Column | None = None) -> DataFrame:
    """Write the documents as token records and report what the files hold, a row for each document."""
    path = tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return record_digests(write_token_files(docs, path, Workspace(docs.sparkSession, "token_files"), end_id, order))


def token_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token ids in record files, with position, size and checksum as read back."""
    return token_records(documents(spark, tables_dir))
