"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a version block that says how the header lines of its
records are built: five fields in version 1, ten in version 2. Each record is
its header line, content of the declared length and a line end. The converter
synthesises for every record what WARC asks for: identifier, timestamp, type and
digests. Records whose payload occurred before become revisits of it.

WARC records are compressed one by one, so an index of files and offsets can
read any of them alone.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.llm.files import new_file, open_input, open_output
from regionstats.session import Workspace

REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Fields of a record's header line by ARC version.
HEADER_FIELDS = {
    "1": ("url", "ip", "date", "mime", "length"),
    "2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}


def parse_arc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of every record after the version block.

    A URL may hold spaces: the other fields are counted from the end of the line.
    Raises ValueError where a header line or a declared length does not fit.
    """
    at, fields = 0, HEADER_FIELDS["1"]
    while at < len(data):
        end = data.find(b"\n", at)
        if end == at:
            at += 1
            continue
        line = data[at:end if end >= 0 else len(data)].decode("utf-8", "replace").rstrip("\r")
        first = at == 0 and line.startswith("filedesc:")
        names = HEADER_FIELDS["1"] if first else fields
        values = line.rsplit(" ", len(names) - 1)
        if end < 0 or len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"no ARC header line at byte {at}: {line[:80]!r}")
        at = end + 1 + int(values[-1])
        content = data[end + 1:at]
        if at > len(data):
            raise ValueError(f"the archive ends inside the record {line[:80]!r}")
        if first:
            fields = HEADER_FIELDS[content[:1].decode()]
        else:
            yield dict(zip(names, values, strict=True)), content


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP header block, empty where there is none, and payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, gap, payload = content.partition(b"\r\n\r\n")
    return head + gap, payload


def timestamp(date: str) -> str:
    """An ARC date (``20200131235959``, or its first digits) as WARC writes it; unreadable ones as 1970."""
    try:
        return datetime.strptime(date.ljust(8, "0")[:14].ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def record_id(archive_id: int | None, position: int, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'arc:{archive_id}/{position}/{digest}')}>"


def warc_record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"".join((b"WARC/1.1\r\n", head.encode(), b"Content-Length: %d\r\n\r\n" % len(block), block, b"\r\n\r\n"))


def read_warc_record(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


RECORDS = ("archive_id long, position long, url string, ip string, date string, mime string, content binary, "
           "digest string, size long")


def arc_records(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """One row for each record of ``archives (archive_id, data)``, with digest and size of its payload."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for archive_id, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for position, (h, content) in enumerate(parse_arc(data.as_py() or b"")):
                    payload = split_http(content)[1]
                    rows.append((archive_id, position, h["url"], h["ip"], h["date"], h["mime"],
                                 content if with_content else None, hashlib.sha256(payload).hexdigest(), len(payload)))
            columns = list(zip(*rows, strict=True)) or [()] * 9
            kinds = [pa.int64(), pa.int64(), *[pa.string()] * 4, pa.binary(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=[c.split()[0] for c in RECORDS.split(", ")])

    return archives.select(F.col("archive_id").cast("long"), "data").mapInArrow(parse, RECORDS)


def convert(archives: DataFrame, work: Workspace, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write the records of ARC archives as WARC files and return their index.

    ``archives`` has ``archive_id`` and ``data``, the bytes of an ARC file. The index is
    ``(archive_id, position, file, offset, length)``. Of the records with one payload of at least
    ``revisit_bytes`` bytes, that with the least ``(archive_id, position)`` holds it and the others
    revisit it; rows that repeat this very record all hold it. Shorter payloads are always held.
    """
    same = ["archive_id", "position", "digest"]
    seen = work.save(arc_records(archives, with_content=False).select(*same, "size"), "digests")
    first = (seen.filter(F.col("size") >= revisit_bytes).groupBy("digest")
             .agg(F.min(F.struct("archive_id", "position")).alias("first"), F.count("*").alias("copies"))
             .filter("copies > 1").select("digest", "first"))
    revisits = (seen.join(first, "digest").filter("struct(archive_id, position) <> first")
                .select(*same, F.col("first.archive_id").alias("of_archive"), F.col("first.position").alias("of_position"))
                .distinct())
    folder = f"{work.path}/warc"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, offset = new_file(folder, ".warc.gz"), None, 0
        try:
            for batch in batches:
                out = out or open_output(path)
                offsets, lengths = [], []
                for r in batch.to_pylist():
                    head, payload = split_http(r["content"])
                    revisit = r["of_position"] is not None
                    fields = {"WARC-Type": "revisit" if revisit else "response",
                              "WARC-Record-ID": record_id(r["archive_id"], r["position"], r["digest"]),
                              "WARC-Date": timestamp(r["date"]), "WARC-Target-URI": r["url"],
                              "WARC-IP-Address": r["ip"], "WARC-Payload-Digest": f"sha256:{r['digest']}",
                              "Content-Type": "application/http; msgtype=response" if head else r["mime"]}
                    if revisit:
                        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(
                            r["of_archive"], r["of_position"], r["digest"])}
                    block = head if revisit else head + payload
                    fields["WARC-Block-Digest"] = f"sha256:{hashlib.sha256(block).hexdigest()}"
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    data = packer.compress(warc_record(fields, block)) + packer.flush()
                    out.write(data)
                    offsets.append(offset)
                    lengths.append(len(data))
                    offset += len(data)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("archive_id"), batch.column("position"), pa.array([path] * len(offsets), pa.string()),
                     pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                    names=["archive_id", "position", "file", "offset", "length"])
        finally:
            if out:
                out.close()

    return work.save(arc_records(archives).join(revisits, same, "left").mapInArrow(
        write, "archive_id long, position long, file string, offset long, length long"), "index")


def archive_contents(index: DataFrame, work: Workspace) -> DataFrame:
    """What the WARC files hold, a row for each record of ``index``.

    ``(archive_id, position, payload_bytes, payload_digest, record_type, refers_to)``. Size and digest
    are taken from the stored payload; those of a revisit from the record that it refers to, whose
    ``archive_id`` is ``refers_to``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if r["file"] != path:
                    path, file = r["file"], open_input(r["file"])
                file.seek(r["offset"])
                fields, block = read_warc_record(zlib.decompress(file.read(r["length"]), 31))
                payload, held = split_http(block)[1], fields["WARC-Type"] != "revisit"
                rows.append((r["archive_id"], r["position"], fields["WARC-Record-ID"], fields["WARC-Type"],
                             fields.get("WARC-Refers-To"), len(payload) if held else None,
                             hashlib.sha256(payload).hexdigest() if held else None))
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["archive_id", "position", "id", "record_type", "of", "size", "digest"])

    rows = work.save(index.mapInArrow(read, "archive_id long, position long, id string, record_type string, of string, "
                                            "size long, digest string"), "contents")
    held = rows.filter("of is null").select("archive_id", "position", F.col("size").alias("payload_bytes"),
                                            F.col("digest").alias("payload_digest"), "record_type",
                                            F.lit(None).cast("long").alias("refers_to"))
    target = rows.filter("of is null").groupBy(F.col("id").alias("of")).agg(
        F.first("size").alias("payload_bytes"), F.first("digest").alias("payload_digest"),
        F.first("archive_id").alias("refers_to"))
    again = rows.select("archive_id", "position", "record_type", "of").filter("of is not null").join(target, "of", "left")
    return held.unionByName(again.drop("of"))
