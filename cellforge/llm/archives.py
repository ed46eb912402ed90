"""Convert legacy ARC archives to WARC records, write them, and read them back.

An ARC file begins with a version block that names the fields of its record
lines; version 1 and 2 differ in them.  Every record is found by its declared
length.  WARC needs more than ARC has: identifiers come from the record's key,
dates from the 14-digit capture time, types from equal payloads, and digests
from the payload itself.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.functions.joins import broadcast_bounded
from cellforge.llm.frames import stored

# Field names of a record line by the version in the first block.
FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "code", "checksum", "location", "offset", "file", "length"),
}
KEY_BITS = (1 << 62) - 1


def arc_records(content: bytes) -> Iterator[dict]:
    """The records after the version block: their line's fields and ``block``, the bytes of the declared length."""
    at, names = 0, None
    while at < len(content):
        end = content.index(b"\n", at)
        if not content[at:end].strip():  # blank lines between records
            at = end + 1
            continue
        line = content[at:end].split(b" ")
        size = int(line[-1])
        block = content[end + 1 : end + 1 + size]
        if len(block) < size:
            raise ValueError(f"record at byte {at} ends early")
        if names is None and line[0].startswith(b"filedesc:"):
            names = FIELDS[block[:1]]
        else:
            names = names or FIELDS[b"1"]
            # An address with spaces leaves more parts than fields; all the first ones are its own.
            extra = len(line) - len(names) + 1
            yield dict(zip(names, [b" ".join(line[:extra]), *line[extra:]])) | {"block": block}
        at = end + 1 + size


RECORDS = "key bigint, url string, ip string, date string, type string, head binary, payload binary, digest string"


def read_arcs(archives: DataFrame, key_header: str) -> DataFrame:
    """One row for each record of the ARC files in ``content``.

    A captured HTTP response is split into ``head`` and ``payload``; the integer
    in its header ``key_header`` becomes the record's ``key``.
    """
    name = key_header.lower().encode()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("key", pa.int64()), *((c, pa.string()) for c in ("url", "ip", "date", "type"))]
            + [("head", pa.binary()), ("payload", pa.binary()), ("digest", pa.string())]
        )
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for r in arc_records(content.as_py() or b""):
                    head, _, payload = r["block"].partition(b"\r\n\r\n")
                    headers = dict(h.lower().split(b": ", 1) for h in head.split(b"\r\n")[1:] if b": " in h)
                    text = {c: r[c].decode("utf-8", "replace") for c in ("url", "ip", "date", "type")}
                    digest = hashlib.sha256(payload).hexdigest()
                    rows.append({"key": int(headers[name]), **text, "head": head, "payload": payload, "digest": digest})
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("content").mapInArrow(parse, RECORDS)


def with_originals(records: DataFrame, least: int = 100) -> DataFrame:
    """Add ``original``: the smallest key with the same payload, or null for that record itself.

    Payloads under ``least`` bytes are too common to refer to and have none.
    Only keys and digests are shuffled.
    """
    brief = stored(records.where(F.octet_length("payload") >= least).select("key", "digest"))
    repeated = stored(
        brief.groupBy("digest").agg(F.min("key").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    again = brief.join(repeated, "digest").where("key <> original").select("key", "original").distinct()
    return records.join(broadcast_bounded(again), "key", "left")


def record_id(key: int) -> str:
    """A custom-format UUID that carries the key, so references need no lookup."""
    high = int.from_bytes(hashlib.sha256(str(key).encode()).digest()[:8])
    return f"<urn:uuid:{uuid.UUID(int=(high & ~0xF000 | 0x8000) << 64 | 0b10 << 62 | key & KEY_BITS)}>"


def key_of(identifier: str) -> int:
    key = uuid.UUID(identifier[10:-1]).int & KEY_BITS
    return key - (KEY_BITS + 1) if key >> 61 else key


def warc_record(row: dict) -> bytes:
    """The record without the two line ends that close it."""
    date, refers = row["date"], row["original"]
    block = row["head"] + b"\r\n\r\n" + (row["payload"] if refers is None else b"")
    lines = {
        "WARC-Type": "response" if refers is None else "revisit",
        "WARC-Record-ID": record_id(row["key"]),
        "WARC-Date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        "WARC-Target-URI": " ".join(row["url"].split("\r\n")),
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers is not None:
        lines |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_id(refers),
            "X-Payload-Length": str(len(row["payload"])),
        }
    lines["Content-Length"] = str(len(block))
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in lines.items()), "", ""]).encode() + block


def write_warcs(records: DataFrame, folder: str, most_bytes: int = 64_000_000) -> None:
    """Write gzipped WARC files into a new folder; each is full once it holds ``most_bytes`` before compression."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for row in range(len(batch)):
                parts.append(warc_record({name: batch.column(name)[row].as_py() for name in batch.schema.names}))
                size += len(parts[-1])
                if size >= most_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"\r\n\r\n".join(parts)], pa.binary())], ["file"])
                    parts, size = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([b"\r\n\r\n".join(parts)], pa.binary())], ["file"])

    # The text writer puts a cast binary value out byte for byte, here one value for each file.
    files = records.mapInArrow(build, "file binary").select(F.col("file").cast("string").alias("value"))
    files.write.option("maxRecordsPerFile", 1).text(folder, compression="gzip", lineSep="\r\n\r\n")


def inflated(content: bytes) -> bytes:
    """All members of a gzip file."""
    parts = []
    while content:
        member = zlib.decompressobj(31)
        parts += [member.decompress(content), member.flush()]
        content = member.unused_data
    return b"".join(parts)


def read_warcs(spark: SparkSession, folder: str) -> DataFrame:
    """``key, payload_bytes, payload_digest, record_type, refers_to`` of every record in a folder.

    The payload of a response is hashed again and must have the digest written
    beside it.  A revisit has the size and digest that its record declares.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("key", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
            + [("record_type", pa.string()), ("refers_to", pa.int64())]
        )
        for batch in batches:
            for content in batch.column(0):
                data, at, rows = inflated(content.as_py()), 0, []
                while at < len(data):
                    end = data.index(b"\r\n\r\n", at)
                    lines = dict(x.split(": ", 1) for x in data[at:end].decode().split("\r\n")[1:])
                    block = data[end + 4 : end + 4 + int(lines["Content-Length"])]
                    at = end + 8 + len(block)
                    payload, digest = block.partition(b"\r\n\r\n")[2], lines["WARC-Payload-Digest"][7:]
                    refers = lines.get("WARC-Refers-To")
                    if not refers and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {lines['WARC-Record-ID']} is damaged")
                    size = int(lines["X-Payload-Length"]) if refers else len(payload)
                    rows.append((key_of(lines["WARC-Record-ID"]), size, digest, lines["WARC-Type"], refers and key_of(refers)))
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(
        parse, "key bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    )
