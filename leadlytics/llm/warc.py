"""Web archives: one WARC record per page, Zstandard frames with a dictionary of the file's own records.

Pages with equal payloads are archived once. The page with the largest id is a
``response`` record; the others are ``revisit`` records that name it and carry
no payload. Every record is a frame of its own, so a reader can start at any
of them, and a dictionary learned from the file's first records makes up for
what short frames would lose. It is stored in a skippable frame at the start.

Spark's text writer puts the frames into files, so that output of failed or
repeated tasks never shows and any storage that Spark can write to will do. What
it writes after each line is an empty skippable frame here, which readers ignore.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlytics.llm.common import map_batches

#: Dictionary size, and how many bytes of a file's first records it is learned from.
DICTIONARY_BYTES, TRAINING_BYTES = 112_640, 4_000_000
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
FRAME_END = "P*M\x18\x00\x00\x00\x00"
#: Frames are handed to Spark, and files are unpacked, in pieces of about this size.
PIECE_BYTES = 1_000_000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = re.compile(rb"<urn:x-page:(-?[0-9]*):[0-9]+>")
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"


def _record_id(page_id: int | None, copy: int) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}:{copy}>"


def record(page_id: int | None, copy: int, url: str | None, digest: str, size: int, payload: bytes | None,
           refers_to: int | None, written_at: str) -> bytes:
    """One WARC record; a missing payload makes it a revisit of the page ``refers_to``."""
    own = _record_id(page_id, copy)
    # Blanks and control characters would break the header apart.
    target = own if url is None else re.sub(r"[\x00-\x20%\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    kind = [("WARC-Type", "response")] if payload is not None else [
        ("WARC-Type", "revisit"), ("WARC-Profile", PROFILE), ("WARC-Refers-To", _record_id(refers_to, 0))]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    fields = [*kind, ("WARC-Record-ID", own), ("WARC-Date", written_at), ("WARC-Target-URI", target),
              ("WARC-Payload-Digest", f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return f"WARC/1.1\r\n{''.join(f'{k}: {v}\r\n' for k, v in fields)}\r\n".encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def read_record(data: bytes) -> tuple[dict, bytes]:
    """The columns of ``RECORDS`` and the payload of one record. A payload that does not fit its digest is an error."""
    head, block = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    http, payload = block[:int(fields[b"Content-Length"])].split(b"\r\n\r\n", 1)
    kind, digest = fields[b"WARC-Type"].decode(), fields[b"WARC-Payload-Digest"].decode().removeprefix("sha1:")
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields[b'WARC-Record-ID'].decode()}")
    number = lambda name: int(found[1]) if (found := _ID.match(fields.get(name, b""))) and found[1] else None
    target = fields[b"WARC-Target-URI"]
    url = None if target == fields[b"WARC-Record-ID"] else re.sub(
        rb"%([0-9A-F]{2})", lambda c: bytes.fromhex(c[1].decode()), target).decode("utf-8", "surrogatepass")
    size = len(payload) if kind == "response" else int(re.search(rb"Content-Length: ([0-9]+)", http)[1])
    return {"page_id": number(b"WARC-Record-ID"), "url": url, "record_type": kind, "payload_bytes": size,
            "payload_digest": digest, "refers_to": number(b"WARC-Refers-To")}, payload


def pack(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one file: a dictionary of its first records, then every record by itself.

    A handful of records is too little to learn from; such a file has no dictionary.
    """
    first, size = [], 0
    for item in records:
        first.append(item)
        size += len(item)
        if size >= TRAINING_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first)
        yield DICTIONARY_FRAME + struct.pack("<I", len(dictionary.as_bytes())) + dictionary.as_bytes()
    except zstandard.ZstdError:
        dictionary = None
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for item in chain(first, records):
        yield compressor.compress(item)


def unpack(data: bytes) -> Iterator[bytes]:
    """The records of one file."""
    view, at, dictionary = memoryview(data), 0, None
    while at < len(view):
        magic = bytes(view[at:at + 4])
        if magic[1:] == DICTIONARY_FRAME[1:] and magic[0] & 0xF0 == 0x50:
            end = at + 8 + struct.unpack("<I", view[at + 4:at + 8])[0]
            if magic == DICTIONARY_FRAME:
                dictionary = zstandard.ZstdCompressionDict(bytes(view[at + 8:end]))
            at = end
            continue
        reader, parts = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
        while not reader.eof:
            if at >= len(view):
                raise ValueError("the last record is cut off")
            piece = view[at:at + PIECE_BYTES]
            parts.append(reader.decompress(piece))
            at += len(piece) - len(reader.unused_data)
        yield b"".join(parts)


def page_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """What to archive for each page: its payload, or the page that already holds an equal one.

    Payloads of fewer than ``min_bytes`` bytes are never replaced by revisits.
    Equal payloads meet in partial aggregates, one row per task, so a payload that very
    many pages share is no load; rows of revisits never carry it.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.select("page_id", "url", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"), "payload")
    page, none = F.struct("page_id", "url"), F.lit(None)
    large = rows.where(F.col("size") >= min_bytes)
    held = large.groupBy("digest", "size").agg(F.max(page).alias("page"), F.any_value("payload").alias("payload"))
    # Equal rows are numbered, so that each has a record of its own.
    small = rows.where(F.col("size") < min_bytes).groupBy("digest", "size", page.alias("page")).agg(
        F.any_value("payload").alias("payload"), F.count(F.lit(1)).alias("n"))
    small = small.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("copy"))
    shared = large.groupBy(F.col("digest").alias("_digest")).agg(F.max(page).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    again = (large.groupBy("digest", "size", page.alias("page")).agg(F.count(F.lit(1)).alias("n"))
             .join(shared, F.col("digest") == F.col("_digest"))
             .withColumn("_lowest", F.col("page").eqNullSafe(F.col("_first")).cast("long")).where("_lowest < n")
             .select("*", F.explode(F.sequence(F.col("_lowest"), F.col("n") - 1)).alias("copy")))

    def record_rows(df: DataFrame, copy, payload, refers_to) -> DataFrame:
        return df.select(F.col("page.page_id").alias("page_id"), copy.cast("long").alias("copy"), F.col("page.url").alias("url"),
                         "digest", "size", payload.cast("binary").alias("payload"), refers_to.cast("long").alias("refers_to"))

    out = record_rows(held, F.lit(0), F.col("payload"), none).unionByName(
        record_rows(again, F.col("copy"), none, F.col("_first.page_id")))
    return out.unionByName(record_rows(small, F.col("copy"), F.col("payload"), none)) if min_bytes > 0 else out


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, written_at: str | None = None) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) to ``.warc.zst`` files in the new ``folder``.

    A null html is an empty payload. Equal rows have a record each; of those
    with equal ids the one with the larger url comes first. A null id sorts
    before all others. An empty table gives no records; other columns are
    ignored. ``written_at`` (now by default) is the date of the records.
    """
    written_at = written_at or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames, size = [], 0
        for frame in pack(record(**row, written_at=written_at) for batch in batches for row in batch.to_pylist()):
            frames.append(frame)
            size += len(frame)
            if size >= PIECE_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
                frames, size = [], 0
        if frames:
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    spark = pages.sparkSession
    page_records(pages, min_bytes).mapInArrow(run, "frame binary").select(F.col("frame").cast("string")).write.option(
        "lineSep", FRAME_END).text(folder)
    # The text writer has no say in its files' names, so they get their usual ending afterwards.
    path = spark._jvm.org.apache.hadoop.fs.Path
    system = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for file in system.globStatus(path(f"{folder}/*.txt")):
        name = file.getPath().toString()
        system.rename(path(name), path(name.removesuffix(".txt") + ".warc.zst"))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder: ``RECORDS``, and on request the payload (null for revisits).

    Payloads are checked against their digests in any case.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), *([("payload", pa.binary())] if payloads else [])])

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for file in batch.column("content"):
            for item in unpack(file.as_buffer()):
                fields, payload = read_record(item)
                if payloads:
                    fields["payload"] = payload if fields["record_type"] == "response" else None
                rows.append(fields)
                size += 200 + payloads * len(payload)
                if size >= PIECE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return map_batches(files.select("content"), run, RECORDS + ", payload binary" * payloads)
