"""Web archives whose records are compressed one by one with a dictionary in front.

Each file starts with a skippable frame that holds a Zstandard dictionary built
from the first records of that file; every WARC record follows as a frame of its
own, so a reader can start at any record.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.storage import read_files, write_frames

DICTIONARY_FRAME = 0x184D2A5D
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Limits of one file: rows, bytes of records, and bytes from which its dictionary is built.
FILE_ROWS, FILE_BYTES, SAMPLE_BYTES, DICTIONARY_BYTES = 4096, 1 << 26, 1 << 20, 1 << 15


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the plain records where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _record(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None, revisit: bool, date: str) -> bytes:
    name = lambda n: f"<urn:page:{'' if n is None else n}>"
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {name(page)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
    ]
    if revisit:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {name(original)}"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(head).encode() + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Archive every row of ``page_id``, ``url`` and ``html`` below ``path``.

    A null ``html`` is an empty payload, a null ``url`` is ``about:blank``, and
    other columns are ignored. Of pages with equal payloads of at least
    ``least_bytes``, the one with the largest ``page_id`` is kept as response
    (each of them, where rows repeat that id) and the others become revisits of
    it. Smaller payloads, and payloads of which no page has an id, are always
    responses. An empty table leaves a folder without archives.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.slice(0).columns)))
        records = (_record(*row, date) for row in rows)
        record = next(records, None)
        while record is not None:
            sample, size = [], 0
            while record is not None and size < SAMPLE_BYTES and len(sample) < FILE_ROWS - 1:
                sample.append(record)
                size += len(record)
                record = next(records, None)
            dictionary = _dictionary(sample)
            raw = dictionary.as_bytes()
            compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True).compress
            yield struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw
            yield from map(compress, sample)
            left = FILE_ROWS - 1 - len(sample)
            while record is not None and left and size < FILE_BYTES:
                yield compress(record)
                left, size = left - 1, size + len(record)
                record = next(records, None)
            if record is not None:
                yield from [b""] * left  # the next row then opens a new file

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for frame in frames(batches):
            held.append(frame)
            size += len(frame)
            if size > 1 << 20 or len(held) == FILE_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])
                held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = F.octet_length("payload") >= least_bytes
    originals = rows.filter(large).groupBy("digest").agg(F.max("page_id").alias("original"))
    records = rows.join(originals, "digest", "left").select(
        "page_id", "url", "payload", "digest", "original",
        (F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))).alias("revisit"),
    )
    write_frames(records.mapInArrow(batched, "frame binary"), path, FILE_ROWS)


def _parsed(content: bytes) -> Iterator[dict]:
    """Headers and payload facts of every record of one archive."""
    _, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(io.BytesIO(content), read_across_frames=True)
    stream = io.BufferedReader(reader, 1 << 16)
    while stream.readline():
        head = {}
        while line := stream.readline().strip():
            key, _, value = line.decode().partition(": ")
            head[key] = value
        http, _, payload = stream.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
        stream.read(4)
        number = lambda key: int(head[key][10:-1]) if len(head.get(key, "")) > 11 else None
        stated = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        response = head["WARC-Type"] == "response"
        if response and hashlib.sha1(payload).hexdigest() != stated:
            raise ValueError(f"damaged payload of {head['WARC-Record-ID']}")
        yield {
            "page_id": number("WARC-Record-ID"),
            "url": head["WARC-Target-URI"],
            "payload_bytes": len(payload) if response else int(http.rpartition(b": ")[2]),
            "payload_digest": stated,
            "record_type": head["WARC-Type"],
            "refers_to": number("WARC-Refers-To"),
            "payload": payload if response else None,
        }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per archived record, responses with their payload checked against its digest."""
    fields = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    fields += ", payload binary" * payloads
    schema = pa.schema([
        (name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
        for name, kind in (f.split(" ") for f in fields.split(", "))
    ])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for record in _parsed(content.as_py()):
                    held.append({name: record[name] for name in schema.names})
                    size += record["payload_bytes"] if payloads else 0
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return read_files(spark, path).mapInArrow(rows, fields)
