"""Token files: one compressed wavelet matrix per shard of documents.

A wavelet matrix keeps a sequence of token ids as one bit-plane per binary
digit, from the highest down; at every level the ids with a 0 go before those
with a 1. Ranks on the planes then give the token at a place, the number of
times that a token occurs, and where, without the plain sequence.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm import words
from shelfcast.llm.storage import read_files, stored, write_frames
from shelfcast.llm.tokens import encoder

SHARD_TOKENS = 1 << 22


class WaveletMatrix:
    def __init__(self, planes: list[np.ndarray], zeros: list[int], n: int):
        self.planes, self.zeros, self.n = planes, zeros, n
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes, zeros = [], []
        for level in reversed(range(width)):
            one = (ids & ids.dtype.type(1 << level)) != 0
            low = ids[~one]
            planes.append(np.packbits(one, bitorder="little"))
            zeros.append(len(low))
            ids = np.concatenate([low, ids[one]])
        return cls(planes, zeros, len(ids))

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            one = np.unpackbits(plane, count=self.n, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[~one] = ids[:zeros]
            above[one] = ids[zeros:] | ids.dtype.type(1 << level)
            ids = above
        return ids

    def _ones(self, level: int, place: int) -> int:
        """Ones before ``place`` in a plane."""
        if self._ranks is None:
            self._ranks = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in self.planes]
        byte, rest = divmod(place, 8)
        part = int(self.planes[level][byte]) & ((1 << rest) - 1) if rest else 0
        return int(self._ranks[level][byte]) + part.bit_count()

    def token(self, place: int) -> int:
        """The id at a place."""
        if not 0 <= place < self.n:
            raise IndexError(place)
        value = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, place)
            one = self._ones(level, place + 1) - ones
            value = value * 2 + one
            place = zeros + ones if one else place - ones
        return value

    def _range(self, token: int, stop: int) -> tuple[int, int]:
        """Where the last level keeps the occurrences of a token before ``stop``."""
        start = 0
        if token < 0 or token >> len(self.planes):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, stop)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, stop = zeros + a, zeros + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def count(self, token: int, stop: int | None = None) -> int:
        """Occurrences of a token, or of those before ``stop``."""
        start, stop = self._range(token, self.n if stop is None else min(stop, self.n))
        return stop - start

    def place(self, token: int, k: int) -> int:
        """Where the occurrence ``k`` (from 0) of a token stands."""
        start, stop = self._range(token, self.n)
        if not 0 <= k < stop - start:
            raise IndexError(k)
        at = start + k
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, one, at - self.zeros[level] if one else at)
        return at

    def _select(self, level: int, bit: int, k: int) -> int:
        """Place of the bit ``k`` (from 0) of a kind in a plane."""
        self._ones(level, 0)
        ranks = self._ranks[level]
        before = ranks if bit else np.arange(len(ranks)) * 8 - ranks
        byte = int(np.searchsorted(before, k, side="right")) - 1
        left = k - int(before[byte])
        for i in range(8):
            if (int(self.planes[level][byte]) >> i & 1) == bit:
                if not left:
                    return byte * 8 + i
                left -= 1
        raise IndexError(k)


def pack(ids: np.ndarray, docs: list[int | None], lengths: list[int], part: int, place: int) -> bytes:
    """A shard's file: a header, the lengths of its documents, then the planes."""
    matrix = WaveletMatrix.of(ids)
    head = {"part": part, "place": place, "n": matrix.n, "zeros": matrix.zeros, "docs": docs}
    head = json.dumps(head).encode()
    body = [struct.pack("<I", len(head)), head, np.asarray(lengths, "<u4").tobytes(), *(p.tobytes() for p in matrix.planes)]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(body))


def unpack(content: bytes) -> tuple[dict, np.ndarray, WaveletMatrix]:
    """Header, lengths of the documents, and token ids of one shard's file."""
    body = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    at = 4 + struct.unpack_from("<I", body)[0]
    head = json.loads(body[4:at])
    lengths = np.frombuffer(body, "<u4", len(head["docs"]), at)
    at += lengths.nbytes
    size = -(-head["n"] // 8)
    planes = [np.frombuffer(body, np.uint8, size, at + k * size) for k in range(len(head["zeros"]))]
    return head, lengths, WaveletMatrix(planes, head["zeros"], head["n"])


def write_tokens(
    documents: DataFrame, path: str, tokenizer: str, end_id: int, shard_tokens: int = SHARD_TOKENS, order: Column | None = None
) -> None:
    """Encode every text, end each with ``end_id``, and write shards in ascending ``order``.

    Without an ``order``, documents are ordered by ``doc_id``: null ids come first,
    and rows that share an id follow each other in an order set by their texts.
    Null texts count as empty. A shard is closed once it
    holds ``shard_tokens``, and a document never spans two. Other columns are
    ignored; an empty table leaves a folder without shards.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, part, place = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        parts, docs, lengths, n = [], [], [], 0
        for batch in batches:
            for at, texts in words.pieces(batch.column("text")):
                ids, first = encode(texts)
                ended = np.insert(ids, first[1:], end_id)
                sizes = np.diff(first) + 1
                done, many = 0, batch.column("doc_id").slice(at, len(texts)).to_pylist()
                ends = np.cumsum(sizes)
                while done < len(many):
                    before = int(ends[done - 1]) if done else 0
                    to = min(len(many), int(np.searchsorted(ends, before + shard_tokens - n)) + 1)
                    parts.append(ended[before : ends[to - 1]])
                    docs += many[done:to]
                    lengths += sizes[done:to].tolist()
                    n += int(ends[to - 1]) - before
                    done = to
                    if n >= shard_tokens:
                        yield frame(pack(np.concatenate(parts), docs, lengths, part, place))
                        parts, docs, lengths, n, place = [], [], [], 0, place + 1
        if docs:
            yield frame(pack(np.concatenate(parts), docs, lengths, part, place))

    def frame(content: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["frame"])

    keys = ["doc_id", F.xxhash64("text")] if order is None else ["_order"]
    rows = documents.select("doc_id", "text", *([] if order is None else [order.alias("_order")]))
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    write_frames(ordered.mapInArrow(shards, "frame binary"), path, per_file=1)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of shards with their places among all tokens.

    Columns: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit integers).
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                head, lengths, matrix = unpack(content.as_py())
                ends = np.cumsum(lengths, dtype=np.int64)
                raw = memoryview(matrix.tokens().astype("<u4").tobytes())
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([head["part"]] * len(ends), pa.int32()),
                    "place": pa.array([head["place"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(head["docs"], pa.int64()),
                    "before": pa.array(ends - lengths, pa.int64()),
                    "n_tokens": pa.array(lengths.astype(np.int64)),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * (e - k) : 4 * e]) for e, k in zip(ends.tolist(), lengths.tolist())], pa.int64()),
                })

    schema = "part int, place int, doc_id long, before long, n_tokens long, ids_crc32 long"
    found = stored(read_files(spark, path).mapInArrow(rows, schema), "token-rows")
    # Two levels keep every window small: shards within their part, then the parts.
    shards = found.groupBy("part", "place").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.withColumn("in_part", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(
        parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("of_part")), "part"
    )
    return found.join(offsets.select("part", "place", "in_part", "of_part"), ["part", "place"]).select(
        "doc_id", (F.col("of_part") + F.col("in_part") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_places(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token in a folder of shards: ``doc_id`` and ``place`` within the document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                head, lengths, matrix = unpack(content.as_py())
                ends = np.cumsum(lengths, dtype=np.int64)
                places = np.array([matrix.place(token, k) for k in range(matrix.count(token))], np.int64)
                which = np.searchsorted(ends, places, side="right")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([head["docs"][i] for i in which], pa.int64()),
                    "place": pa.array(places - (ends - lengths)[which], pa.int64()),
                })

    return read_files(spark, path).mapInArrow(rows, "doc_id long, place long")
