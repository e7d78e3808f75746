"""Sums of fixed-size arrays over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = 16


def summed(rows: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], shape: tuple[int, ...], dtype: type = np.float32) -> np.ndarray:
    """Sum of arrays of one shape and type, to which ``add`` adds each batch of rows.

    Every task keeps one array. They are summed in two steps over the executors,
    each holding one array or a block of it, so only the total reaches the
    driver: its size is ``shape`` whatever the number of rows or tasks.
    """
    size = int(np.prod(shape))
    cuts = np.linspace(0, size, BLOCKS + 1).astype(int)

    def blocks(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        flat, packed = total.reshape(-1), zstandard.ZstdCompressor(level=1)
        for k in range(BLOCKS):
            part = flat[cuts[k] : cuts[k + 1]]
            if part.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([k], pa.int32()), "part": pa.array([packed.compress(part.tobytes())], pa.binary())})

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            add(total, batch)
        yield from blocks(total)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype)
        for batch in batches:
            for k, part in zip(batch.column("block").to_pylist(), batch.column("part")):
                total[cuts[k] : cuts[k + 1]] += np.frombuffer(zstandard.decompress(part.as_py()), dtype)
        yield from blocks(total)

    schema = "block int, part binary"
    parts = rows.mapInArrow(of_task, schema)
    parts = parts.repartition("block", F.pmod(F.xxhash64("part"), F.lit(8))).mapInArrow(merged, schema)
    total = np.zeros(size, dtype)
    for row in parts.repartition("block").mapInArrow(merged, schema).collect():
        total[cuts[row.block] : cuts[row.block + 1]] += np.frombuffer(zstandard.decompress(row.part), dtype)
    return total.reshape(shape)
