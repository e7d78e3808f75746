"""Intermediate tables and binary files in the session's shared folder."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import checkpoint_root, delete_own_folder, own_folder

# An empty skippable frame of the Zstandard format. Spark's text writer puts it
# after every row, and every Zstandard reader passes over it.
EMPTY_FRAME = "P*M\x18\0\0\0\0"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH, SMALL_BATCH = "67108864b", "8388608b"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path nobody has used yet, under the folder that all executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame | Iterable[DataFrame], name: str) -> DataFrame:
    """The same rows read back from Parquet, so that lost executors cost no recomputation.

    Several tables of the same columns become one. They are computed one after
    another, so that only the shuffles of one lie on disk at a time. Within a
    ``temporary`` block, the table lasts until the block ends.
    """
    path = None
    for df in [rows] if isinstance(rows, DataFrame) else rows:
        spark = df.sparkSession
        if path is None:
            path, schema = new_folder(spark, name), df.schema
            if _blocks():
                _blocks()[-1].append(own_folder(path))
        before = spark.conf.get(SHUFFLE_CLEANUP, None)
        # Later steps read the table, so the shuffles behind it are of no more use.
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.mode("append").parquet(path)
        finally:
            spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(schema).parquet(path)


_state = threading.local()


def _blocks() -> list[list[str]]:
    """Tables of all open ``temporary`` blocks of this thread, the innermost last."""
    if not hasattr(_state, "blocks"):
        _state.blocks = []
    return _state.blocks


@contextmanager
def temporary(spark: SparkSession) -> Iterator[Callable[[DataFrame | Iterable[DataFrame], str], DataFrame]]:
    """Delete all tables stored within the block when it ends, but for those stored by the function it gives.

    Within the block, Python gets rows in batches of 8 MB instead of Spark's default of 64 MB, unless
    the session has a limit of its own. Each batch lies in memory several times, in the executor and in its worker.
    """
    tables: list[str] = []
    before = spark.conf.get(BATCH_BYTES)
    if before == DEFAULT_BATCH:
        spark.conf.set(BATCH_BYTES, SMALL_BATCH)
    _blocks().append(tables)

    def kept(rows: DataFrame | Iterable[DataFrame], name: str) -> DataFrame:
        _blocks().pop()
        try:
            return stored(rows, name)
        finally:
            _blocks().append(tables)

    try:
        yield kept
    finally:
        spark.conf.set(BATCH_BYTES, before)
        _blocks().pop()
        for path in tables:
            delete_own_folder(spark, path)


def write_frames(frames: DataFrame, path: str, per_file: int) -> None:
    """Write the binary column ``frame`` as raw files, ``per_file`` rows in each.

    Every row holds whole Zstandard frames, or nothing. Spark's own writer
    commits the files, so any file system works and a repeated task leaves no
    second copy.
    """
    (
        frames.select(F.col("frame").cast("string").alias("value"))
        .write.option("lineSep", EMPTY_FRAME)
        .option("maxRecordsPerFile", per_file)
        .text(path)
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file with its whole ``content``."""
    return spark.read.format("binaryFile").load(path).select("content")
