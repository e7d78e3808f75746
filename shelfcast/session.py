"""Spark session for local runs and tests.

On a cluster the session comes from the platform; the library only reads its
settings. ``get_session`` is for local work: adaptive execution on, the UI off,
UTC session time, and a checkpoint folder of its own only when the session has
none configured.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def get_session(
    app: str = "shelfcast",
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a fresh local one only for local masters."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="shelfcast-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


FILE_PART = "spark.sql.files.maxPartitionBytes"


def read_in_small_parts(spark: SparkSession, size: str = "16m") -> None:
    """Let a task read at most ``size`` of a table's files, unless the session has a limit of its own.

    Ledger lines take thirty times their file size in sorts and hash tables, so
    with Spark's default of 128 MB a task over a large ledger would spill.
    """
    if spark.conf.get(FILE_PART) in ("134217728b", "128MB"):
        spark.conf.set(FILE_PART, size)


FIRST_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MERGED_PART = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
BYTES_A_PART = 4 << 20


def shuffle_in_small_parts(spark: SparkSession, table_bytes: int) -> None:
    """Deal the shuffles of a large table to more tasks, so that what a task holds doesn't grow with the table.

    Adaptive execution merges parts that turn out small, but never cuts those of
    aggregations. A larger number of parts stays, and so does a session's own size of merged ones.
    """
    parts = table_bytes // BYTES_A_PART
    if parts > int(spark.conf.get(FIRST_PARTS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(FIRST_PARTS, parts)
    if spark.conf.get(MERGED_PART) in ("67108864b", "64MB"):
        spark.conf.set(MERGED_PART, "16m")


def checkpoint_root(spark: SparkSession) -> str:
    """Folder under which restartable jobs keep their progress and stream state."""
    return ensure_checkpoint_dir(spark)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for this run's outputs under the session's shared checkpoint folder."""
    base = checkpoint_root(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
        return f"{base.rstrip('/')}/{name}-{stamp}"
    return tempfile.mkdtemp(prefix=f"{name}-", dir=base)


_OWN_FOLDERS: set[str] = set()


def own_folder(path: str) -> str:
    """Note that this run made the folder, so that it may delete it again."""
    _OWN_FOLDERS.add(path)
    return path


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate results; refuses any that this run hasn't noted as its own."""
    if path not in _OWN_FOLDERS:
        raise ValueError(f"not made by this run: {path}")
    _OWN_FOLDERS.remove(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
