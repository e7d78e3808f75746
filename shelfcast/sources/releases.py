"""Runs of a job's outputs, of which readers only ever see the last released one.

A run writes its tables into a folder of its own. Then one small record is
renamed into place, which releases the run in a single step: until then, and
after a run that failed its checks, the release before it stays visible.
"""

from __future__ import annotations

import json
import time
import uuid
import zlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import ensure_checkpoint_dir

RECORD = "number long, run_id string, released boolean, tables map<string, long>, facts map<string, string>"


def results_folder(spark: SparkSession, source: str, name: str) -> str:
    """Where results computed from ``source`` are kept for later sessions with the same ``spark.checkpoint.dir``."""
    ensure_checkpoint_dir(spark)
    base = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    return f"{base}/shelfcast-results/{zlib.crc32(source.rstrip('/').encode()):08x}/{name}"


@dataclass(frozen=True)
class Run:
    run_id: str
    released: bool
    tables: dict[str, int]  # rows of each
    facts: dict[str, str] = field(default_factory=dict)


class Releases:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table_path(self, run_id: str, name: str) -> str:
        return f"{self.folder}/runs/run_id={run_id}/{name}"

    def write(self, run_id: str, name: str, df: DataFrame) -> int:
        """Write one table of a run; returns its rows as read back."""
        path = self.table_path(run_id, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).count()

    def record(self, run: Run) -> None:
        """Append the run's record, by a rename that either happens or doesn't."""
        made = {"number": time.time_ns(), "run_id": run.run_id, "released": run.released, "tables": run.tables, "facts": run.facts}
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(self.folder).getFileSystem(self.spark._jsc.hadoopConfiguration())
        files.mkdirs(path(f"{self.folder}/records"))
        draft = path(f"{self.folder}/drafts/{uuid.uuid4().hex}")
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(made).encode()))
        out.close()
        if not files.rename(draft, path(f"{self.folder}/records/{made['number']}-{run.run_id}.json")):
            raise OSError(f"could not record run {run.run_id} in {self.folder}")

    def last(self, released: bool = True) -> Run | None:
        """The last released run, or the last of all."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/records")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return None
        runs = self.spark.read.schema(RECORD).json(f"{self.folder}/records")
        if released:
            runs = runs.filter("released")
        row = runs.orderBy(F.desc("number")).first()
        return Run(row.run_id, row.released, dict(row.tables or {}), dict(row.facts or {})) if row else None

    def read(self, name: str) -> DataFrame | None:
        """A table of the last released run."""
        run = self.last()
        return self.spark.read.parquet(self.table_path(run.run_id, name)) if run else None


def new_run_id() -> str:
    """Sortable run id: UTC start time, then a random suffix."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def publish(releases: Releases, outputs: dict[str, DataFrame], checks_passed: bool, run_id: str) -> DataFrame:
    """Write and count every output of a run; release it only if all checks passed and no output is empty.

    Returns the run's manifest: ``run_id``, ``table``, ``rows`` and ``published``.
    """
    rows = {name: releases.write(run_id, name, df) for name, df in outputs.items()}
    released = checks_passed and all(rows.values())
    releases.record(Run(run_id, released, rows))
    manifest = [(run_id, name, n, released) for name, n in rows.items()]
    return releases.spark.createDataFrame(manifest, "run_id string, table string, rows bigint, published boolean")
