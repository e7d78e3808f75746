"""Dropping lines that many documents share, with levelled runs of line hashes.

Line counts live in runs: Parquet tables of distinct line hashes in sorted
order. A new batch of documents is anti-joined with the lines already known to
be frequent, and the rest becomes a run of the lowest level. Once a level holds
a few runs they are merged into one of the next level, so each count is
rewritten only a logarithmic number of times.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.storage import new_folder, stored

SPACE = " \t\n\x0b\x0c\r"
KEY = ["line", "check"]


def _key(line: Column) -> Column:
    """Hashes of a line without outer white space and with A to Z in lower case; null for a blank line."""
    bare = F.btrim(line, F.lit(SPACE))
    plain = F.octet_length(bare) == F.length(bare)
    low = F.when(plain, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))
    return F.when(bare != "", F.struct(F.xxhash64(low).alias("line"), F.hash(low).alias("check")))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Counts of documents per line, kept in levels of sorted runs.

    ``levels[k]`` names the folders of level k's runs; store it to go on later.
    """

    def __init__(self, spark: SparkSession, frequent_from: int, fan: int = 4, levels: list[list[str]] | None = None):
        self.spark, self.frequent_from, self.fan = spark, frequent_from, fan
        self.levels = levels or []

    def _write(self, counts: DataFrame, level: int) -> None:
        path = new_folder(self.spark, f"line-run-{level}")
        counts.sortWithinPartitions(*KEY).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        schema = "line long, check int, documents long"
        runs = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return runs.groupBy(*KEY).agg(F.sum("documents").alias("documents"))

    def frequent(self) -> DataFrame:
        """Lines found in at least ``frequent_from`` documents so far."""
        return self._merged([p for level in self.levels for p in level]).filter(F.col("documents") >= self.frequent_from).select(*KEY)

    def add(self, counts: DataFrame) -> None:
        """Add a batch: ``line``, ``check`` and ``documents``. Lines that are frequent already need no more counting."""
        self._write(counts.join(self.frequent(), KEY, "left_anti") if self.levels else counts, 0)
        level = 0
        while len(self.levels[level]) >= self.fan:
            self._write(self._merged(self.levels[level]), level + 1)
            self.levels[level] = []
            level += 1


def line_counts(documents: DataFrame, *by: Column) -> DataFrame:
    """Number of documents that hold each line that isn't blank; a document counts once."""
    keys = F.explode(F.array_distinct(F.filter(F.transform(_lines(F.col("text")), _key), lambda k: k.isNotNull())))
    names = [f"_by{i}" for i in range(len(by))]
    found = documents.select(*(b.alias(n) for b, n in zip(by, names)), keys.alias("key")).select(*names, "key.*")
    return found.groupBy(*names, *KEY).agg(F.count("*").alias("documents"))


def drop_frequent_lines(documents: DataFrame, min_documents: int = 10, batches: int = 5) -> DataFrame:
    """Remove every line found in at least ``min_documents`` documents, in all of them.

    Lines are compared without outer white space and without the case of A to Z.
    Blank lines stay. A null text is one empty line and comes back empty; rows
    that repeat count as documents of their own. Adds ``n_lines`` (before) and
    ``n_dropped``; columns of these names are replaced. The rows pass through the
    line runs in ``batches`` parts, as they would when documents arrive over time.
    """
    spark = documents.sparkSession
    row = F.xxhash64("doc_id", "text")
    counts = line_counts(documents, F.pmod(row, F.lit(batches)))
    landed = stored(counts.withColumnRenamed("_by0", "batch"), "line-counts")
    runs = LineRuns(spark, min_documents)
    for batch in range(batches):
        runs.add(landed.filter(F.col("batch") == batch).select(*KEY, "documents"))
    frequent = stored(runs.frequent(), "frequent-lines")

    keys = F.explode(F.array_distinct(F.filter(F.transform(_lines(F.col("text")), _key), lambda k: k.isNotNull())))
    shared = documents.select(row.alias("_row"), keys.alias("key")).select("_row", "key.*").join(frequent, KEY, "left_semi")
    shared = shared.groupBy("_row").agg(F.collect_set(F.struct(*KEY)).alias("_shared"))
    names = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    lines = documents.select(*names, row.alias("_row")).join(shared, "_row", "left").withColumn("_lines", _lines(F.col("text")))
    keep = F.when(F.col("_shared").isNull(), F.col("_lines")).otherwise(
        F.filter("_lines", lambda line: ~F.coalesce(F.array_contains("_shared", _key(line)), F.lit(False)))
    )
    return lines.withColumn("_kept", keep).select(
        *(F.array_join("_kept", "\n").alias(c) if c == "text" else F.col(c) for c in names),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size("_kept")).cast("long").alias("n_dropped"),
    )
