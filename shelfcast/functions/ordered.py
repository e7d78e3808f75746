"""Global running sums and exact order statistics without a single-task window.

An unpartitioned window (``Window.orderBy(...)``) sends every row to one
task. Here rows are range-partitioned by the sort key and its tie columns, each
partition is ordered on its own, and the sums of earlier partitions — one row
per partition — are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import ensure_checkpoint_dir


def global_running(
    df: DataFrame,
    sort_key: str,
    descending: bool,
    tie_columns: list[str],
    weight: str | None = None,
) -> DataFrame:
    """Add ``_rank`` (1..n), ``_running`` (inclusive running sum of ``weight``),
    ``_total_n`` (rows) and ``_total`` (sum of ``weight``).

    Rows are ordered by ``sort_key`` (numeric; descending if asked), then by the
    tie columns ascending. Without a weight the running sum counts rows.
    """
    key = F.col(sort_key).cast("double")
    src = df.withColumn("_key", -key if descending else key).withColumn("_w", F.col(weight) if weight else F.lit(1))
    order = [F.col("_key").asc()] + [F.col(c).asc() for c in tie_columns]
    # The checkpoint fixes which rows share a partition; later steps rely on it.
    ensure_checkpoint_dir(df.sparkSession)
    src = src.repartitionByRange(*order).withColumn("_bucket", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_bucket").orderBy(*order)
    local = src.withColumn("_lrank", F.row_number().over(w)).withColumn(
        "_lsum", F.sum("_w").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    totals = src.groupBy("_bucket").agg(F.count("*").alias("_bn"), F.sum("_w").alias("_bs"))
    # One row per partition, so a single task can order them.
    prior = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_bn").over(prior), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_bs").over(prior), F.lit(0)).alias("_off_s"),
        F.sum("_bn").over(Window.partitionBy()).alias("_total_n"),
        F.sum("_bs").over(Window.partitionBy()).alias("_total"),
    )
    out = local.join(offsets, "_bucket")
    return out.withColumn("_rank", (F.col("_lrank") + F.col("_off_n")).cast("long")).withColumn(
        "_running", F.col("_lsum") + F.col("_off_s")
    ).drop("_key", "_w", "_bucket", "_lrank", "_lsum", "_off_n", "_off_s")


def _positions(n: Column, q: Column) -> tuple[Column, Column, Column]:
    pos = (n - 1).cast("double") * q
    lo = F.floor(pos)
    hi = F.ceil(pos)
    return lo, hi, pos - lo


def grouped_quantiles(
    hist: DataFrame,
    group_cols: list[str],
    value: str,
    count: str,
    qs: list[float],
) -> DataFrame:
    """Exact quantiles per group from a (group, value, count) histogram.

    Linear interpolation between order statistics at 0-based position
    (n - 1) * q. Rows are dealt out by group and value, so a large group spreads
    over many tasks: each sorts its own range, and starts counting where the
    group's earlier ranges end. Returns group columns, ``q``, ``value`` and ``n``
    (the group's total count).
    """
    ensure_checkpoint_dir(hist.sparkSession)
    # The checkpoint fixes which rows share a range; later steps rely on it.
    src = hist.repartitionByRange(*group_cols, value).withColumn("_range", F.spark_partition_id()).checkpoint()
    ranges = src.groupBy(*group_cols, "_range").agg(F.sum(count).alias("_in_range"))
    # One row per group and range, however many values these hold.
    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        *[F.col(c).alias(f"_of_{c}") for c in group_cols],
        F.col("_range").alias("_of_range"),
        F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_in_range").over(group).alias("_n"),
    )
    same = F.col("_range") == F.col("_of_range")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    own = Window.partitionBy(*group_cols, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = src.withColumn("_own", F.sum(count).over(own)).join(starts, same).withColumn("_cum", F.col("_own") + F.col("_before"))
    return _pick(cum.select(*group_cols, value, count, "_cum", "_n"), group_cols, value, count, qs)


def global_quantiles(hist: DataFrame, value: str, count: str, qs: list[float]) -> DataFrame:
    """Exact quantiles of one large population from its (value, count) histogram."""
    ran = global_running(hist, value, False, [], weight=count)
    cum = ran.withColumnRenamed("_running", "_cum").withColumnRenamed("_total", "_n").drop("_total_n")
    return _pick(cum, [], value, count, qs)


def _pick(cum: DataFrame, group_cols: list[str], value: str, count: str, qs: list[float]) -> DataFrame:
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    x = cum.withColumn("q", F.explode(qarr))
    lo, hi, _ = _positions(F.col("_n"), F.col("q"))
    start = F.col("_cum") - F.col(count)
    x = x.withColumn("_lo", lo).withColumn("_hi", hi)
    covers_lo = (start <= F.col("_lo")) & (F.col("_lo") < F.col("_cum"))
    covers_hi = (start <= F.col("_hi")) & (F.col("_hi") < F.col("_cum"))
    x = x.filter(covers_lo | covers_hi)
    agg = x.groupBy(*group_cols, "q").agg(
        F.max(F.when(covers_lo, F.col(value))).alias("_vlo"),
        F.max(F.when(covers_hi, F.col(value))).alias("_vhi"),
        F.first("_n").alias("_n"),
    )
    lo2, _, frac = _positions(F.col("_n"), F.col("q"))
    return agg.select(
        *group_cols,
        "q",
        (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).cast("double").alias("value"),
        F.col("_n").cast("long").alias("n"),
    )
