"""Coverage sample: a small raw extract that keeps whole product histories and every defect kind.

Rows are chosen in one filtering pass over the ledger, so each input row is
output at most once. What to keep is decided on small key sets, each bounded
by its sampling parameter: the seeded-hash product codes, the content hashes
of the top rows per defect kind, and one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.months import month_range, ts_month
from shelfcast.functions.text import normal_code, starts_with_any, strip
from shelfcast.operators.cleaning import LINE_KEY
from shelfcast.params import Calendar, CleaningRules

DEFAULT_MINIMUMS = {"cancellation": 200, "bad_quantity": 100, "bad_price": 100, "duplicate": 100}


def coverage_sample(
    raw: DataFrame,
    exclusions: DataFrame,
    n_codes: int = 210,
    minimums: dict[str, int] | None = None,
    seed: int = 42,
    calendar: Calendar = Calendar(),
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    minimums = {**DEFAULT_MINIMUMS, **(minimums or {})}
    code = normal_code(F.col("stock_code"))
    inv = strip(F.col("invoice"))
    row_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in raw.columns])
    group_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in LINE_KEY])
    r = raw.withColumn("_code", code).withColumn("_h", row_hash).withColumn("_g", group_hash)

    codes = (
        r.select("_code").distinct().orderBy(F.xxhash64(F.lit(seed), F.col("_code")), "_code").limit(n_codes)
        .withColumn("_pick_code", F.lit(True))
    )
    listed = exclusions.select(normal_code(F.col("stock_code")).alias("_code")).distinct().withColumn("_listed", F.lit(True))

    def top(cond: Column, n: int) -> DataFrame:
        return r.filter(cond).select("_h").orderBy("_h").limit(n)

    is_c = starts_with_any(inv, rules.cancellation_prefixes)
    picks = (
        top(is_c, minimums["cancellation"])
        .unionByName(top(F.coalesce(F.col("quantity") <= 0, F.lit(False)) & ~is_c, minimums["bad_quantity"]))
        .unionByName(top(F.coalesce(F.col("price") <= 0, F.lit(False)), minimums["bad_price"]))
    )
    months = month_range(calendar.first_month, calendar.partial_month)
    per_month = (
        r.withColumn("_m", ts_month(F.col("invoice_date")))
        .filter(F.col("_m").isin(months))
        .groupBy("_m")
        .agg(F.min("_h").alias("_h"))
        .select("_h")
    )
    picks = picks.unionByName(per_month).distinct().withColumn("_pick_row", F.lit(True))
    repeated = (
        r.groupBy("_g").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        .orderBy("_g").limit(minimums["duplicate"]).select("_g").withColumn("_pick_group", F.lit(True))
    )
    j = (
        r.join(F.broadcast(codes), "_code", "left")
        .join(listed, "_code", "left")
        .join(F.broadcast(picks), "_h", "left")
        .join(F.broadcast(repeated), "_g", "left")
    )
    keep = (
        F.coalesce(F.col("_pick_code"), F.lit(False))
        | F.coalesce(F.col("_listed"), F.lit(False))
        | starts_with_any(inv, rules.adjustment_prefixes)
        | F.coalesce(F.col("_pick_row"), F.lit(False))
        | F.coalesce(F.col("_pick_group"), F.lit(False))
    )
    return j.filter(keep).select(*raw.columns)
