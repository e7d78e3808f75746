"""Leak-free point-in-time features and temporal splits.

For a target month t every feature reads months up to t-1 only. Windows run
over a per-product grid that starts with the data set (months before a launch
are observed zeros) rather than over the panel, which starts at first sale.
The grid for a product begins at most a few months before its launch: a
window never looks back further than six months, so older zeros cannot change
a feature, and the grid stays proportional to the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.months import index_month, month_index, to_index
from shelfcast.params import Calendar, SplitConfig

FEATURE_TABLE_COLUMNS = (
    "stock_code",
    "forecast_origin",
    "target_month",
    "lag_1",
    "lag_2",
    "lag_3",
    "rolling_mean_3",
    "rolling_mean_6",
    "rolling_median_6",
    "rolling_std_3",
    "rolling_max_6",
    "nonzero_months_6",
    "months_since_last_sale",
    "product_age_months",
    "invoice_count_lag_1",
    "avg_unit_price_lag_1",
    "target_month_of_year",
    "target_quarter",
    "y",
    "is_active",
)

LOOKBACK = 6


def _w() -> Window:
    return Window.partitionBy("stock_code").orderBy("month_idx")


def feature_grid(panel: DataFrame, calendar: Calendar, last_target: str) -> DataFrame:
    """Per product: months from max(data start, first sale - 6) to the later of panel end and last target.

    Measures are 0 where the panel has no row; ``first_idx`` is the first sale.
    """
    p = panel.withColumn("month_idx", month_index(F.col("month")))
    start = to_index(calendar.first_month)
    bounds = p.groupBy("stock_code").agg(
        F.min(F.when(F.col("units_sold") > 0, F.col("month_idx"))).alias("first_idx"),
        F.max("month_idx").alias("last_idx"),
    )
    lo = F.greatest(F.lit(start), F.col("first_idx") - LOOKBACK)
    hi = F.greatest(F.col("last_idx"), F.lit(to_index(last_target)))
    grid = bounds.filter(F.col("first_idx").isNotNull()).select(
        "stock_code", "first_idx", F.explode(F.sequence(lo, hi)).alias("month_idx")
    )
    cols = p.select("stock_code", "month_idx", "units_sold", "invoice_count", "avg_unit_price")
    g = grid.join(cols, ["stock_code", "month_idx"], "left")
    return g.withColumn("units", F.coalesce(F.col("units_sold"), F.lit(0)).cast("long")).withColumn(
        "has_row", F.col("units_sold").isNotNull()
    )


def window_features(grid: DataFrame, k: int = 6) -> DataFrame:
    """All fifteen features, y and the activity flag on every grid row."""

    w = _w()

    def frame(n: int) -> Window:
        return w.rowsBetween(-n, -1)

    sale_idx = F.when(F.col("units") > 0, F.col("month_idx"))
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    t = F.col("month_idx")
    moy = (t - F.floor(t / 12) * 12 + 1).cast("long")
    return grid.select(
        "stock_code",
        "month_idx",
        index_month(t - 1).alias("forecast_origin"),
        index_month(t).alias("target_month"),
        F.lag("units", 1).over(w).alias("lag_1"),
        F.lag("units", 2).over(w).alias("lag_2"),
        F.lag("units", 3).over(w).alias("lag_3"),
        F.avg("units").over(frame(3)).alias("rolling_mean_3"),
        F.avg("units").over(frame(6)).alias("rolling_mean_6"),
        F.percentile(F.col("units").cast("double"), F.lit(0.5)).over(frame(6)).alias("rolling_median_6"),
        F.stddev_pop("units").over(frame(3)).alias("rolling_std_3"),
        F.max("units").over(frame(6)).alias("rolling_max_6"),
        F.count_if(F.col("units") > 0).over(frame(6)).cast("long").alias("nonzero_months_6"),
        (t - F.max(sale_idx).over(prior)).cast("long").alias("months_since_last_sale"),
        (t - F.min(sale_idx).over(prior)).cast("long").alias("product_age_months"),
        F.lag(F.coalesce(F.col("invoice_count"), F.lit(0)), 1).over(w).cast("long").alias("invoice_count_lag_1"),
        F.lag("avg_unit_price", 1).over(w).alias("avg_unit_price_lag_1"),
        moy.alias("target_month_of_year"),
        F.ceil(moy / 3).cast("long").alias("target_quarter"),
        F.col("units").alias("y"),
        (F.coalesce(F.sum("units").over(frame(k)), F.lit(0)) > 0).alias("is_active"),
    )


def build_features(
    panel: DataFrame,
    calendar: Calendar = Calendar(),
    split: SplitConfig = SplitConfig(),
    first_target: str | None = None,
    last_target: str | None = None,
) -> DataFrame:
    """Feature rows for active products and targets in range; filtered after the windows."""
    first_target = first_target or split.first_target
    last_target = last_target or split.last_target
    grid = feature_grid(panel, calendar, last_target)
    feats = window_features(grid, split.k)
    keep = (
        F.col("is_active")
        & (F.col("month_idx") >= to_index(first_target))
        & (F.col("month_idx") <= to_index(last_target))
    )
    return feats.filter(keep).select(*FEATURE_TABLE_COLUMNS)


def features_for_origin(
    panel: DataFrame,
    origin: str,
    calendar: Calendar = Calendar(),
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Features for the single target origin+1, without y; the target month itself is never read."""
    target = _month_str(to_index(origin) + 1)
    return build_features(panel, calendar, split, target, target).drop("y")


def _month_str(idx: int) -> str:
    return f"{idx // 12:04d}-{idx % 12 + 1:02d}"


def temporal_split(features: DataFrame, split: SplitConfig = SplitConfig()) -> DataFrame:
    """Inclusive train, validation and hold-out flags per feature row."""
    tm = F.col("target_month")
    return features.select(
        "stock_code",
        "target_month",
        tm.between(*split.train).alias("is_train"),
        tm.between(*split.validation).alias("is_validation"),
        tm.between(*split.holdout).alias("is_holdout"),
    )


def origin_table(spark, split: SplitConfig = SplitConfig()) -> DataFrame:
    """One row per back-test origin with its test month and validation flag."""
    lo, hi = to_index(split.origins[0]), to_index(split.origins[1])
    rows = []
    for o in range(lo, hi + 1):
        test = _month_str(o + 1)
        rows.append((_month_str(o), o, test, split.validation[0] <= test <= split.validation[1]))
    return spark.createDataFrame(rows, "origin string, origin_idx int, test_month string, is_validation_fold boolean")


def rolling_folds(features: DataFrame, split: SplitConfig = SplitConfig()) -> DataFrame:
    """Expanding folds: train rows with target in [first train target, origin], test rows at origin+1.

    The origin table has one row per origin (a size fixed by the calendar), so
    the range join broadcasts it.
    """
    origins = F.broadcast(origin_table(features.sparkSession, split))
    f = features.select("stock_code", "target_month").withColumn("t_idx", month_index(F.col("target_month")))
    cond = (
        (F.col("t_idx") <= F.col("origin_idx")) & (F.col("target_month") >= F.lit(split.train[0]))
    ) | (F.col("target_month") == F.col("test_month"))
    j = f.join(origins, cond, "inner")
    return j.select(
        "origin",
        "stock_code",
        "target_month",
        F.when(F.col("target_month") == F.col("test_month"), "test").otherwise("train").alias("role"),
        "is_validation_fold",
    )
