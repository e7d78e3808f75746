"""Rule baselines and the rolling-origin back-test table.

B1 repeats last month, B2 is the three-month mean, B3 is the panel's units
twelve months before the target (null, not 0, when the panel has no row then:
before launch the product had no observed history). All three come from one
plan over the feature table; the back-test is the same rows restricted to the
back-test targets, so no per-origin loop is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.months import month_index, shift
from shelfcast.params import B1, B2, B3, SplitConfig

BACKTEST_COLUMNS = (
    "forecast_origin",
    "target_month",
    "stock_code",
    "model",
    "actual",
    "prediction_raw",
    "prediction",
    "residual",
)


def seasonal_naive(features: DataFrame, panel: DataFrame, lag: int = 12) -> DataFrame:
    """Feature rows with ``b3``: panel units at target - lag months, null without a panel row."""
    past = panel.select(
        "stock_code",
        (month_index(F.col("month")) + lag).alias("_t_idx"),
        F.col("units_sold").cast("double").alias("b3"),
    )
    f = features.withColumn("_t_idx", month_index(F.col("target_month")))
    return f.join(past, ["stock_code", "_t_idx"], "left").drop("_t_idx")


def finish_predictions(df: DataFrame) -> DataFrame:
    """Clip at 0 (null stays null) and compute the residual actual - prediction."""
    raw = F.col("prediction_raw")
    pred = F.when(raw.isNotNull(), F.greatest(raw, F.lit(0.0)))
    return df.withColumn("prediction", pred).withColumn("residual", F.col("actual") - F.col("prediction"))


def predict_baselines(features: DataFrame, panel: DataFrame) -> DataFrame:
    """All three baselines in long format; null B3 rows are kept."""
    f = seasonal_naive(features, panel).select(
        "forecast_origin",
        "target_month",
        "stock_code",
        F.col("y").cast("double").alias("actual"),
        F.col("lag_1").cast("double").alias(B1),
        F.col("rolling_mean_3").cast("double").alias(B2),
        F.col("b3").alias(B3),
    )
    long = f.unpivot(
        ["forecast_origin", "target_month", "stock_code", "actual"],
        [B1, B2, B3],
        "model",
        "prediction_raw",
    )
    return finish_predictions(long).select(*BACKTEST_COLUMNS)


def baseline_backtest(features: DataFrame, panel: DataFrame, split: SplitConfig = SplitConfig()) -> DataFrame:
    """Baseline predictions for targets origin+1 over the back-test origins."""
    first = shift(split.origins[0], 1)
    last = shift(split.origins[1], 1)
    f = features.filter(F.col("target_month").between(first, last))
    return predict_baselines(f, panel)


def holdout_rows(backtest: DataFrame, split: SplitConfig = SplitConfig()) -> DataFrame:
    return backtest.filter(F.col("target_month").between(*split.holdout))
