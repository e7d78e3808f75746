"""Forecast accuracy: ratios of sums, never means of ratios.

wMAPE = sum|a - f| / sum(a); bias = sum(f - a) / sum(a), the opposite sign of
the residual a - f. Both are null when sum(a) = 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.params import B2


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def metric_aggs(actual: str = "actual", forecast: str = "prediction") -> dict[str, Column]:
    a, f = F.col(actual), F.col(forecast)
    err = F.abs(a - f)
    return {
        "_abs": F.sum(err),
        "_diff": F.sum(f - a),
        "_sq": F.sum((a - f) * (a - f)),
        "n_rows": F.count(F.lit(1)),
        "sum_actual": F.sum(a),
        "sum_forecast": F.sum(f),
    }


def forecast_metrics(
    df: DataFrame,
    by: list[str],
    actual: str = "actual",
    forecast: str = "prediction",
    raw: str | None = "prediction_raw",
) -> DataFrame:
    """wmape, bias, mae, rmse, n_rows, sum_actual, sum_forecast, negative_share per group.

    Rows with a null forecast are not scored.
    """
    scored = df.filter(F.col(forecast).isNotNull())
    aggs = metric_aggs(actual, forecast)
    cols = [v.alias(k) for k, v in aggs.items()]
    if raw:
        cols.append(F.avg(F.when(F.col(raw) < 0, 1.0).otherwise(0.0)).alias("negative_share"))
    g = scored.groupBy(*by).agg(*cols)
    out = g.select(
        *by,
        _ratio(F.col("_abs"), F.col("sum_actual")).alias("wmape"),
        _ratio(F.col("_diff"), F.col("sum_actual")).alias("bias"),
        (F.col("_abs") / F.col("n_rows")).alias("mae"),
        F.sqrt(F.col("_sq") / F.col("n_rows")).alias("rmse"),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("sum_actual").cast("double").alias("sum_actual"),
        F.col("sum_forecast").cast("double").alias("sum_forecast"),
        *([F.col("negative_share")] if raw else []),
    )
    return out


def holdout_overall(predictions: DataFrame) -> DataFrame:
    """Per model: metrics on scored rows and coverage = scored / all rows."""
    m = forecast_metrics(predictions, ["model"])
    cov = predictions.groupBy("model").agg(
        F.count(F.lit(1)).alias("_all"), F.count("prediction").alias("_scored")
    )
    j = cov.join(m, "model", "left")
    return j.select(
        "model",
        "wmape",
        "bias",
        "mae",
        "rmse",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        "sum_actual",
        "sum_forecast",
        "negative_share",
        (F.col("_scored") / F.col("_all")).alias("coverage_share"),
    )


def holdout_by_month(predictions: DataFrame) -> DataFrame:
    m = forecast_metrics(predictions, ["model", "target_month"], raw=None)
    return m.select("model", "target_month", "wmape", "bias", "mae", "rmse", "n_rows")


def holdout_by_abc(predictions: DataFrame, abc: DataFrame) -> DataFrame:
    """Per model and class; a product without a class stops the job instead of dropping out."""
    j = predictions.join(abc.select("stock_code", "abc_class"), "stock_code", "left")
    guarded = j.withColumn(
        "abc_class",
        F.when(F.col("abc_class").isNull(), F.raise_error(F.concat(F.lit("no ABC class for "), F.col("stock_code"))))
        .otherwise(F.col("abc_class")),
    )
    m = forecast_metrics(guarded, ["model", "abc_class"], raw=None)
    return m.select("model", "abc_class", "wmape", "bias", "mae", "rmse", "n_rows", "sum_actual")


def backtest_by_origin(backtest: DataFrame) -> DataFrame:
    m = forecast_metrics(backtest, ["model", "forecast_origin"], raw=None)
    return m.select("model", "forecast_origin", "n_rows", "wmape", "bias")


def improvement_vs_baseline(overall: DataFrame, baseline: str = B2, meaningful_points: float = 2.0) -> DataFrame:
    """Baseline wMAPE minus each model's, in points and relative, with a meaningful flag."""
    # One row per model: a window over the whole table is bounded by the model count.
    j = overall.select(
        "model",
        "wmape",
        F.max(F.when(F.col("model") == baseline, F.col("wmape"))).over(Window.partitionBy()).alias("baseline_wmape"),
    )
    gain = F.col("baseline_wmape") - F.col("wmape")
    points = gain * 100
    return j.select(
        "model",
        F.lit(baseline).alias("baseline"),
        "wmape",
        "baseline_wmape",
        points.alias("improvement_points"),
        F.when((F.col("baseline_wmape") != 0) & F.col("baseline_wmape").isNotNull(), gain / F.col("baseline_wmape")).alias(
            "improvement_relative"
        ),
        F.coalesce(points >= F.lit(meaningful_points), F.lit(False)).alias("meaningful"),
    )


def backtest_consistency(by_origin: DataFrame, bias_threshold: float = 0.25) -> DataFrame:
    """Per model and origin, with the model's spread of wMAPE and high-bias origin count."""
    m = Window.partitionBy("model")
    ok = F.col("wmape").isNotNull()
    return by_origin.select(
        "model",
        "forecast_origin",
        "wmape",
        "bias",
        F.avg(F.when(ok, F.col("wmape"))).over(m).alias("mean_wmape"),
        F.stddev_samp(F.when(ok, F.col("wmape"))).over(m).alias("std_wmape"),
        F.min(F.when(ok, F.col("wmape"))).over(m).alias("min_wmape"),
        F.max(F.when(ok, F.col("wmape"))).over(m).alias("max_wmape"),
        F.avg(F.when(ok, F.col("bias"))).over(m).alias("mean_bias"),
        F.count_if(ok & (F.abs(F.col("bias")) > bias_threshold)).over(m).cast("long").alias("n_origins_over_bias"),
    )
