"""Quarterly roll-up of one-step-ahead forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.months import month_range, quarter_label
from shelfcast.operators.metrics import _ratio

QUARTERLY_COLUMNS = (
    "stock_code",
    "quarter",
    "model",
    "forecast_sum",
    "actual_sum",
    "n_months",
    "complete",
    "months_included",
    "estimate_type",
)


def quarterly_forecast(backtest: DataFrame, models: tuple[str, ...]) -> DataFrame:
    """Per product, calendar quarter and model: sums over forecast months; complete at 3 months."""
    rows = backtest.filter(F.col("model").isin(list(models)) & F.col("prediction").isNotNull())
    g = rows.groupBy("stock_code", quarter_label(F.col("target_month")).alias("quarter"), "model").agg(
        F.sum("prediction").alias("forecast_sum"),
        F.sum("actual").alias("actual_sum"),
        F.count_distinct("target_month").cast("long").alias("n_months"),
        F.array_join(F.array_sort(F.collect_set("target_month")), ";").alias("months_included"),
    )
    return g.select(
        "stock_code",
        "quarter",
        "model",
        F.col("forecast_sum").cast("double"),
        F.col("actual_sum").cast("double"),
        "n_months",
        (F.col("n_months") == 3).alias("complete"),
        "months_included",
        F.lit("backtest").alias("estimate_type"),
    )


def rolling_quarter_estimate(plan: DataFrame, panel: DataFrame, target: str, model: str) -> DataFrame:
    """Quarter-to-date actual units plus next month's forecast, per forecast product."""
    year, mon = target.split("-")
    q_first_mon = (int(mon) - 1) // 3 * 3 + 1
    q_first = f"{year}-{q_first_mon:02d}"
    months = month_range(q_first, target)
    prior = months[:-1]
    fc = plan.filter(F.col("status") == "Forecast").select("stock_code", "forecast")
    if prior:
        so_far = (
            panel.filter(F.col("month").isin(prior))
            .groupBy("stock_code")
            .agg(F.sum("units_sold").alias("_so_far"))
        )
        fc = fc.join(so_far, "stock_code", "left")
    else:
        fc = fc.withColumn("_so_far", F.lit(0))
    quarter = f"{year}-Q{(int(mon) - 1) // 3 + 1}"
    return fc.select(
        "stock_code",
        F.lit(quarter).alias("quarter"),
        F.lit(model).alias("model"),
        (F.coalesce(F.col("_so_far"), F.lit(0)).cast("double") + F.col("forecast")).alias("forecast_sum"),
        F.lit(None).cast("double").alias("actual_sum"),
        F.lit(len(months)).cast("long").alias("n_months"),
        F.lit(False).alias("complete"),
        F.lit(";".join(months)).alias("months_included"),
        F.lit("actuals+next_month_forecast").alias("estimate_type"),
    )


def quarterly_metrics(quarterly: DataFrame) -> DataFrame:
    """wMAPE and bias of complete quarters per model, overall ('all') and per quarter."""
    c = quarterly.filter(F.col("complete"))
    g = c.groupingSets([["model"], ["model", "quarter"]], "model", "quarter").agg(
        F.sum(F.abs(F.col("actual_sum") - F.col("forecast_sum"))).alias("_abs"),
        F.sum(F.col("forecast_sum") - F.col("actual_sum")).alias("_diff"),
        F.sum("actual_sum").alias("_act"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.grouping_id().alias("_gid"),
    )
    overall = F.col("_gid") == 1
    return g.select(
        "model",
        F.when(overall, "all").otherwise(F.lit("quarter")).alias("scope"),
        F.when(overall, "all").otherwise(F.col("quarter")).alias("quarter"),
        _ratio(F.col("_abs"), F.col("_act")).alias("wmape"),
        _ratio(F.col("_diff"), F.col("_act")).alias("bias"),
        "n_rows",
    )
