"""What a forecast would have been on the lines that had arrived by then."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.months import month_index, ts_index
from shelfcast.operators import cleaning
from shelfcast.params import B2, Calendar, CleaningRules

WINDOW = 3  # months of the moving average


def units_by_arrival(raw: DataFrame, exclusions: DataFrame, calendar: Calendar = Calendar(), rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Clean units per product, month of sale and month of arrival. Of repeated lines the first to arrive counts."""
    lines = cleaning.tag_drop_step(cleaning.normalise_keys(raw, calendar), exclusions, rules).filter(F.col("drop_step").isNull())
    once = lines.groupBy(*cleaning.LINE_KEY).agg(F.min("loaded_at").alias("loaded_at"))
    return once.groupBy("stock_code", ts_index(F.col("invoice_date")).alias("sold"), ts_index(F.col("loaded_at")).alias("arrived")).agg(
        F.sum("quantity").alias("units")
    )


def forecast_as_known(backtest: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each moving-average forecast beside the one from lines that had arrived before its target month.

    A month without such lines counts as 0, so a product unknown at the origin is forecast 0.
    """
    target = F.col("sold") + F.col("ahead")
    known = F.coalesce(F.col("arrived") < target, F.lit(False))
    sums = arrivals.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(WINDOW)))).groupBy("stock_code", target.alias("_target")).agg(
        F.sum(F.when(known, F.col("units")).otherwise(0)).alias("_known"), F.sum(F.when(known, 0).otherwise(F.col("units"))).alias("_late")
    )
    rows = backtest.filter(F.col("model") == B2).withColumn("_target", month_index(F.col("target_month")))
    return rows.join(sums, ["stock_code", "_target"], "left").select(
        "forecast_origin",
        "target_month",
        "stock_code",
        "actual",
        F.col("prediction").alias("prediction_final"),
        (F.coalesce("_known", F.lit(0)) / F.lit(float(WINDOW))).alias("prediction_known"),
        F.coalesce("_late", F.lit(0)).cast("long").alias("late_units"),
    )
