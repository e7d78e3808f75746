"""Forecasts of a whole quarter before it starts, with a model of its own for each month ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.months import index_month, month_index, quarter_label, shift, to_index
from shelfcast.params import Calendar

HORIZONS = (1, 2, 3)


def months_ahead(features: DataFrame, panel: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Feature rows as known at each origin, once per ``horizon``, with the units so many months later as ``y``.

    The two calendar features are those of the target month. ``y`` is null after the last full month.
    """
    target = month_index(F.col("forecast_origin")) + F.col("horizon")
    rows = features.drop("y", "target_month").withColumn("horizon", F.explode(F.array(*map(F.lit, HORIZONS)))).withColumn("target_month", index_month(target))
    of_year = F.substring("target_month", 6, 2).cast("long")
    rows = rows.withColumns({"target_month_of_year": of_year, "target_quarter": F.ceil(of_year / 3).cast("long")})
    units = panel.select("stock_code", F.col("month").alias("target_month"), F.col("units_sold").alias("_units"))
    known = F.col("target_month") <= calendar.last_full_month
    return rows.join(units, ["stock_code", "target_month"], "left").withColumn("y", F.when(known, F.coalesce("_units", F.lit(0)))).drop("_units")


def quarter_folds(rows: DataFrame, first_origin: str, last_origin: str) -> DataFrame:
    """Training and test rows of one ``fold`` per quarter's origin and horizon.

    A fold learns from targets up to its origin, and forecasts the rows of the origin itself.
    """
    origins = [shift(first_origin, k) for k in range(0, to_index(last_origin) - to_index(first_origin) + 1, 3)]
    rows = rows.withColumn("_origin", F.explode(F.array(*map(F.lit, origins))))
    is_train = F.col("target_month") <= F.col("_origin")
    rows = rows.filter(is_train | (F.col("forecast_origin") == F.col("_origin")))
    return rows.withColumns({"is_train": is_train, "fold": F.concat_ws("+", "_origin", "horizon")}).drop("_origin")


def quarter_start_forecast(scored: DataFrame) -> DataFrame:
    """Forecasts in the published order; ``scored`` has the test rows with ``prediction_raw``."""
    return scored.select(
        "stock_code",
        quarter_label(F.col("target_month")).alias("quarter"),
        "forecast_origin",
        "target_month",
        F.col("horizon").cast("long").alias("horizon"),
        F.col("y").cast("double").alias("actual"),
        F.col("rolling_mean_3").cast("double").alias("ma3_prediction"),
        F.greatest("prediction_raw", F.lit(0.0)).alias("prediction"),
    )
