"""Forecasting jobs beyond the next month's mean: late data, new products, demand levels and whole quarters.

Each returns its forecasts, and keeps a summary of their accuracy where later sessions find it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import horizons, late_lines, launches, metrics, models, quantiles
from shelfcast.params import M2, ModelParams
from shelfcast.plans.ledger import Ledger, materialise

PARAMS = ModelParams()


def _accuracy(rows: DataFrame, by: list[str], forecasts: list[str]) -> DataFrame:
    """wMAPE and bias per group of each forecast column."""
    long = rows.filter(F.col("actual").isNotNull()).unpivot([*by, "actual"], forecasts, "forecast", "prediction")
    return metrics.forecast_metrics(long, [*by, "forecast"], raw=None).select(*by, "forecast", "wmape", "bias", "n_rows")


def forecast_as_known(spark: SparkSession, root: str) -> DataFrame:
    """The moving average's back-test beside the same forecast from lines that had arrived by then."""
    led = Ledger.of(spark, root)

    def build():
        arrivals = late_lines.units_by_arrival(led.raw, led.exclusions, led.calendar, led.rules)
        rows = materialise(late_lines.forecast_as_known(led.backtest, arrivals))
        led.keep("known-demand-accuracy", _accuracy(rows, ["forecast_origin"], ["prediction_final", "prediction_known"]))
        return rows

    return led._memo("forecast_as_known", build)


def cold_start_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Sales of new products from day 15 to 90, forecast on day 14."""
    led = Ledger.of(spark, root)
    return led._memo("cold_start", lambda: launches.cold_start_forecast(materialise(launches.launches(led.clean, led.calendar))))


def quantile_stock_levels(spark: SparkSession, root: str, params: ModelParams = PARAMS) -> DataFrame:
    """Demand levels of the hold-out months, replayed as stock."""
    led = Ledger.of(spark, root)

    def build():
        train = led.features.filter(F.col("target_month").between(*led.split.train))
        fitted = quantiles.fit_levels(train, params.absolute)
        led.keep("demand-level-shares", quantiles.training_shares(quantiles.demand_levels(train, fitted)))
        rows = materialise(quantiles.replay(quantiles.demand_levels(led.features.filter(F.col("target_month").between(*led.split.holdout)), fitted)))
        led.keep("demand-level-outcomes", quantiles.outcomes(rows))
        return rows

    return led._memo(f"quantile_stock_levels:{params}", build)


def quarter_start_forecast(spark: SparkSession, root: str, params: ModelParams = PARAMS) -> DataFrame:
    """All three months of each quarter, forecast before it starts, beside the moving average."""
    led = Ledger.of(spark, root)

    def build():
        rows = materialise(horizons.quarter_folds(horizons.months_ahead(led.features, led.panel, led.calendar), *led.split.quarter_origins))
        fitted = models.fit_models(rows, (M2,), params)
        keep = ("stock_code", "forecast_origin", "target_month", "horizon", "y", "rolling_mean_3")
        out = materialise(horizons.quarter_start_forecast(models.predict(rows.filter("not is_train"), fitted, keep)))
        both = ["ma3_prediction", "prediction"]
        led.keep("quarter-start-accuracy", _accuracy(out, ["horizon"], both))
        led.keep("quarter-start-totals", out.groupBy("stock_code", "quarter").agg(*(F.sum(c).alias(c) for c in ("actual", *both)), F.count("actual").alias("n_actual_months")))
        return out

    return led._memo(f"quarter_start:{params}", build)
