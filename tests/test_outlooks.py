"""Late lines, launches, demand levels and quarters: later data never changes an earlier forecast."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import horizons, late_lines, launches, models, quantiles
from shelfcast.params import B2, M2, BoostParams, ModelParams
from shelfcast.plans import outlooks
from shelfcast.plans.ledger import Ledger

SMALL = ModelParams(poisson=BoostParams(0.3, 4, 5))
LINE = "invoice string, stock_code string, description string, quantity long, invoice_date timestamp_ntz, price double, customer_id long, country string, source_sheet string, loaded_at timestamp_ntz"


def test_a_line_counts_once_it_has_arrived(spark):
    def line(invoice, sold, arrived, units):
        return (invoice, "10001", "MUG", units, sold, 1.0, None, "UK", "book_1", arrived)

    sold = datetime(2022, 4, 30)
    lines = [
        line("1", sold, datetime(2022, 5, 1), 30),
        line("2", sold, datetime(2022, 4, 30, 23, 59), 3),
        line("3", sold, datetime(2022, 6, 2), 6),
        line("3", sold, datetime(2022, 4, 30), 6),  # a repeat; the first copy to arrive counts
    ]
    exclusions = spark.createDataFrame([], "stock_code string, status string")
    arrivals = late_lines.units_by_arrival(spark.createDataFrame(lines, LINE), exclusions)
    backtest = spark.createDataFrame(
        [("2022-04", "2022-05", "10001", B2, 5.0, 13.0), ("2022-05", "2022-06", "10001", B2, 5.0, 13.0), ("2022-05", "2022-06", "10002", B2, 1.0, 0.0)],
        "forecast_origin string, target_month string, stock_code string, model string, actual double, prediction double",
    )
    got = {(r.stock_code, r.target_month): (r.prediction_known, r.late_units) for r in late_lines.forecast_as_known(backtest, arrivals).collect()}
    assert got == {("10001", "2022-05"): (3.0, 30), ("10001", "2022-06"): (13.0, 0), ("10002", "2022-06"): (0.0, 0)}


def test_a_later_sale_changes_no_earlier_launch_forecast(spark):
    start = date(2021, 3, 10)
    sales = [("old", start, 5)]
    for k in range(12):
        first = date(2021, 4, 1) + timedelta(20 * k)
        sales += [(f"p{k:02}", first, 2), (f"p{k:02}", first + timedelta(13), k + 1), (f"p{k:02}", first + timedelta(14), 3 * k), (f"p{k:02}", first + timedelta(89), 4)]

    def forecasts(rows):
        clean = spark.createDataFrame([(c, datetime(d.year, d.month, d.day, 9), n) for c, d, n in rows], "stock_code string, invoice_date timestamp_ntz, quantity long")
        return {r.stock_code: r for r in launches.cold_start_forecast(launches.launches(clean)).collect()}

    all_rows = forecasts(sales)
    assert "old" not in all_rows and all_rows["p00"].ratio is None
    sixth = all_rows["p05"]  # day 14 is 2021-07-23: two launches were complete
    assert sixth.n_earlier_launches == 2 and sixth.ratio == pytest.approx((4 / 3 + 7 / 4) / 2)
    assert sixth.actual_units == 19 and sixth.forecast_units == pytest.approx(8 * sixth.ratio)
    known = forecasts([s for s in sales if s[1] <= sixth.decision_date])
    assert known["p05"].forecast_units == sixth.forecast_units and known["p05"].actual_units is None


def test_demand_levels_hold_on_training_rows(spark, sf001):
    rows = outlooks.quantile_stock_levels(spark, sf001)
    shares = {r.level: r for r in Ledger.of(spark, sf001).kept("demand-level-shares").collect()}
    for level, margin in ((0.5, 0.05), (0.9, 0.03), (0.95, 0.03)):
        assert shares[level].share_below <= level + margin and shares[level].share_at_or_below >= level - margin
    levels = {}
    for r in rows.collect():
        levels.setdefault((r.stock_code, r.target_month), {})[r.level] = r.quantile_units
        assert r.fulfilled + r.shortage == r.actual and r.fulfilled + r.excess == r.target_inventory
    assert all(0 <= x[0.5] <= x[0.9] <= x[0.95] for x in levels.values())
    assert quantiles.outcomes(rows).count() == 3


def test_a_quarter_is_forecast_without_its_months(spark, sf0001):
    led = Ledger.of(spark, sf0001)

    def forecasts(features, panel):
        rows = horizons.quarter_folds(horizons.months_ahead(features, panel), "2022-03", "2022-06")
        fitted = models.fit_models(rows, (M2,), SMALL)
        keep = ("stock_code", "forecast_origin", "target_month", "horizon", "y", "rolling_mean_3")
        scored = horizons.quarter_start_forecast(models.predict(rows.filter("not is_train"), fitted, keep))
        return {(r.stock_code, r.target_month): r for r in scored.filter("forecast_origin = '2022-03'").collect()}

    changed = led.panel.withColumn("units_sold", F.when(F.col("month") > "2022-03", F.col("units_sold") * 9 + 500).otherwise(F.col("units_sold")))
    later = led.features.filter("forecast_origin > '2022-03'").withColumn("lag_1", F.col("lag_1") * 9 + 500)
    before = forecasts(led.features, led.panel)
    after = forecasts(led.features.filter("forecast_origin <= '2022-03'").unionByName(later), changed)
    assert {(r.horizon, r.target_month, r.quarter) for r in before.values()} == {(h, f"2022-{3 + h:02}", "2022-Q2") for h in (1, 2, 3)}
    assert before.keys() == after.keys()
    assert all(before[k].prediction == pytest.approx(after[k].prediction) and before[k].ma3_prediction == after[k].ma3_prediction for k in before)
    assert any(before[k].actual != after[k].actual for k in before)
