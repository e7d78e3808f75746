"""Fold and total tables without reference SQL, checked by brute force on the feature and hold-out tables."""

from __future__ import annotations

from shelfcast.functions.months import month_range, shift
from shelfcast.plans import core


def test_rolling_folds(spark, sf0001):
    feats = core.build_features(spark, sf0001).select("stock_code", "target_month").toPandas()
    got = core.rolling_folds(spark, sf0001).toPandas()
    want = []
    for o in month_range("2021-08", "2023-01"):
        test_month = shift(o, 1)
        val = "2022-04" <= test_month <= "2022-08"
        for r in feats.itertuples(index=False):
            if "2021-06" <= r.target_month <= o:
                want.append((o, r.stock_code, r.target_month, "train", val))
            elif r.target_month == test_month:
                want.append((o, r.stock_code, r.target_month, "test", val))
    cols = ["origin", "stock_code", "target_month", "role", "is_validation_fold"]
    got_rows = sorted(map(tuple, got[cols].itertuples(index=False, name=None)))
    assert got_rows == sorted(want)


def test_actual_vs_forecast(spark, sf0001):
    wide = core.predictions_wide(spark, sf0001).toPandas()
    got = core.actual_vs_forecast(spark, sf0001).toPandas().set_index(["model", "target_month"])
    for col in [c for c in wide.columns if c.startswith("pred_")]:
        model = col[len("pred_"):]
        scored = wide[wide[col].notna()]
        per = scored.groupby("target_month").agg(a=("actual", "sum"), f=(col, "sum"), n=(col, "size"))
        for month, r in per.iterrows():
            g = got.loc[(model, month)]
            assert abs(g["actual_total"] - r["a"]) < 1e-6
            assert abs(g["forecast_total"] - r["f"]) < 1e-6
            assert g["n_rows"] == r["n"]
    assert len(got) == sum(wide[c].notna().groupby(wide["target_month"]).any().sum() for c in wide.columns if c.startswith("pred_"))


def test_product_timeline(spark, sf0001):
    panel = core.build_panel(spark, sf0001).toPandas()
    bt = core.baseline_backtest(spark, sf0001).toPandas()
    plan = core.inventory_plan(spark, sf0001).toPandas()
    got = core.product_timeline(spark, sf0001).toPandas()
    hist = panel[panel["month"] <= "2023-02"]
    fc = plan[plan["status"] == "Forecast"]
    assert len(got) == len(hist) + len(fc)
    b2 = bt[bt["model"] == "B2_ma3"].set_index(["stock_code", "target_month"])["prediction"]
    rows = got.set_index(["stock_code", "month"])
    for r in hist.itertuples(index=False):
        g = rows.loc[(r.stock_code, r.month)]
        assert g["actual"] == r.units_sold
        want = b2.get((r.stock_code, r.month))
        assert (g["backtest_forecast"] != g["backtest_forecast"] and (want is None or want != want)) or abs(
            g["backtest_forecast"] - want
        ) < 1e-9
    for r in fc.itertuples(index=False):
        g = rows.loc[(r.stock_code, "2023-03")]
        assert abs(g["next_forecast"] - r.forecast) < 1e-9
        assert abs(g["band_high"] - (r.forecast + 1.645 * r.sigma)) < 1e-6
        assert abs(g["band_low"] - max(0.0, r.forecast - 1.645 * r.sigma)) < 1e-6
        assert g["target_inventory"] == r.target_inventory
    selling = hist[hist["units_sold"] > 0].groupby("stock_code")["month"].agg(["min", "max"])
    for code, s in selling.iterrows():
        sub = got[got["stock_code"] == code]
        assert set(sub["first_sale_month"]) == {s["min"]} and set(sub["last_sale_month"]) == {s["max"]}
