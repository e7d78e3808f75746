"""Hand-computed cases: tiny frames whose answers are worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, features, inventory, metrics, panel, quarterly, sigma
from shelfcast.params import Calendar, PolicyConfig, SplitConfig
from shelfcast.sources import files

RAW_SCHEMA = (
    "invoice string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
    "price double, customer_id bigint, country string, source_sheet string, loaded_at timestamp_ntz"
)
EXCL_SCHEMA = "stock_code string, reason string, status string"
DAY = datetime(2022, 3, 5, 10, 0)


def line(invoice="500001", code="10001", desc="RED MUG", qty=2, when=DAY, price=1.5, customer=13085, sheet="book_1"):
    return (invoice, code, desc, qty, when, price, customer, "United Kingdom", sheet, when)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def excl_df(spark, rows=(("POST", "postage", "confirmed"),)):
    return spark.createDataFrame(list(rows), EXCL_SCHEMA)


def test_normalise_keys_merges_case_and_padding(spark):
    raw = raw_df(spark, [line(code="85123A"), line(invoice="500002", code=" 85123a\t")])
    codes = {r[0] for r in cleaning.normalise_keys(raw).select("stock_code").collect()}
    assert codes == {"85123A"}


def test_returns_taken_from_cancellations_only(spark):
    raw = raw_df(spark, [line(), line(invoice="C500009", qty=-4), line(invoice="A500010", qty=1)])
    clean = cleaning.clean_transactions(raw, excl_df(spark))
    assert clean.count() == 1
    rets = cleaning.returns_lines(raw).collect()
    assert [(r["invoice"], r["quantity_abs"]) for r in rets] == [("C500009", 4)]


def test_stored_kept_lines_are_not_collapsed_again(spark, tmp_path):
    rows = [line(), line(), line(invoice="500002", desc="MUG"), line(invoice="500003", desc="MUG"), line(code="10002", desc=None)]
    store = lambda df, name: files.parquet_roundtrip(df, str(tmp_path / name))
    clean = cleaning.clean_transactions(raw_df(spark, rows), excl_df(spark), store=store)
    assert "Aggregate" not in clean._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(tuple(r) for r in clean.select("invoice", "stock_code", F.coalesce("description", F.lit("none"))).collect()) == [
        ("500001", "10001", "MUG"), ("500001", "10002", "none"), ("500002", "10001", "MUG"), ("500003", "10001", "MUG"),
    ]


def test_excluded_codes_removed_in_any_spelling(spark):
    raw = raw_df(spark, [line(), line(invoice="500002", code="POST"), line(invoice="500003", code="post ")])
    steps = cleaning.tag_drop_step(cleaning.normalise_keys(raw), excl_df(spark)).groupBy("drop_step").count()
    got = {r["drop_step"]: r["count"] for r in steps.collect()}
    assert got == {None: 1, 8: 2}


def test_review_needed_codes_are_kept(spark):
    raw = raw_df(spark, [line(code="GIFT")])
    excl = excl_df(spark, [("GIFT", "voucher", "review_needed")])
    assert cleaning.clean_transactions(raw, excl).count() == 1


def test_exact_repeats_collapse(spark):
    raw = raw_df(spark, [line(), line(sheet="book_2"), line(invoice="500002")])
    clean = cleaning.clean_transactions(raw, excl_df(spark))
    assert clean.count() == 2
    kept = clean.filter(F.col("invoice") == "500001").first()
    assert kept["source_sheet"] == "book_1"


def test_canonical_description_most_frequent_then_smallest(spark):
    rows = [
        line(invoice="1", code="20001", desc="ZEBRA MUG"),
        line(invoice="2", code="20001", desc="APPLE MUG"),
        line(invoice="3", code="20001", desc="APPLE MUG"),
        line(invoice="4", code="20002", desc="BLUE"),
        line(invoice="5", code="20002", desc="AMBER"),
    ]
    kept = cleaning.kept_lines(raw_df(spark, rows), excl_df(spark), Calendar(), cleaning.CleaningRules())
    got = {r["stock_code"]: r["description"] for r in cleaning.canonical_description(kept).collect()}
    assert got == {"20001": "APPLE MUG", "20002": "AMBER"}


def test_cleaning_waterfall_chains(spark, sf0001):
    from shelfcast.plans.core import cleaning_waterfall

    wf = cleaning_waterfall(spark, sf0001).orderBy("step_no").collect()
    assert [r["step_no"] for r in wf] == list(range(1, 11))
    for before, after in zip(wf, wf[1:]):
        assert after["rows_before"] == before["rows_after"]


def test_monthly_aggregate(spark):
    rows = [
        line(invoice="1", qty=10, price=2.0, customer=1),
        line(invoice="1", qty=5, price=4.0, customer=1, desc="RED MUG "),
        line(invoice="2", qty=5, price=2.0, customer=2),
    ]
    clean = cleaning.clean_transactions(raw_df(spark, rows), excl_df(spark))
    r = panel.monthly_aggregate(clean).first()
    assert (r["units_sold"], r["gross_revenue"], r["invoice_count"]) == (20, 50.0, 2)
    assert (r["sale_line_count"], r["customer_count"], r["max_line_qty"]) == (3, 2, 10)
    p = panel.build_panel(clean, cleaning.returns_lines(raw_df(spark, rows))).filter(F.col("month") == "2022-03").first()
    assert p["avg_unit_price"] == pytest.approx(2.5)


def test_zero_fill_runs_to_partial_month(spark):
    rows = [line(when=datetime(2022, 3, 1)), line(invoice="2", when=datetime(2022, 6, 1))]
    clean = cleaning.clean_transactions(raw_df(spark, rows), excl_df(spark))
    months = [r["month"] for r in panel.build_panel(clean, cleaning.returns_lines(raw_df(spark, rows))).orderBy("month").collect()]
    assert months[0] == "2022-03" and months[-1] == "2023-03" and len(months) == 13


def _panel_rows(spark, series: dict[str, tuple[str, list[int]]]):
    from shelfcast.functions.months import month_range, shift

    out = []
    for code, (first, units) in series.items():
        for i, u in enumerate(units):
            m = shift(first, i)
            out.append((m, code, "X", u, float(u), 1.0, int(u > 0), int(u > 0), int(u > 0), u, 0, m == "2023-03"))
    assert month_range("2021-03", "2021-04")
    schema = (
        "month string, stock_code string, description string, units_sold bigint, gross_revenue double, "
        "avg_unit_price double, invoice_count bigint, sale_line_count bigint, customer_count bigint, "
        "max_line_qty bigint, returned_units bigint, is_partial_month boolean"
    )
    return spark.createDataFrame(out, schema)


def test_features_short_window(spark):
    # P1 sells 100, 0, 50, 7, 12 from 2021-03 (the data set's first month).
    p = _panel_rows(spark, {"P1": ("2021-03", [100, 0, 50, 7, 12])})
    split = SplitConfig(first_target="2021-06", last_target="2021-07")
    f = features.build_features(p, Calendar(), split).filter(F.col("target_month") == "2021-06").first()
    assert (f["lag_1"], f["lag_2"], f["lag_3"]) == (50, 0, 100)
    assert f["rolling_mean_3"] == pytest.approx(50.0)
    # Only three months precede the target, so both means run over those three.
    assert f["rolling_mean_6"] == pytest.approx(50.0)
    assert f["rolling_median_6"] == pytest.approx(50.0)
    assert f["rolling_max_6"] == 100 and f["nonzero_months_6"] == 2
    assert f["product_age_months"] == 3 and f["y"] == 7


def test_active_mask_six_months_after_last_sale(spark):
    p = _panel_rows(spark, {"P3": ("2021-04", [30] + [0] * 10)})
    m = panel.active_mask(p, 6).filter(F.col("is_active")).select("month").orderBy("month").collect()
    assert [r[0] for r in m] == ["2021-05", "2021-06", "2021-07", "2021-08", "2021-09", "2021-10"]


def test_abc_cuts(spark):
    rev = spark.createDataFrame(
        [("a", 80.0), ("b", 10.0), ("c", 5.0), ("d", 4.0), ("e", 1.0), ("f", 0.0)], "stock_code string, revenue double"
    )
    got = {r["stock_code"]: r["abc_class"] for r in panel.abc_from_revenue(rev).collect()}
    assert got == {"a": "A", "b": "B", "c": "B", "d": "C", "e": "C", "f": "C"}


def test_forecast_metrics(spark):
    df = spark.createDataFrame(
        [("m", 10.0, 8.0, 8.0), ("m", 0.0, 2.0, 2.0), ("m", 20.0, 30.0, 30.0)],
        "model string, actual double, prediction double, prediction_raw double",
    )
    r = metrics.forecast_metrics(df, ["model"]).first()
    assert r["wmape"] == pytest.approx(14 / 30)
    assert r["bias"] == pytest.approx(10 / 30)
    assert r["mae"] == pytest.approx(14 / 3)
    zeros = spark.createDataFrame([("m", 0.0, 1.0, 1.0)], "model string, actual double, prediction double, prediction_raw double")
    assert metrics.forecast_metrics(zeros, ["model"]).first()["wmape"] is None


def _backtest(spark, residuals: dict[str, list[float]], last_month: str = "2022-08"):
    from shelfcast.functions.months import shift

    rows = []
    for code, values in residuals.items():
        for i, e in enumerate(values):
            t = shift(last_month, i - len(values) + 1)
            rows.append((shift(t, -1), t, code, "B2_ma3", 10.0 + e, 10.0, 10.0, float(e)))
    schema = (
        "forecast_origin string, target_month string, stock_code string, model string, actual double, "
        "prediction_raw double, prediction double, residual double"
    )
    return spark.createDataFrame(rows, schema)


def test_robust_sigma_of_one_product(spark):
    bt = _backtest(spark, {"P": [1, 2, 3, 4, 100, 5]})
    abc = spark.createDataFrame([("P", "A")], "stock_code string, abc_class string")
    targets = spark.createDataFrame([("P", "2022-09", "B2_ma3")], "stock_code string, target_month string, model string")
    r = sigma.sigma_table(bt, abc, targets).first()
    # Residuals 1, 2, 3, 4, 5, 100: median 3.5, absolute deviations 2.5 1.5 .5 .5 1.5 96.5 -> MAD 1.5.
    assert r["sigma_source"] == "product"
    assert r["sigma"] == pytest.approx(1.4826 * 1.5)


def test_sigma_pools_by_class_then_global(spark):
    bt = _backtest(spark, {"P1": [1, 2, 3], "P2": [10, 12, 14], "Q1": [1, 1], "R1": [0, 5, 9]})
    abc = spark.createDataFrame([("P1", "A"), ("P2", "A"), ("Q1", "B"), ("R1", "C")], "stock_code string, abc_class string")
    targets = spark.createDataFrame(
        [(c, "2022-09", "B2_ma3") for c in ("P1", "P2", "Q1")], "stock_code string, target_month string, model string"
    )
    got = {r["stock_code"]: r for r in sigma.sigma_table(bt, abc, targets).collect()}
    # Class A pools 1 2 3 10 12 14: median 6.5, deviations 5.5 4.5 3.5 3.5 5.5 7.5 -> MAD 5.
    assert got["P1"]["sigma_source"] == "abc_group" and got["P1"]["sigma"] == pytest.approx(1.4826 * 5)
    assert got["P2"]["sigma"] == pytest.approx(1.4826 * 5)
    assert got["Q1"]["sigma_source"] == "global"


def test_sigma_uses_only_earlier_residuals(spark):
    bt = _backtest(spark, {"P": [1, 2, 3, 4, 5, 6]}, last_month="2022-09")
    abc = spark.createDataFrame([("P", "A")], "stock_code string, abc_class string")
    targets = spark.createDataFrame([("P", "2022-09", "B2_ma3")], "stock_code string, target_month string, model string")
    r = sigma.sigma_table(bt, abc, targets).first()
    assert r["n_residuals_product"] == 5 and r["sigma_source"] != "product"


def test_zero_mad(spark):
    bt = _backtest(spark, {"P": [1, 2, 3, 3, 3, 3]})
    abc = spark.createDataFrame([("P", "A")], "stock_code string, abc_class string")
    targets = spark.createDataFrame([("P", "2022-09", "B2_ma3")], "stock_code string, target_month string, model string")
    r = sigma.sigma_table(bt, abc, targets).first()
    assert r["sigma"] == 0 and r["zero_mad"]


def test_target_inventory(spark):
    df = spark.createDataFrame([(820.0, 70.0), (-500.0, 0.0), (None, 1.0)], "f double, s double")
    got = [r[0] for r in df.select(inventory.target_inventory(F.col("f"), F.col("s"), F.lit(1.645))).collect()]
    assert got == [936, 0, None]


def test_inventory_kpis(spark):
    rows = spark.createDataFrame(
        [("p", "2022-09", "A", a, "m", f, 0.0, "product") for a, f in ((10.0, 8.0), (5.0, 5.0), (3.0, 6.0))],
        "stock_code string, target_month string, abc_class string, actual double, model string, forecast double, "
        "sigma double, sigma_source string",
    )
    k = inventory.inventory_kpis(inventory.policy_replay(rows, (1.645,)))
    r = k.filter((F.col("scope") == "overall") & (F.col("policy") == inventory.POLICY_FORECAST_ONLY)).first()
    assert r["fill_rate"] == pytest.approx(16 / 18)
    assert (r["stockout_units"], r["excess_units"]) == (2.0, 3.0)
    assert r["stockout_skumonth_rate"] == pytest.approx(1 / 3)
    assert r["excess_per_unit_shortage"] == pytest.approx(1.5)


def test_policy_replay_identities(spark):
    import random

    rnd = random.Random(7)
    rows = spark.createDataFrame(
        [
            (f"p{i}", "2022-09", "A", float(rnd.randint(0, 50)), "m", rnd.uniform(-5, 60), rnd.uniform(0, 9), "product")
            for i in range(200)
        ],
        "stock_code string, target_month string, abc_class string, actual double, model string, forecast double, "
        "sigma double, sigma_source string",
    )
    bad = inventory.policy_replay(rows).filter(
        (F.abs(F.col("fulfilled") + F.col("shortage") - F.col("actual")) > 1e-9)
        | (F.abs(F.col("fulfilled") + F.col("excess") - F.col("target_inventory")) > 1e-9)
    )
    assert bad.count() == 0


def test_quarter_sums_and_completeness(spark):
    rows = [
        ("2022-06", "2022-07", "P", "B2_ma3", 10.0, 12.0, 12.0, -2.0),
        ("2022-07", "2022-08", "P", "B2_ma3", 20.0, 18.0, 18.0, 2.0),
        ("2022-08", "2022-09", "P", "B2_ma3", 30.0, 33.0, 33.0, -3.0),
    ]
    bt = spark.createDataFrame(
        rows,
        "forecast_origin string, target_month string, stock_code string, model string, actual double, "
        "prediction_raw double, prediction double, residual double",
    )
    r = quarterly.quarterly_forecast(bt, ("B2_ma3",)).first()
    assert r["forecast_sum"] == pytest.approx(63.0) and r["actual_sum"] == pytest.approx(60.0) and r["complete"]


def test_policy_rejects_non_positive_z(spark):
    rows = spark.createDataFrame([], "stock_code string, target_month string, abc_class string, actual double, model string, forecast double, sigma double, sigma_source string")
    with pytest.raises(ValueError):
        inventory.policy_replay(rows, (0.0,))


def test_policy_config_defaults():
    assert PolicyConfig().z == 1.645


def test_orphan_returns_are_reported_not_attached(spark):
    rows = [
        line(code="30001", when=datetime(2022, 5, 2)),
        line(invoice="C1", code="30001", qty=-3, when=datetime(2022, 4, 2)),
        line(invoice="C2", code="30001", qty=-2, when=datetime(2022, 6, 2)),
        line(invoice="C3", code="POST", qty=-1, when=datetime(2022, 6, 2)),
    ]
    raw = raw_df(spark, rows)
    clean = cleaning.clean_transactions(raw, excl_df(spark))
    returns = cleaning.returns_lines(raw)
    p = panel.build_panel(clean, returns)
    got = {(r["stock_code"], r["month"]): r["returned_units"] for r in panel.orphan_returns(p, returns).collect()}
    # The April return precedes the first sale and POST is never stock: neither has a panel row.
    assert got == {("30001", "2022-04"): 3, ("POST", "2022-06"): 1}
    attached = p.filter((F.col("stock_code") == "30001") & (F.col("month") == "2022-06")).first()
    assert attached["returned_units"] == 2


def test_repeat_collapse_same_with_many_book_labels(spark, monkeypatch):
    rows = [line(sheet="book_2"), line(sheet="book_1"), line(invoice="500002", sheet="book_3"), line(invoice="500003", sheet=None)]
    norm = cleaning.normalise_keys(raw_df(spark, rows))
    ranked = sorted(map(tuple, cleaning.collapse_repeats(norm).collect()))
    # Past the label bound the collapse keeps the smallest name with a sort-based minimum instead.
    monkeypatch.setattr(cleaning, "MAX_RANKED_LABELS", 1)
    assert cleaning._label_rank(norm, "source_sheet", 1) is None
    unranked = sorted(map(tuple, cleaning.collapse_repeats(norm).collect()))
    assert ranked == unranked
    books = {r[0]: r[8] for r in ranked}
    assert books == {"500001": "book_1", "500002": "book_3", "500003": None}
