"""Profiles without reference SQL, checked against a brute-force pandas computation."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from shelfcast.plans import analyses


@pytest.fixture(scope="module")
def raw_pd(sf0001):
    return pd.read_parquet(os.path.join(sf0001, "invoice_lines.parquet"))


def test_missing_values(spark, sf0001, raw_pd):
    got = analyses.missing_values(spark, sf0001).toPandas()
    n = len(raw_pd)
    for col in raw_pd.columns:
        row = got[got["column"] == col].iloc[0]
        assert row["missing"] == raw_pd[col].isna().sum()
        assert row["share"] == pytest.approx(raw_pd[col].isna().sum() / n)
    rev = raw_pd["quantity"] * raw_pd["price"]
    anon = raw_pd["customer_id"].isna()
    assert got[got["column"] == "no_customer_rows"].iloc[0]["missing"] == anon.sum()
    assert got[got["column"] == "no_customer_revenue"].iloc[0]["share"] == pytest.approx(rev[anon].sum() / rev.sum())
    assert list(got["column"][: len(raw_pd.columns)]) == list(raw_pd.columns)


def test_raw_calendar_profile(spark, sf0001, raw_pd):
    got = analyses.raw_calendar_profile(spark, sf0001).toPandas()
    ts = pd.to_datetime(raw_pd["invoice_date"])
    months = raw_pd.groupby(ts.dt.strftime("%Y-%m")).agg(rows=("quantity", "size"), units=("quantity", "sum"))
    m = got[got["grain"] == "month"].set_index("key").sort_index()
    assert list(m.index) == list(months.index)
    assert np.array_equal(m["rows"].to_numpy(), months["rows"].to_numpy())
    assert np.array_equal(m["units"].to_numpy(), months["units"].to_numpy())
    days = raw_pd.groupby(ts.dt.weekday.astype(str)).agg(rows=("quantity", "size"))
    d = got[got["grain"] == "weekday"].set_index("key").sort_index()
    assert np.array_equal(d["rows"].to_numpy(), days["rows"].sort_index().to_numpy())
    part = got[got["grain"] == "partial_share"].iloc[0]
    assert part["rows"] == months.loc["2023-03", "rows"]
    assert part["share"] == pytest.approx(months.loc["2023-03", "rows"] / len(raw_pd))


def _strip(s: pd.Series) -> pd.Series:
    return s.str.replace(r"^\s+|\s+$", "", regex=True)


def test_source_overlap(spark, sf001):
    raw = pd.read_parquet(os.path.join(sf001, "invoice_lines.parquet"))
    got = analyses.source_overlap(spark, sf001).toPandas()
    month = pd.to_datetime(raw["invoice_date"]).dt.strftime("%Y-%m")
    per = raw.assign(month=month).groupby(["month", "source_sheet"]).size()
    sheets = got[got["kind"] == "sheet"].set_index("source_sheet")
    for book, rows in raw.groupby("source_sheet").size().items():
        assert sheets.loc[book, "rows"] == rows
        assert sheets.loc[book, "first_month"] == month[raw["source_sheet"] == book].min()
        assert sheets.loc[book, "last_month"] == month[raw["source_sheet"] == book].max()
    books_per_month = per.reset_index().groupby("month")["source_sheet"].nunique()
    shared = set(books_per_month[books_per_month > 1].index)
    got_shared = got[got["kind"] == "shared_month"]
    assert set(got_shared["month"]) == shared
    for _, r in got_shared.iterrows():
        assert r["rows"] == per.loc[(r["month"], r["source_sheet"])]
    books_per_invoice = raw.assign(inv=_strip(raw["invoice"])).groupby("inv")["source_sheet"].nunique()
    want = int((books_per_invoice > 1).sum()) if shared else 0
    assert got[got["kind"] == "shared_invoices"].iloc[0]["rows"] == want


def test_cancellation_profile(spark, sf001):
    raw = pd.read_parquet(os.path.join(sf001, "invoice_lines.parquet"))
    got = analyses.cancellation_profile(spark, sf001).toPandas()
    inv = _strip(raw["invoice"])
    canc = inv.str.startswith("C").fillna(False)
    adj = inv.str.startswith("A").fillna(False)
    s = got[got["kind"] == "summary"].iloc[0]
    assert s["cancellation_invoices"] == inv[canc].nunique()
    assert s["cancellation_rows"] == canc.sum()
    assert s["row_share"] == pytest.approx(canc.sum() / len(raw))
    assert s["cancelled_units"] == raw.loc[canc, "quantity"].abs().sum()
    assert s["adjustment_rows"] == adj.sum()
    lines = got[got["kind"] == "adjustment"]
    assert len(lines) == adj.sum()
    assert set(lines["price_sign"]) <= {-1, 0, 1}
    assert sorted(lines["price"]) == sorted(raw.loc[adj, "price"])


def test_portfolio_churn(spark, sf0001):
    from shelfcast.plans import core

    panel = core.build_panel(spark, sf0001).toPandas()
    got = analyses.portfolio_churn(spark, sf0001).toPandas().set_index("quarter")
    selling = panel[panel["units_sold"] > 0]
    span = selling.groupby("stock_code")["month"].agg(["min", "max"])

    def quarter(m: str) -> str:
        return f"{m[:4]}Q{(int(m[5:7]) + 2) // 3}"

    quarters = [f"{y}Q{q}" for y in (2021, 2022, 2023) for q in (1, 2, 3, 4) if "2021Q1" <= f"{y}Q{q}" <= "2023Q1"]
    assert list(got.index) == quarters
    new = span["min"].map(quarter).value_counts()
    gone = span["max"].map(quarter).value_counts()
    for q in quarters:
        assert got.loc[q, "new_products"] == new.get(q, 0)
        if q == quarters[-1]:
            assert pd.isna(got.loc[q, "disappearing_products"])
        else:
            assert got.loc[q, "disappearing_products"] == gone.get(q, 0)
    assert got.loc[quarters[0], "censored_start"] and got.loc[quarters[-1], "censored_end"]


def test_units_histogram_counts_every_value_once(spark, sf0001):
    from shelfcast.plans import core

    values = core.build_panel(spark, sf0001).toPandas()["units_sold"]
    values = values[values > 0].astype(float).to_numpy()
    got = analyses.units_histogram(spark, sf0001).toPandas().sort_values("bin")
    assert got["n"].sum() == len(values)
    assert len(got) == 39
    for r in got.itertuples(index=False):
        last = r.bin == 39
        inside = (values >= r.lo) & ((values <= r.hi) if last else (values < r.hi))
        assert r.n == inside.sum()
