"""Fingerprints and sigma summaries checked against direct computations."""

from __future__ import annotations

import glob
import hashlib
import os

import numpy as np
import pytest

from shelfcast.plans import core, io_jobs
from shelfcast.sources import files


def test_fingerprints_equal_hashlib(spark, sf0001):
    got = {os.path.realpath(r["path"]): r for r in io_jobs.source_fingerprint(spark, sf0001).collect()}
    paths = []
    for t in ("invoice_lines", "text_extract", "stock_exclusions"):
        p = os.path.join(sf0001, f"{t}.parquet")
        paths += sorted(glob.glob(os.path.join(p, "**", "*.parquet"), recursive=True)) if os.path.isdir(p) else [p]
    assert {os.path.realpath(p) for p in paths} == set(got)
    for p in paths:
        data = open(p, "rb").read()
        row = got[os.path.realpath(p)]
        assert row["sha256"] == hashlib.sha256(data).hexdigest()
        assert row["bytes"] == len(data) and row["passed"]


def test_recorded_digest_mismatch_fails(spark, sf0001):
    path = os.path.join(sf0001, "stock_exclusions.parquet")
    first = files.source_fingerprint(spark, [path]).first()
    bad = files.source_fingerprint(spark, [path], {first["path"]: "0" * 64}).first()
    good = files.source_fingerprint(spark, [path], {first["path"]: first["sha256"]}).first()
    assert not bad["passed"] and good["passed"]


def test_sigma_summary(spark, sf0001):
    sig = core.sigma_table(spark, sf0001).toPandas()
    got = core.sigma_summary(spark, sf0001).toPandas().set_index(["model", "target_month"])
    for (model, month), g in sig.groupby(["model", "target_month"]):
        r = got.loc[(model, month)]
        assert r["n_products"] == len(g)
        assert r["share_product"] == pytest.approx((g["sigma_source"] == "product").mean())
        assert r["share_global"] == pytest.approx((g["sigma_source"] == "global").mean())
        assert r["zero_mad_share"] == pytest.approx(g["zero_mad"].fillna(False).astype(bool).mean())
        vals = g["sigma"].dropna().to_numpy()
        if len(vals):
            assert r["median_sigma"] == pytest.approx(float(np.median(vals)))
    assert len(got) == sig.groupby(["model", "target_month"]).ngroups


@pytest.mark.parametrize(
    "text,classes,positive,uncertain",
    [("lantern", ("A", "B"), True, False), ("", ("A", "B", "C"), False, False), ("(", ("A", "B", "C"), False, False),
     ("mug", ("A", "B", "C"), False, True)],
)
def test_plan_search_by_brute_force(spark, sf0001, text, classes, positive, uncertain):
    from shelfcast.operators import inventory
    from shelfcast.plans.ledger import Ledger

    led = Ledger.of(spark, sf0001)
    plan = led.plan().toPandas()
    got = inventory.plan_search(
        led.plan(), text=text, classes=classes, positive_only=positive, high_uncertainty_only=uncertain
    ).toPandas()
    t = text.lower()
    hit = plan["stock_code"].str.lower().str.contains(t, regex=False, na=False) | plan["description"].str.lower().str.contains(
        t, regex=False, na=False
    )
    keep = hit & plan["abc_class"].isin(classes) & (plan["status"] == inventory.STATUS_FORECAST)
    if positive:
        keep &= plan["forecast"] > 0
    high = (plan["status"] == inventory.STATUS_FORECAST) & (
        (plan["sigma_source"] != "product") | (plan["uncertainty_ratio"] >= 1.0)
    )
    if uncertain:
        keep &= high
    assert sorted(got["stock_code"]) == sorted(plan.loc[keep, "stock_code"])


def test_coverage_sample_guarantees(spark, sf001):
    import pandas as pd

    from shelfcast.plans import io_jobs

    raw = pd.read_parquet(os.path.join(sf001, "invoice_lines.parquet"))
    excl = pd.read_parquet(os.path.join(sf001, "stock_exclusions.parquet"))
    sample = io_jobs.coverage_sample(spark, sf001).toPandas()
    key = list(raw.columns)

    def multiset(df):
        return df.astype(str).value_counts(subset=key)

    have, avail = multiset(sample), multiset(raw)
    assert all(have[k] <= avail.get(k, 0) for k in have.index)
    norm = raw["stock_code"].str.strip().str.upper()
    listed = set(excl["stock_code"].str.strip().str.upper())
    s_norm = sample["stock_code"].str.strip().str.upper()
    assert (s_norm.isin(listed)).sum() == norm.isin(listed).sum()
    inv = sample["invoice"].str.strip()
    assert inv.str.startswith("A").sum() == raw["invoice"].str.strip().str.startswith("A").sum()
    c_avail = raw["invoice"].str.strip().str.startswith("C").sum()
    assert inv.str.startswith("C").sum() >= min(c_avail, 200)
    months = pd.to_datetime(sample["invoice_date"]).dt.strftime("%Y-%m")
    assert set(months) >= {m for m in pd.to_datetime(raw["invoice_date"]).dt.strftime("%Y-%m")}
    # Whole histories: a product code present through the seeded choice keeps all of its lines.
    per_code_sample = s_norm.value_counts()
    per_code_raw = norm.value_counts()
    whole = [c for c in per_code_sample.index if per_code_sample[c] == per_code_raw[c]]
    assert len(whole) >= min(210, norm.nunique())
    again = io_jobs.coverage_sample(spark, sf001).toPandas()
    assert multiset(again).sort_index().equals(have.sort_index())
