"""Each planted defect in the panel trips its own contract rule, and a clean panel passes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import validation as v
from shelfcast.plans.ledger import Ledger


@pytest.fixture(scope="module")
def panel_and_contract(spark, sf0001):
    led = Ledger(spark, sf0001)
    # Service codes left off the exclusion list (such as DONATION) rightly fail the code rule;
    # the corruption cases start from the product rows alone.
    panel = led.panel.filter(F.col("stock_code").rlike(v.CODE_PATTERN))
    return panel, v.derive_contract(panel).cache()


def test_unlisted_service_codes_fail_the_code_rule(spark, sf0001):
    led = Ledger(spark, sf0001)
    result = {r["rule"]: r for r in v.validate_contract(led.panel, v.derive_contract(led.panel)).collect()}
    assert not result["stock_code_pattern"]["passed"]
    assert "DONATION" in result["stock_code_pattern"]["examples"]


def failed_rules(panel, contract) -> set[str]:
    return {r["rule"] for r in v.validate_contract(panel, contract).collect() if not r["passed"]}


def one_row(panel):
    return panel.filter((F.col("month") == "2022-06") & (F.col("units_sold") > 0)).orderBy("stock_code").limit(1)


def replace_row(panel, row, **changes):
    keys = row.select("stock_code", "month")
    return panel.join(keys, ["stock_code", "month"], "left_anti").unionByName(row.withColumns(changes))


def test_clean_panel_passes(panel_and_contract):
    panel, contract = panel_and_contract
    assert failed_rules(panel, contract) == set()


CORRUPTIONS = {
    "columns": lambda p: p.drop("returned_units"),
    "unexpected_columns": lambda p: p.withColumn("extra", F.lit(1)),
    "primary_key": lambda p: p.unionByName(one_row(p)),
    "non_negative": lambda p: replace_row(p, one_row(p), units_sold=F.lit(-1).cast("long")),
    "nullable": lambda p: replace_row(p, one_row(p), units_sold=F.lit(None).cast("long")),
    "is_partial_month": lambda p: replace_row(p, one_row(p), is_partial_month=F.lit(True)),
    "month_format": lambda p: replace_row(p, one_row(p), month=F.lit("2022-6")),
    "month_range": lambda p: p.unionByName(one_row(p).withColumn("month", F.lit("2020-01"))),
    "stock_code_pattern": lambda p: p.unionByName(one_row(p).withColumn("stock_code", F.lit("BAD CODE!"))),
    "contiguous_months": lambda p: p.join(one_row(p).select("stock_code", "month"), ["stock_code", "month"], "left_anti"),
    "first_row_is_a_sale": lambda p: replace_row(
        p,
        p.join(
            p.groupBy("stock_code").agg(F.min("month").alias("month")).orderBy("stock_code").limit(1),
            ["stock_code", "month"],
        ),
        units_sold=F.lit(0).cast("long"),
    ),
}


@pytest.mark.parametrize("rule", sorted(CORRUPTIONS))
def test_each_defect_trips_its_rule(panel_and_contract, rule):
    panel, contract = panel_and_contract
    assert rule in failed_rules(CORRUPTIONS[rule](panel), contract)


def test_future_perturbation_holds(spark, sf0001):
    from shelfcast.plans.checks import check_future_perturbation

    rows = check_future_perturbation(spark, sf0001).collect()
    assert rows and all(r["features_equal"] and r["y_changed"] for r in rows)


def test_lag_recomputation_finds_planted_error(spark, sf0001):
    led = Ledger(spark, sf0001)
    feats = led.features
    target = feats.filter(F.col("lag_1") > 0).orderBy("stock_code", "target_month").limit(1)
    bad = feats.join(target.select("stock_code", "target_month"), ["stock_code", "target_month"], "left_anti").unionByName(
        target.withColumn("lag_1", F.col("lag_1") + 1)
    )
    assert v.check_lag_recomputation(feats, led.panel).count() == 0
    assert v.check_lag_recomputation(bad, led.panel).count() >= 1
