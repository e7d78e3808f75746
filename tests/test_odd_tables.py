"""The chain on tables full of nulls, repeated rows and repeated keys keeps its invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, validation
from shelfcast.plans.ledger import Ledger


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Ledger(spark, odd_dir)


def test_no_bad_line_survives_cleaning(odd):
    clean = odd.clean
    bad = clean.filter(
        F.col("invoice").startswith("C")
        | F.col("invoice").startswith("A")
        | (F.col("quantity") <= 0)
        | (F.col("price") <= 0)
        | F.col("quantity").isNull()
        | F.col("price").isNull()
    )
    assert bad.count() == 0
    excluded = cleaning.excluded_codes(odd.exclusions)
    assert clean.join(excluded, clean["stock_code"] == excluded["_excluded_code"], "left_semi").count() == 0
    # Repeats are judged on the line as typed, so the key uses the raw description.
    key = ["description_raw" if c == "description" else c for c in cleaning.LINE_KEY]
    assert clean.groupBy(*key).count().filter(F.col("count") > 1).count() == 0


def test_waterfall_ends_at_clean_count(spark, odd_dir, odd):
    from shelfcast.plans.core import cleaning_waterfall

    last = cleaning_waterfall(spark, odd_dir).orderBy(F.col("step_no").desc()).first()
    assert last["rows_after"] == odd.clean.count()
    assert odd.raw.count() == cleaning_waterfall(spark, odd_dir).filter(F.col("step_no") == 1).first()["rows_before"]


def test_panel_rules_hold(odd):
    result = {r["rule"]: r["passed"] for r in validation.validate_panel(odd.panel, odd.calendar).collect()}
    assert all(result.values()), result


def test_feature_and_plan_keys_unique(odd):
    feats = odd.features
    assert feats.groupBy("stock_code", "target_month").count().filter(F.col("count") > 1).count() == 0
    plan = odd.plan()
    assert plan.count() == plan.select("stock_code").distinct().count()
    assert plan.select("stock_code").distinct().count() == odd.panel.select("stock_code").distinct().count()
