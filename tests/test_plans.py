"""Physical-plan checks and results that must not depend on partitioning."""

from __future__ import annotations

import pytest

from shelfcast.plans import analyses, core
from shelfcast.plans.ledger import Ledger


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [core.clean_transactions, core.build_panel, core.build_features, core.baseline_backtest, core.sigma_table,
     core.inventory_plan, analyses.pareto_curve, core.abc_classify],
)
def test_no_python_udf_in_main_chain(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = core.returns_lines(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in text
    assert "loaded_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, sf0001):
    text = plan_text(core.returns_lines(spark, sf0001))
    assert "PushedFilters" in text


def test_no_single_partition_window_over_lines(spark, sf0001):
    for job in (core.clean_transactions, core.build_panel, analyses.pareto_curve, core.abc_classify):
        text = plan_text(job(spark, sf0001))
        assert "SinglePartition" not in text or "Window [" not in text.split("SinglePartition")[1][:400]


def key(r):
    return r["stock_code"], r["target_month"], r["model"]


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        led = Ledger(spark, sf0001)  # a fresh chain, not the session's shared one
        return led.panel.collect(), led.backtest.collect()

    try:
        a = run(3)
        b = run(17)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a[0])) == sorted(map(tuple, b[0]))
    ba = {key(r): r["prediction"] for r in a[1]}
    bb = {key(r): r["prediction"] for r in b[1]}
    assert ba.keys() == bb.keys()
    assert all((ba[k] is None and bb[k] is None) or abs(ba[k] - bb[k]) < 1e-9 for k in ba)
