"""The approximate sigma keeps the exact table's rows, levels and product values."""

from __future__ import annotations

from shelfcast.plans import core


def test_approx_sigma_agrees_with_exact(spark, sf001):
    exact = {(r["stock_code"], r["target_month"], r["model"]): r for r in core.sigma_table(spark, sf001).collect()}
    approx = {(r["stock_code"], r["target_month"], r["model"]): r for r in core.approx_sigma_table(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    pooled = 0
    for key, e in exact.items():
        a = approx[key]
        assert (a["sigma_source"], a["n_residuals_product"], a["abc_class"]) == (
            e["sigma_source"], e["n_residuals_product"], e["abc_class"]
        )
        if e["sigma_source"] == "product":
            assert a["sigma"] == e["sigma"]
        else:
            pooled += 1
            assert (a["sigma"] is None) == (e["sigma"] is None)
    assert pooled > 0
