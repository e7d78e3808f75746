"""Histograms of five metrics against counting each value by hand."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from shelfcast.operators.descriptive import distribution_histograms, price_stability, zero_share_per_product
from shelfcast.plans import analyses
from shelfcast.plans.ledger import Ledger


def test_each_value_counts_once_in_its_bin(spark, sf0001):
    led = Ledger.of(spark, sf0001)
    lines = led.clean.select("invoice", "line_revenue", "price").collect()
    invoices = defaultdict(list)
    for r in lines:
        invoices[r.invoice].append(r.line_revenue)
    values = {
        "zero_share": [r.zero_share for r in zero_share_per_product(led.panel).collect()],
        "invoice_value": [sum(v) for v in invoices.values()],
        "lines_per_invoice": [len(v) for v in invoices.values()],
        "line_price": [r.price for r in lines],
        "price_cv": [r.cv for r in price_stability(led.panel).collect() if r.cv is not None],
    }
    found = defaultdict(list)
    for r in analyses.distribution_histograms(spark, sf0001).orderBy("metric", "bin").collect():
        found[r.metric].append(r)
    assert {m: len(b) for m, b in found.items()} == {"zero_share": 20, "invoice_value": 39, "lines_per_invoice": 39, "line_price": 39, "price_cv": 40}
    for metric, bins in found.items():
        assert [b.bin for b in bins] == list(range(1, len(bins) + 1)) and all(a.hi == b.lo for a, b in zip(bins, bins[1:]))
        expected = [0] * len(bins)
        for v in values[metric]:
            expected[max(0, sum(b.lo <= round(v, 9) for b in bins) - 1)] += 1
        assert [b.n for b in bins] == expected


def test_no_sales_give_no_rows(spark, sf0001):
    led = Ledger.of(spark, sf0001)
    assert distribution_histograms(led.clean.filter(F.lit(False)), led.panel.filter(F.lit(False))).count() == 0
