"""Releases: a run shows only once it is complete and has passed its checks."""

from __future__ import annotations

import pytest

from shelfcast.sources.releases import Releases, Run, publish


def tables(spark, n: int) -> dict:
    return {"plan": spark.range(n), "sigma": spark.range(3)}


def test_failed_and_broken_runs_leave_the_last_good_one(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    assert releases.last() is None and releases.read("plan") is None
    good = publish(releases, tables(spark, 5), True, "a")
    assert {(r.run_id, r.table, r.rows, r.published) for r in good.collect()} == {("a", "plan", 5, True), ("a", "sigma", 3, True)}

    assert not any(r.published for r in publish(releases, tables(spark, 6), False, "b").collect())
    assert not any(r.published for r in publish(releases, tables(spark, 0), True, "c").collect())
    broken = {"plan": spark.range(7), "sigma": spark.range(3).selectExpr("raise_error('stopped on purpose by the test') AS id")}
    with pytest.raises(Exception, match="on purpose"):
        publish(releases, broken, True, "d")
    assert Releases(spark, str(tmp_path)).read("plan").count() == 5
    assert releases.last(released=False) == Run("c", False, {"plan": 0, "sigma": 3})

    publish(releases, tables(spark, 8), True, "0")  # the order of release counts, not that of names
    assert releases.last().run_id == "0" and releases.read("plan").count() == 8
