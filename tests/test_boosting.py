"""The tree learner against growing one tree by hand, and its passes against growing at once."""

from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import boosting
from shelfcast.operators.boosting import POISSON, QUANTILE, SQUARED, Setting, fit_boosted

COLUMNS = ("a", "b", "c")
SETTINGS = [Setting(SQUARED, 0.3, 6, 12), Setting(POISSON, 0.2, 8, 12), Setting(QUANTILE, 0.3, 5, 12, 0.8)]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.uniform(0, 20, (900, 3)), 1)
    y = np.where(x[:, 0] > 12, 40, 5) + x[:, 1] // 5 * 3 + rng.poisson(3, 900)
    table = spark.createDataFrame([(*map(float, v), float(t), i % 3 > 0) for i, (v, t) in enumerate(zip(x, y))], "a double, b double, c double, y double, is_train boolean")
    both = table.withColumn("fold", F.lit("all")).union(table.filter("a > 4").withColumn("fold", F.lit("some")))
    return both.persist()


def predictions(found: boosting.Boosted) -> np.ndarray:
    grid = np.random.default_rng(6).uniform(0, 20, (400, 3))
    return np.stack([m.predict(grid) for fold in ("all", "some") for m in found.models[fold]])


def test_passes_grow_the_same_trees_as_one_block(rows, monkeypatch):
    at_once = fit_boosted(rows, SETTINGS, COLUMNS, score_at=(5, 12))
    monkeypatch.setattr(boosting, "BLOCK", 100)
    in_passes = fit_boosted(rows, SETTINGS, COLUMNS, score_at=(5, 12))
    assert np.allclose(predictions(at_once), predictions(in_passes), rtol=1e-3)
    assert at_once.errors.keys() == in_passes.errors.keys() and len(at_once.errors) == 12
    assert all(np.allclose(e, in_passes.errors[k], rtol=1e-3) for k, e in at_once.errors.items())


def test_fold_of_many_packs_grows_in_one_task(rows, monkeypatch):
    """Its trees are those of a single pack, and no pass over the rows is needed."""
    single = fit_boosted(rows, SETTINGS, COLUMNS, score_at=(5, 12))
    monkeypatch.setattr(boosting, "PACKED", 100)
    monkeypatch.setattr(boosting, "_grown_in_passes", None)
    many = fit_boosted(rows, SETTINGS, COLUMNS, score_at=(5, 12))
    assert np.allclose(predictions(single), predictions(many), rtol=1e-3)
    assert all(np.allclose(e, many.errors[k], rtol=1e-3) for k, e in single.errors.items())


def test_each_sum_reaches_the_driver_once(rows):
    edges = boosting._edges(rows, COLUMNS, "y", False)
    fits = {fold: [boosting._Fit(s, cuts, ()) for s in SETTINGS] for fold, (_, cuts) in edges.items()}
    blocks = boosting._blocks(rows, COLUMNS, "y", edges, len(SETTINGS))
    spread = blocks.union(blocks).union(blocks)
    found = boosting._summed(spread, boosting._asks(fits)).collect()
    assert len(found) == len(dict(found)) == 2 * len(SETTINGS)
    trained = {r.fold: r["count"] for r in rows.filter("is_train").groupBy("fold").count().collect()}
    assert all(sums[-1] == 3 * trained[fold] for (fold, _, _), sums in found)


def test_driver_gets_splits_instead_of_sums(rows, monkeypatch):
    sizes, told = [], boosting._told
    monkeypatch.setattr(boosting, "BLOCK", 100)
    monkeypatch.setattr(boosting, "_told", lambda fits, found: sizes.append(len(pickle.dumps(found))) or told(fits, found))
    fit_boosted(rows, SETTINGS, COLUMNS)
    # The first pass brings the counts of all targets.
    assert len(sizes) > 12 and max(sizes[1:]) < 15_000


def test_first_tree_splits_where_it_gains_most(rows):
    [model] = fit_boosted(rows.filter("fold = 'all'"), [Setting(SQUARED, 1.0, 2, 1)], COLUMNS).models["all"]
    data = np.array([tuple(r) for r in rows.filter("fold = 'all' and is_train").select(*COLUMNS, "y").collect()])
    x, y = data[:, :3], data[:, 3]
    best = min(
        (((y[low] - y[low].mean()) ** 2).sum() + ((y[~low] - y[~low].mean()) ** 2).sum(), k, e)
        for k, edges in enumerate(model.edges) for e in edges for low in [x[:, k] <= e] if min(low.sum(), (~low).sum()) >= boosting.LEAST_ROWS
    )
    tree = model.trees[0]
    assert (tree.feature[0], model.edges[tree.feature[0]][tree.split[0]]) == best[1:]
    low = x[:, best[1]] <= best[2]
    assert np.allclose(np.unique(model.predict(x)), sorted([y[low].mean(), y[~low].mean()]), rtol=1e-5)


def test_leaves_and_quantile_level(rows):
    found = fit_boosted(rows.filter("fold = 'all'"), SETTINGS, COLUMNS).models["all"]
    for setting, model in zip(SETTINGS, found):
        assert len(model.trees) == setting.trees
        assert all((tree.left == 0).sum() <= setting.leaves for tree in model.trees)
    train = rows.filter("fold = 'all' and is_train").toPandas()
    below = (train.y <= found[2].predict(train[list(COLUMNS)].to_numpy()) + 1e-3).mean()
    assert abs(below - 0.8) < 0.06


def test_rows_kept_from_training_change_nothing(rows):
    other = rows.withColumn("y", F.when(F.col("is_train"), F.col("y")).otherwise(1e6)).withColumn("a", F.when(F.col("is_train"), F.col("a")).otherwise(-1e6))
    assert np.array_equal(predictions(fit_boosted(rows, SETTINGS, COLUMNS)), predictions(fit_boosted(other, SETTINGS, COLUMNS)))


def test_empty_and_constant_rows(spark, rows):
    assert fit_boosted(rows.limit(0), SETTINGS, COLUMNS).models == {}
    same = rows.limit(50).withColumns({"a": F.lit(None).cast("double"), "b": F.lit(1.0), "c": F.lit(2.0), "y": F.lit(7.0), "is_train": F.lit(True)})
    for models in fit_boosted(same, SETTINGS, COLUMNS).models.values():
        assert all(np.allclose(m.predict(np.zeros((2, 3))), 7, rtol=0.03) for m in models)
