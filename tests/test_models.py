"""Learned models on planted data: the signal is recovered and outputs keep their shape.

Tree settings here are small so the tests run fast; the queries use the fixed
settings from ``ModelParams``.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import models
from shelfcast.params import FEATURE_COLUMNS, M1, M2, M3, M4, BoostParams, ModelParams

SMALL = ModelParams(
    poisson=BoostParams(0.3, 7, 15),
    squared=BoostParams(0.3, 7, 15),
    absolute=BoostParams(0.3, 7, 15),
)


def planted(spark, n=600, seed=3, kind="linear"):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 10, size=(n, len(FEATURE_COLUMNS)))
    x[:, 3] = x[:, :3].mean(axis=1)  # rolling_mean_3 is the mean of the three lags
    if kind == "linear":
        y = np.round(5 + 2.0 * x[:, 0] + 0.5 * x[:, 4] + rng.normal(0, 0.5, n))
    else:
        y = rng.poisson(np.exp(0.25 * x[:, 0]))
    rows = []
    for i in range(n):
        target = "2022-09" if i % 4 == 0 else "2022-06"
        rows.append(("2022-08" if target == "2022-09" else "2022-05", target, f"P{i}", *map(float, x[i]), int(max(y[i], 0))))
    cols = ["forecast_origin", "target_month", "stock_code", *FEATURE_COLUMNS, "y"]
    df = spark.createDataFrame(rows, cols)
    return df.filter(F.col("target_month") == "2022-06"), df.filter(F.col("target_month") == "2022-09"), x, y


def test_linear_matches_least_squares(spark):
    train, test, x, y = planted(spark)
    _, scored = models.fit_predict(M1, train, test, SMALL)
    got = {r["stock_code"]: r["prediction_raw"] for r in scored.collect()}
    idx = np.array([i % 4 != 0 for i in range(len(y))])
    design = np.delete(x, 3, axis=1)
    a = np.column_stack([np.ones(len(y)), design])
    beta, *_ = np.linalg.lstsq(a[idx], np.maximum(y, 0)[idx], rcond=None)
    want = a[~idx] @ beta
    names = [f"P{i}" for i in range(len(y)) if i % 4 == 0]
    assert np.allclose([got[n] for n in names], want, rtol=1e-6, atol=1e-6)


def test_poisson_boost_learns_and_stays_positive(spark):
    train, test, x, y = planted(spark, kind="poisson")
    model, scored = models.fit_predict(M2, train, test, SMALL)
    preds = scored.select("stock_code", "prediction_raw", "y").toPandas()
    assert (preds["prediction_raw"] > 0).all()
    const = preds["y"].mean()
    err_model = np.abs(preds["y"] - preds["prediction_raw"]).sum()
    err_const = np.abs(preds["y"] - const).sum()
    assert err_model < 0.8 * err_const
    assert len(model.trees) == SMALL.poisson.n_trees


def test_poisson_rejects_negative_labels(spark):
    train, test, _, _ = planted(spark)
    with pytest.raises(ValueError):
        models.fit_predict(M2, train.withColumn("y", F.lit(-1)), test, SMALL)


def test_predictions_cover_every_key_once(spark):
    train, test, _, _ = planted(spark)
    _, scored = models.fit_predict(M3, train, test, SMALL)
    preds = models.to_predictions(scored, M3)
    assert preds.count() == test.count()
    assert preds.select("stock_code").distinct().count() == test.count()
    bad = preds.filter((F.col("prediction") < 0) | (F.col("residual") != F.col("actual") - F.col("prediction")))
    assert bad.count() == 0


@pytest.mark.parametrize("model_id", [M1, M2, M4])
def test_saved_models_predict_the_same(spark, model_id):
    train, test, _, _ = planted(spark, kind="poisson")
    model, scored = models.fit_predict(model_id, train, test, SMALL)
    again = models.from_document(models.to_document(model))
    first = {r["stock_code"]: r["prediction_raw"] for r in scored.collect()}
    second = {r["stock_code"]: r["prediction_raw"] for r in models.apply_model(again, test).collect()}
    assert first == second


def test_absolute_loss_finds_the_median(spark):
    """Each target is 10 or, a third of the time, 1,000 times the first feature's step; the mean would lie far above."""
    train, test, _, _ = planted(spark, n=1200)
    step = F.when(F.col("lag_1") > 5, 30).otherwise(10)
    often = F.pmod(F.xxhash64("stock_code"), F.lit(3)) > 0
    _, scored = models.fit_predict(M4, train.withColumn("y", F.when(often, step).otherwise(1000 * step)), test, SMALL)
    wrong = scored.filter(F.abs(F.col("prediction_raw") - step) > 3)
    assert wrong.count() <= 0.05 * scored.count()
