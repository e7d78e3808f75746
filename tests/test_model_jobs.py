"""Jobs of the learned models on the smallest ledger, with small trees."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.months import shift
from shelfcast.operators import models
from shelfcast.params import B2, B3, LEARNED_IDS, M1, M2, M3, BoostParams, ModelParams
from shelfcast.plans import ledger, models_jobs
from shelfcast.plans.ledger import Ledger

SMALL = ModelParams(
    poisson=BoostParams(0.3, 4, 5), squared=BoostParams(0.3, 4, 5), absolute=BoostParams(0.3, 4, 5),
    grid_rates=(0.1, 0.3), grid_leaves=(3, 5), grid_trees=(2, 6),
)


@pytest.fixture(autouse=True)
def small_trees(monkeypatch):
    monkeypatch.setattr(models_jobs, "PARAMS", SMALL)
    for job in (models_jobs.model_backtest, models_jobs.tune_grid, models_jobs.tuned_params, models_jobs.holdout_fit, models_jobs.holdout_predictions):
        monkeypatch.setattr(job, "__defaults__", tuple(SMALL if isinstance(d, ModelParams) else d for d in job.__defaults__))


def test_no_origin_learns_from_later_months(spark, sf0001):
    features = Ledger.of(spark, sf0001).features
    origins = ["2022-03", "2022-09"]

    def predictions(rows, origin):
        rows = models_jobs.at_origins(rows, origins, "2021-06")
        assert rows.filter("is_train").filter(F.col("target_month") > F.col("fold")).isEmpty()
        fitted = models.fit_models(rows, LEARNED_IDS, SMALL)
        scored = models.predict(rows.filter("not is_train"), fitted, ("fold", "stock_code", "target_month")).filter(F.col("fold") == origin)
        return {(r.stock_code, r.target_month, r.model): r.prediction_raw for r in scored.collect()}

    later = F.col("target_month") > origins[0]
    changed = features.withColumn("y", F.when(later, F.col("y") * 50 + 1000).otherwise(F.col("y")))
    before, after = predictions(features, origins[0]), predictions(changed, origins[0])
    assert before and {t for _, t, _ in before} == {shift(origins[0], 1)}
    assert before == pytest.approx(after, rel=1e-9)
    assert predictions(features, origins[1]) != predictions(changed, origins[1])


def test_backtest_has_every_key_once(spark, sf0001):
    led = Ledger.of(spark, sf0001)
    got = models_jobs.model_backtest(spark, sf0001)
    keys = led.features.filter(F.col("target_month").between("2021-09", "2023-02")).select("stock_code", "target_month")
    for model in LEARNED_IDS:
        own = got.filter(F.col("model") == model).select("stock_code", "target_month")
        assert own.exceptAll(keys).isEmpty() and keys.exceptAll(own).isEmpty()
    assert got.filter(F.col("forecast_origin") >= F.col("target_month")).isEmpty()


def test_stock_outcomes_compare_models_on_equal_keys(spark, sf0001):
    rows = models_jobs.model_backtest_learned_sigma(spark, sf0001)
    keys = {m: {(r.stock_code, r.target_month) for r in rows.filter(F.col("model") == m).collect()} for m in LEARNED_IDS}
    assert keys[M1] and all(k == keys[M1] for k in keys.values())
    assert {t for _, t in keys[M1]} == {f"2022-{m:02d}" for m in range(9, 13)} | {"2023-01", "2023-02"}
    assert rows.filter("target_inventory is null or n_residuals_product is null").isEmpty()


def test_champion_is_the_one_selected(spark, sf0001):
    trace = {r.model: r for r in models_jobs.champion_selection(spark, sf0001).collect()}
    decision = models_jobs.champion_decision(spark, sf0001).first()
    assert len(trace) == 7
    if not decision.gate1_all_failed:
        assert trace[decision.champion].gate1_pass and trace[decision.champion].excluded_reason is None
    assert models_jobs.decided_champion(spark, sf0001) == decision.champion


TRACE = "model string, wmape double, gate1_pass boolean, excluded_reason string, is_champion boolean"


def test_tuning_measures_every_setting_and_is_kept(spark, sf0001):
    rows = models_jobs.tune_grid(spark, sf0001).collect()
    assert len({(r.model, r.learning_rate, r.num_leaves, r.n_trees) for r in rows}) == len(rows) == 24
    for model in (M2, M3):
        own = [r for r in rows if r.model == model]
        [best] = [r for r in own if r.is_best]
        assert best.wmape == min(r.wmape for r in own)
    led = Ledger.of(spark, sf0001)
    alone = models.fit_models(models_jobs.at_origins(led.features, ["2022-03"], "2021-06"), (M3,), replace(SMALL, squared=BoostParams(0.1, 3, 2)))
    assert len(alone["2022-03"][M3].trees) == 2
    tuned = models_jobs.tuned_params(led).squared
    assert (tuned.learning_rate, tuned.num_leaves, tuned.n_trees) == (best.learning_rate, best.num_leaves, best.n_trees)


def test_later_session_loads_the_saved_model(spark, sf0001, monkeypatch):
    for model in (M2, B2):
        models_jobs.refit_champion(spark, sf0001, model, SMALL)
        first = {r.stock_code: r.prediction for r in models_jobs.latest_forecast(spark, sf0001, model).collect()}
        with monkeypatch.context() as later:
            later.setattr(ledger, "_LEDGERS", {})  # as in a new session, nothing is left in memory
            later.setattr(models_jobs, "refit_champion", lambda *a: pytest.fail("refitted instead of loading"))
            assert first and first == {r.stock_code: r.prediction for r in models_jobs.latest_forecast(spark, sf0001, model).collect()}
    with pytest.raises(ValueError, match="seasonal"):
        models_jobs.refit_champion(spark, sf0001, B3)
