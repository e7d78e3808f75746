"""Jobs of the learned models: hold-out fits, rolling back-test, tuning, champion choice, refit and next-month forecast.

Results that later jobs build on (the back-test, tuned settings, the champion decision and the
refitted model) are kept as releases, so a later session finds them too.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.checks import require
from shelfcast.functions.months import month_range, shift
from shelfcast.operators import champion as champ
from shelfcast.operators import baselines, metrics, models
from shelfcast.operators.boosting import Setting, fit_boosted
from shelfcast.operators.inventory import POLICY_SAFETY_STOCK, inventory_kpis, inventory_plan, policy_inputs, policy_replay
from shelfcast.operators.sigma import sigma_table
from shelfcast.operators.validation import validate_policy_inputs
from shelfcast.params import B3, BASELINE_IDS, FEATURE_COLUMNS, LEARNED_IDS, M1, M2, M3, M4, MODEL_IDS, BoostParams, ModelParams
from shelfcast.plans.ledger import Ledger, materialise

LOG = logging.getLogger(__name__)
PARAMS = ModelParams()
TUNED = {M2: "poisson", M3: "squared", M4: "absolute"}
KEYS = ("forecast_origin", "target_month", "stock_code", "y")


def _train_rows(led: Ledger, last_target: str) -> DataFrame:
    return led.features.filter(F.col("target_month").between(led.split.train[0], last_target))


def at_origins(features: DataFrame, origins: list[str], first_target: str) -> DataFrame:
    """Feature rows as each origin (``fold``) has them: targets up to it to train on, and the next month to predict."""
    tests = F.create_map(*(F.lit(x) for o in origins for x in (o, shift(o, 1))))
    rows = features.withColumn("fold", F.explode(F.array(*map(F.lit, origins))))
    rows = rows.withColumn("is_train", F.col("target_month") <= F.col("fold"))
    return rows.filter((F.col("is_train") & (F.col("target_month") >= first_target)) | (F.col("target_month") == tests[F.col("fold")]))


def holdout_fit(led: Ledger, model_id: str, params: ModelParams = PARAMS) -> tuple[models.Model, DataFrame, float]:
    """One fit on the training range scored on the whole hold-out; returns (model, predictions, negative share)."""

    def build():
        train = _train_rows(led, led.split.train[1])
        model, scored = models.fit_predict(model_id, train, led.features.filter(F.col("target_month").between(*led.split.holdout)), params)
        negative = models.apply_model(model, train).agg(F.avg((F.col("prediction_raw") < 0).cast("double"))).first()[0]
        return model, materialise(models.to_predictions(scored, model_id)), negative

    return led._memo(f"holdout_fit:{model_id}:{params}", build)


def forecast_linear(spark: SparkSession, root: str) -> DataFrame:
    return holdout_fit(Ledger.of(spark, root), M1)[1]


def forecast_boosted_poisson(spark: SparkSession, root: str) -> DataFrame:
    return holdout_fit(Ledger.of(spark, root), M2)[1]


def forecast_boosted_squared(spark: SparkSession, root: str) -> DataFrame:
    return holdout_fit(Ledger.of(spark, root), M3)[1]


def forecast_boosted_absolute(spark: SparkSession, root: str) -> DataFrame:
    return holdout_fit(Ledger.of(spark, root), M4)[1]


def holdout_predictions(spark: SparkSession, root: str, params: ModelParams = PARAMS) -> DataFrame:
    """All seven candidates on the hold-out keys, with each learned model's negative share on training rows."""
    led = Ledger.of(spark, root)
    out = led.holdout.withColumn("train_negative_share", F.lit(None).cast("double"))
    for m in LEARNED_IDS:
        _, preds, negative = holdout_fit(led, m, params)
        out = out.unionByName(preds.withColumn("train_negative_share", F.lit(negative).cast("double")))
    return out


def model_holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    return metrics.holdout_overall(holdout_predictions(spark, root).drop("train_negative_share"))


def model_backtest(spark: SparkSession, root: str, params: ModelParams = PARAMS) -> DataFrame:
    """Refit every learned model at each origin on targets up to the origin; score the next month."""
    led = Ledger.of(spark, root)

    def build():
        rows = at_origins(led.features, month_range(*led.split.origins), led.split.train[0])
        fitted = models.fit_models(rows, LEARNED_IDS, params)
        return led.keep("model-backtest", models.to_predictions(models.predict(rows.filter("not is_train"), fitted, KEYS)))

    return led._memo(f"model_backtest:{params}", build)


def _all_backtests(led: Ledger) -> DataFrame:
    return led.backtest.unionByName(model_backtest(led.spark, led.root))


def _all_policies(led: Ledger) -> tuple[DataFrame, DataFrame]:
    """Sigma of all seven models, each from its own earlier residuals, and the policy inputs on their common keys."""

    def build():
        backtest = _all_backtests(led)
        holdout = backtest.filter(F.col("target_month").between(*led.split.holdout))
        sigma = led.keep("all-sigma", sigma_table(backtest, led.abc_train, holdout.select("stock_code", "target_month", "model"), led.policy))
        rows = materialise(policy_inputs(holdout, sigma, led.abc_train, MODEL_IDS)[0])
        require(validate_policy_inputs(rows, MODEL_IDS), "policy inputs of all models")
        return sigma, rows

    return led._memo("all_policies", build)


def _all_kpis(led: Ledger) -> DataFrame:
    replay = lambda: inventory_kpis(policy_replay(_all_policies(led)[1], led.policy.z_options))
    return led._memo("all_kpis", lambda: led.keep("all-policy-kpis", replay()))


def model_backtest_learned_sigma(spark: SparkSession, root: str) -> DataFrame:
    """Stock outcomes of the learned models, with sigma from their own back-test residuals."""
    led = Ledger.of(spark, root)
    sigma, rows = _all_policies(led)
    _all_kpis(led)
    own = sigma.select("stock_code", "target_month", "model", "n_residuals_product")
    replay = policy_replay(rows.filter(F.col("model").isin(*LEARNED_IDS)), led.policy.z_options)
    columns = replay.columns
    at = columns.index("sigma_source") + 1
    return replay.join(own, ["stock_code", "target_month", "model"]).select(*columns[:at], "n_residuals_product", *columns[at:])


def _gated(led: Ledger) -> DataFrame:
    holdout = _all_backtests(led).filter(F.col("target_month").between(*led.split.holdout))
    return champ.champion_gates(metrics.holdout_overall(holdout), metrics.holdout_by_month(holdout), led.gates)


def _trace(led: Ledger) -> DataFrame:
    """All gates per model; stock outcomes count on months that every model forecasts."""

    def build():
        at_default = (F.col("policy") == POLICY_SAFETY_STOCK) & (F.col("scope") == "overall") & (F.col("z") == led.policy.z)
        return materialise(champ.decision_trace(_gated(led), _all_kpis(led).filter(at_default), led.gates))

    return led._memo("champion_trace", build)


def champion_selection(spark: SparkSession, root: str) -> DataFrame:
    """Gates 1-3 over all seven candidates on the hold-out months of their back-tests."""
    champion_decision(spark, root)
    return _trace(Ledger.of(spark, root)).drop("is_champion")


def champion_decision(spark: SparkSession, root: str) -> DataFrame:
    """The chosen model, the best baseline and the gain over it; kept for the refit."""
    led = Ledger.of(spark, root)

    def build():
        decision = led.keep("champion", champ.decide(_trace(led), led.gates))
        passed = {r["model"] for r in _trace(led).filter("gate1_pass").collect()}
        if not passed & set(BASELINE_IDS):
            LOG.warning("no %s passed the bias gate", "baseline" if passed else "model")
        return decision

    return led._memo("champion_decision", build)


def decided_champion(spark: SparkSession, root: str) -> str | None:
    """The model last chosen for this ledger, also by an earlier session."""
    kept = Ledger.of(spark, root).kept("champion")
    return kept.first()["champion"] if kept else None


def tune_grid(spark: SparkSession, root: str, params: ModelParams = PARAMS) -> DataFrame:
    """Pooled validation-fold wMAPE of every setting of each boosted model; the best are kept for later refits.

    Fits that differ only in their number of trees are one fit, measured on the way.
    """
    led = Ledger.of(spark, root)

    def build():
        origins = [o for o in month_range(*led.split.origins) if led.split.validation[0] <= shift(o, 1) <= led.split.validation[1]]
        grid = [(m, rate, leaves) for m in TUNED for rate in params.grid_rates for leaves in params.grid_leaves]
        settings: list[Setting] = [models.boost_setting(m, BoostParams(rate, leaves, max(params.grid_trees))) for m, rate, leaves in grid]
        errors = fit_boosted(at_origins(led.features, origins, led.split.train[0]), settings, FEATURE_COLUMNS, score_at=params.grid_trees).errors
        rows = []
        for k, (model, rate, leaves) in enumerate(grid):
            for trees in params.grid_trees:
                wrong, actual, n = (sum(column) for column in zip(*(e for (_, j, t), e in errors.items() if (j, t) == (k, trees)))) if errors else (0, 0, 0)
                rows.append((model, float(rate), leaves, trees, wrong / actual if actual else None, int(n)))
        table = spark.createDataFrame(rows, "model string, learning_rate double, num_leaves bigint, n_trees bigint, wmape double, n_test_rows bigint")
        order = Window.partitionBy("model").orderBy(F.col("wmape").asc_nulls_last(), "n_trees", "num_leaves", "learning_rate")
        return led.keep("tuning", table.withColumn("is_best", F.row_number().over(order) == 1))

    return led._memo(f"tune_grid:{params}", build)


def tuned_params(led: Ledger, params: ModelParams = PARAMS) -> ModelParams:
    """The settings last found best for this ledger, or the given ones."""
    kept = led.kept("tuning")
    best = kept.filter("is_best").collect() if kept else []
    return replace(params, **{TUNED[r.model]: BoostParams(r.learning_rate, r.num_leaves, r.n_trees) for r in best})


def refit_champion(spark: SparkSession, root: str, champion: str = M2, params: ModelParams | None = None) -> DataFrame:
    """Refit the champion on every feature row through the origin, save it, and describe the fit.

    Without ``params`` it takes the tuned settings, if there are any.
    """
    if champion == B3:
        raise ValueError("the seasonal naive baseline reads the panel and cannot be refitted as a rule")
    led = Ledger.of(spark, root)
    origin = led.split.operational_origin
    train = _train_rows(led, origin)
    is_rule = champion in models.RULES
    if is_rule:
        model = models.RULES[champion]
    else:
        rows = train.withColumns({"fold": F.lit(origin), "is_train": F.lit(True)})
        model = models.fit_models(rows, (champion,), params or tuned_params(led))[origin][champion]
    saved = spark.createDataFrame([(champion, models.to_document(model))], "model string, document string")
    led.keep(f"model-{champion}", saved, {"origin": origin})
    return train.agg(
        F.lit(champion).alias("model"),
        F.lit(origin).alias("forecast_origin"),
        F.count(F.lit(1)).cast("long").alias("n_train_rows"),
        F.lit(led.split.train[0]).alias("train_first_target"),
        F.lit(origin).alias("train_last_target"),
        F.count_distinct("stock_code").cast("long").alias("n_products"),
        F.lit(is_rule).alias("is_rule"),
    )


def saved_model(led: Ledger, champion: str) -> models.Model | None:
    """The model last refitted on this ledger's present data."""
    kept = led.kept(f"model-{champion}", {"origin": led.split.operational_origin})
    return models.from_document(kept.first()["document"]) if kept else None


def latest_forecast(spark: SparkSession, root: str, champion: str = M2) -> DataFrame:
    """Next-month forecast of the saved champion for every product active at the target month; refits it if none is saved."""
    led = Ledger.of(spark, root)
    model = saved_model(led, champion)
    if model is None:
        refit_champion(spark, root, champion)
        model = saved_model(led, champion)
    scored = models.apply_model(model, led.operational_features)
    origin = led.split.operational_origin
    desc = (
        led.panel.filter((F.col("month") <= origin) & F.col("description").isNotNull())
        .groupBy("stock_code")
        .agg(F.max_by("description", "month").alias("description"))
    )
    out = scored.join(desc, "stock_code", "left").join(led.abc_train.select("stock_code", "abc_class"), "stock_code", "left")
    raw = F.col("prediction_raw")
    return out.select(
        "stock_code", "description", "forecast_origin", "target_month", F.lit(champion).alias("model"),
        F.when(raw.isNotNull(), F.greatest(raw, F.lit(0.0))).alias("prediction"),
        "lag_1", "rolling_mean_3", "abc_class", F.lit(True).alias("is_active"), F.lit("Forecast").alias("status"),
    )


def champion_plan(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Next month's stock plan from the chosen model's forecast and its own back-test errors."""
    led = Ledger.of(spark, root)
    champion = champion_decision(spark, root).first()["champion"]
    if champion == B3:
        forecast = baselines.seasonal_naive(led.operational_features, led.panel).select("stock_code", F.col("b3").alias("prediction"))
    elif champion in BASELINE_IDS:
        forecast = led.latest_baseline_forecast(champion)
    else:
        forecast = latest_forecast(spark, root, champion).select("stock_code", "prediction")
    targets = led.operational_features.select("stock_code", "target_month", F.lit(champion).alias("model"))
    sigma = sigma_table(_all_backtests(led).filter(F.col("model") == champion), led.abc_train, targets, led.policy)
    return inventory_plan(
        led.panel, led.operational_features, forecast, sigma, led.abc_train,
        led.split.operational_origin, led.operational_target, champion, run_id, led.policy, led.split.k,
    )
