"""Learned global forecasters: one model across all products, never one per product.

M1 is ordinary least squares. M2, M3 and M4 are boosted trees with Poisson,
squared and absolute loss (``boosting``). All models are fitted for many folds at
once; a fold is a training set with a name, such as the rows known at one
forecast origin. Fitted models are small: they travel to the rows they score.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.baselines import BACKTEST_COLUMNS, finish_predictions
from shelfcast.operators.boosting import POISSON, QUANTILE, SQUARED, Ensemble, Setting, Tree, fit_boosted
from shelfcast.params import B1, B2, FEATURE_COLUMNS, M1, M2, M3, M4, BoostParams, ModelParams

LOSSES = {M2: POISSON, M3: SQUARED, M4: QUANTILE}


@dataclass
class Linear:
    """Least squares on the features."""

    weights: list[float]
    intercept: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        return features @ np.array(self.weights) + self.intercept


@dataclass
class Rule:
    """A baseline that repeats one of the features."""

    column: str

    def predict(self, features: np.ndarray) -> np.ndarray:
        return features[:, FEATURE_COLUMNS.index(self.column)]


Model = Linear | Rule | Ensemble
RULES = {B1: Rule("lag_1"), B2: Rule("rolling_mean_3")}


def to_document(model: Model) -> str:
    """A fitted model as JSON."""
    if isinstance(model, Ensemble):
        trees = [{name: part.tolist() for name, part in tree._asdict().items()} for tree in model.trees]
        return json.dumps({"setting": model.setting._asdict(), "edges": [e.tolist() for e in model.edges], "base": model.base, "trees": trees})
    return json.dumps(asdict(model))


def from_document(document: str) -> Model:
    found = json.loads(document)
    if "column" in found:
        return Rule(**found)
    if "weights" in found:
        return Linear(**found)
    types = {"feature": np.int32, "split": np.int32, "left": np.int32, "value": np.float32}
    trees = [Tree(**{name: np.array(part, types[name]) for name, part in tree.items()}) for tree in found["trees"]]
    return Ensemble(Setting(**found["setting"]), [np.array(e, float) for e in found["edges"]], found["base"], trees)


def boost_setting(model_id: str, params: BoostParams) -> Setting:
    return Setting(LOSSES[model_id], params.learning_rate, params.num_leaves, params.n_trees)


def fit_linear(rows: DataFrame, label: str = "y") -> dict[str, Linear]:
    """Least squares for every ``fold``, from the means and covariances of its training rows.

    ``rolling_mean_3`` is the mean of the three lags, so the normal equations
    have no single solution; of all solutions, which predict the same, the smallest is taken.
    """
    columns = [*FEATURE_COLUMNS, label]
    values = [F.col(c).cast("double") for c in columns]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = rows.filter("is_train").groupBy("fold").agg(
        F.array(*(F.avg(v) for v in values)).alias("means"), F.array(*(F.covar_pop(values[i], values[j]) for i, j in pairs)).alias("covariances")
    )
    out = {}
    for r in sums.collect():
        both = np.zeros((len(columns), len(columns)))
        for (i, j), c in zip(pairs, r.covariances):
            both[i, j] = both[j, i] = c
        scale = np.sqrt(np.diag(both))[:-1]
        scale[scale == 0] = 1
        standard = both[:-1, :-1] / scale / scale[:, None]
        weights = np.linalg.lstsq(standard, both[:-1, -1] / scale, rcond=1e-10)[0] / scale
        means = np.array(r.means)
        out[r.fold] = Linear(weights.tolist(), float(means[-1] - means[:-1] @ weights))
    return out


def fit_models(rows: DataFrame, model_ids: tuple[str, ...], params: ModelParams = ModelParams()) -> dict[str, dict[str, Model]]:
    """Each of the models fitted on the training rows (``is_train``) of each ``fold``, by fold and model id."""
    boosted = [m for m in model_ids if m in LOSSES]
    out: dict[str, dict[str, Model]] = {}
    if M1 in model_ids:
        for fold, model in fit_linear(rows).items():
            out.setdefault(fold, {})[M1] = model
    if boosted:
        settings = [boost_setting(m, params.for_model(m)) for m in boosted]
        for fold, models in fit_boosted(rows.filter("is_train"), settings, FEATURE_COLUMNS).models.items():
            out.setdefault(fold, {}).update(zip(boosted, models))
    return out


def predict(rows: DataFrame, fitted: dict[str, dict[str, Model]], keep: tuple[str, ...]) -> DataFrame:
    """``keep``, ``model`` and ``prediction_raw`` for each row and each model of the row's ``fold``."""
    models = rows.sparkSession.sparkContext.broadcast(fitted)
    values = F.array(*(F.col(c).cast("double") for c in FEATURE_COLUMNS))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = np.array(batch.column("_fold").to_pylist(), object)
            for fold in set(folds.tolist()) & models.value.keys():
                own = batch.filter(pa.array(folds == fold))
                x = own.column("_x").flatten().to_numpy(zero_copy_only=False).reshape(len(own), -1)
                for name, model in models.value[fold].items():
                    raw = pa.array(model.predict(x).astype(np.float64), from_pandas=True)
                    yield pa.RecordBatch.from_arrays([*(own.column(c) for c in keep), pa.array([name] * len(own)), raw], [*keep, "model", "prediction_raw"])

    types = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.select(*keep, F.col("fold").alias("_fold"), values.alias("_x")).mapInArrow(scored, f"{types}, model string, prediction_raw double")


def fit_predict(model_id: str, train: DataFrame, score: DataFrame, params: ModelParams = ModelParams()) -> tuple[Model, DataFrame]:
    """Fit one global model on ``train`` and score other rows, which keep their columns and gain ``prediction_raw``."""
    model = fit_models(train.withColumns({"fold": F.lit("all"), "is_train": F.lit(True)}), (model_id,), params)["all"][model_id]
    return model, apply_model(model, score)


def apply_model(model: Model, rows: DataFrame) -> DataFrame:
    """Raw predictions of a fitted model on feature rows."""
    return predict(rows.withColumn("fold", F.lit("all")), {"all": {"_": model}}, tuple(rows.columns)).drop("model")


def to_predictions(scored: DataFrame, model_id: str | None = None) -> DataFrame:
    """Back-test rows from scored feature rows; ``model_id`` names their model, unless they do."""
    df = scored.select(
        "forecast_origin", "target_month", "stock_code", F.lit(model_id).alias("model") if model_id else "model",
        F.col("y").cast("double").alias("actual"), F.col("prediction_raw").cast("double"),
    )
    return finish_predictions(df).select(*BACKTEST_COLUMNS)
