"""Demand levels: how many units a product's month stays at or below with a given probability.

Each level is a global model of its own, boosted trees with quantile loss. Units are
whole, so levels are rounded to whole units; a higher level is never below a lower one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.boosting import QUANTILE, Ensemble, Setting, fit_boosted
from shelfcast.operators.models import predict
from shelfcast.params import FEATURE_COLUMNS, BoostParams

LEVELS = (0.5, 0.9, 0.95)
KEYS = ("stock_code", "target_month", "y")


def fit_levels(train: DataFrame, params: BoostParams, levels: tuple[float, ...] = LEVELS) -> dict[str, Ensemble]:
    """A fitted model for each level, by the level's name."""
    settings = [Setting(QUANTILE, params.learning_rate, params.num_leaves, params.n_trees, level) for level in levels]
    rows = train.withColumns({"fold": F.lit("all"), "is_train": F.lit(True)})
    return dict(zip(map(str, levels), fit_boosted(rows, settings, FEATURE_COLUMNS).models["all"]))


def demand_levels(rows: DataFrame, fitted: dict[str, Ensemble]) -> DataFrame:
    """``quantile_units`` for each feature row and level."""
    scored = predict(rows.withColumn("fold", F.lit("all")), {"all": fitted}, KEYS).withColumn("level", F.col("model").cast("double"))
    lower = Window.partitionBy("stock_code", "target_month").orderBy("level")
    units = F.max(F.greatest(F.round("prediction_raw"), F.lit(0.0))).over(lower)
    return scored.select("stock_code", "target_month", "level", F.col("y").cast("double").alias("actual"), units.alias("quantile_units"))


def training_shares(levels: DataFrame) -> DataFrame:
    """Share of rows with demand below, and at or below, each level."""
    share = lambda hit: F.avg(hit.cast("double"))
    return levels.groupBy("level").agg(
        share(F.col("actual") < F.col("quantile_units")).alias("share_below"), share(F.col("actual") <= F.col("quantile_units")).alias("share_at_or_below")
    )


def replay(levels: DataFrame) -> DataFrame:
    """Each level held as stock: what was short, left over and served."""
    stock, actual = F.ceil(F.round("quantile_units", 9)), F.col("actual")
    return levels.withColumns({
        "target_inventory": stock.cast("long"),
        "shortage": F.greatest(actual - stock, F.lit(0.0)),
        "excess": F.greatest(stock - actual, F.lit(0.0)),
        "fulfilled": F.least(stock.cast("double"), actual),
    })


def outcomes(replayed: DataFrame) -> DataFrame:
    """Fill rate, units short and units left over per level."""
    demand = F.sum("actual")
    return replayed.groupBy("level").agg(
        F.when(demand > 0, F.sum("fulfilled") / demand).alias("fill_rate"), F.sum("shortage").alias("stock_out_units"), F.sum("excess").alias("excess_units")
    )
