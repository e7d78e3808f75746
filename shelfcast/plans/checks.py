"""Jobs of the validation and leakage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import validation as v
from shelfcast.params import BASELINE_IDS
from shelfcast.plans.ledger import Ledger


def validate_raw(spark: SparkSession, root: str) -> DataFrame:
    return v.validate_raw(Ledger.of(spark, root).text)


def validate_panel(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return v.validate_panel(led.panel, led.calendar)


def derive_contract(spark: SparkSession, root: str) -> DataFrame:
    return v.derive_contract(Ledger.of(spark, root).panel)


def validate_contract(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return v.validate_contract(led.panel, v.derive_contract(led.panel), led.calendar)


def feature_checks(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return v.feature_checks(led.features, led.panel, led.split)


def check_lag_recomputation(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return v.check_lag_recomputation(led.features, led.panel, led.calendar)


def check_future_perturbation(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return v.check_future_perturbation(led.features, led.panel, led.calendar, led.split, 300, led.split.seed)


def validate_predictions(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return v.validate_predictions(led.backtest, led.split, led.calendar, list(BASELINE_IDS))


def validate_policy_inputs(spark: SparkSession, root: str) -> DataFrame:
    return v.validate_policy_inputs(Ledger.of(spark, root).policy_rows, BASELINE_IDS)


def validate_operational(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return v.validate_operational(
        led.panel, led.operational_features, led.features, led.split.operational_origin, led.calendar, led.split
    )
