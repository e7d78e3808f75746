"""shelfcast: retail demand forecasting and inventory planning on Spark.

The library turns sales-ledger invoice lines into a gap-free product-by-month
panel, leak-free point-in-time features, rolling-origin back-tests of rule
baselines and MLlib models, robust forecast-error sigmas, stocking-policy
replays and a next-month inventory plan. Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
optimizer sees one logical plan from the parquet scan to the result.
"""

from shelfcast.params import (
    Calendar,
    CleaningRules,
    GateConfig,
    ModelParams,
    PolicyConfig,
    SplitConfig,
)
from shelfcast.session import get_session

__all__ = [
    "Calendar",
    "CleaningRules",
    "GateConfig",
    "ModelParams",
    "PolicyConfig",
    "SplitConfig",
    "get_session",
]
