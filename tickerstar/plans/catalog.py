"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerstar.plans import (
    analytics,
    databases,
    handoffs,
    ingestion,
    integrity,
    learning,
    quality,
    steps,
    streams,
    warehouse,
)

_MODULES = (
    warehouse,
    ingestion,
    handoffs,
    integrity,
    databases,
    streams,
    quality,
    analytics,
    learning,
    steps,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
