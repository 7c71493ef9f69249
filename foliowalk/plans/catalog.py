"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foliowalk.plans import (
    downloads,
    learning,
    portfolio_risk,
    price_history,
    saved_runs,
    simulations,
    streams,
    trading_day,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    downloads,
    price_history,
    trading_day,
    simulations,
    saved_runs,
    portfolio_risk,
    learning,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _TOPICS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
