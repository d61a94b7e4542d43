"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from partcast.queries import (
    analysis,
    backtest,
    evaluation,
    forecasts,
    lookups,
    steps,
    storage,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: function
        for module in (
            backtest,
            lookups,
            forecasts,
            evaluation,
            analysis,
            storage,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
