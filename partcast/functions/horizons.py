"""Helpers for per-horizon columns, such as ``actual_30d`` to ``actual_90d``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct

from partcast.functions.numeric import round_total
from partcast.settings import Horizons


def horizon_column_names(measure: str, horizons: Horizons) -> list[str]:
    """Return the column names for ``measure``, one per horizon."""
    return [f"{measure}_{days}d" for days in horizons]


def build_horizon_columns(
    measure: str, horizons: Horizons, build_expr: Callable[[int], Column]
) -> list[Column]:
    """Build one column per horizon by calling ``build_expr`` with the horizon length in days."""
    return [build_expr(days).alias(f"{measure}_{days}d") for days in horizons]


def unpivot_horizons(horizons: Horizons, *measures: str) -> Column:
    """Unpivot horizon columns into one row per horizon, with ``horizon_days`` and the measures."""
    horizon_structs = [
        struct(
            lit(days).alias("horizon_days"),
            *[col(f"{measure}_{days}d").alias(measure) for measure in measures],
        )
        for days in horizons
    ]
    return inline(array(*horizon_structs))


def constant_rate_totals(daily_rate: Column, horizons: Horizons) -> list[Column]:
    """Build the rounded forecast total for each horizon from a constant daily rate."""
    return build_horizon_columns(
        "forecast", horizons, lambda days: round_total(daily_rate * days)
    )
