"""Daily forecast paths: arrays with one value per lead day."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, transform

from partcast.functions.horizons import build_horizon_columns
from partcast.functions.numeric import array_sum, round_total
from partcast.settings import HORIZONS, Horizons


def daily_path(horizons: Horizons, value_fn: Callable[[Column], Column]) -> Column:
    """Build a path of ``value_fn(lead_day)`` for each day through the longest horizon."""
    return transform(sequence(lit(1), lit(max(horizons))), value_fn)


def prefix_sum(path: Column | str, days: int) -> Column:
    """Sum the first ``days`` values of a path, or all values if the path is shorter."""
    return array_sum(F.slice(path, 1, days))


def with_path_totals(
    df: DataFrame, path: Column, horizons: Horizons = HORIZONS
) -> DataFrame:
    """Add the forecast columns: the rounded ``prefix_sum`` of ``path`` for each horizon.

    Each sum builds on the previous horizon's sum, so the path is traversed only once.
    """
    with_sums = df.withColumns({"path": path, "sum_0": lit(0.0)})
    for prev_days, days in pairwise([0, *horizons]):
        values = F.slice("path", prev_days + 1, days - prev_days)
        with_sums = with_sums.withColumn(
            f"sum_{days}", array_sum(values, col(f"sum_{prev_days}"))
        )
    totals = build_horizon_columns(
        "forecast", horizons, lambda days: round_total(col(f"sum_{days}"))
    )
    return with_sums.select(*df.columns, *totals)
