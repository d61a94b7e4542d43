"""Inventory simulation under a forecast-driven order-up-to policy."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from partcast.functions.numeric import TOLERANCE, zero_if_null, snap_to_zero
from partcast.operators.consumption import Demand
from partcast.operators.scoring import summarize_forecasts
from partcast.settings import HORIZONS, Horizons

_STOCK_METRICS = (
    "demand",
    "ordered",
    "unmet",
    "n_short_days",
    "stock_days",
    "final_stock",
)


def simulate_inventory(
    holdout: Demand, forecasts_df: DataFrame, horizons: Horizons = HORIZONS
) -> DataFrame:
    """Simulate inventory over the holdout for each model and eligible part, from zero stock.

    At the start of each horizon interval, stock is replenished with no lead time up to the forecast
    for that interval. Returns add to stock, and ``unmet`` demand is lost rather than backordered.
    Multiple forecasts for the same model and part are averaged.
    """
    n_days, zero = max(horizons), lit(0.0)
    totals = {0: zero} | {days: col(f"forecast_{days}d") for days in horizons}

    def build_daily_input(day: Column) -> Column:
        targets = [
            when(day == start + 1, totals[end] - totals[start])
            for start, end in pairwise(totals)
        ]
        consumption = zero_if_null(try_element_at("used", day))
        return struct(coalesce(*targets).alias("target"), consumption.alias("used"))

    def simulate_day(acc: Column, day: Column) -> Column:
        opening_stock = greatest(acc["final_stock"], day["target"])
        unmet_demand = greatest(day["used"] - opening_stock, zero)
        closing_stock = greatest(opening_stock - day["used"], zero)
        increments = {
            "demand": greatest(day["used"], zero),
            "ordered": opening_stock - acc["final_stock"],
            "unmet": unmet_demand,
            "n_short_days": (unmet_demand > TOLERANCE).cast("double"),
            "stock_days": closing_stock,
        }
        running_totals = [
            (acc[name] + value).alias(name) for name, value in increments.items()
        ]
        return struct(*running_totals, closing_stock.alias("final_stock"))

    def snap_column(name: str) -> Column:
        return snap_to_zero(col(name)).alias(name)

    daily_inputs = transform(sequence(lit(1), lit(n_days)), build_daily_input)
    final_state = aggregate(
        daily_inputs, struct(*map(zero.alias, _STOCK_METRICS)), simulate_day
    )
    return (
        holdout.series(keep_idle=True)
        .select("part_id", map_from_entries("series").alias("used"))
        .join(summarize_forecasts(forecasts_df, horizons), "part_id")
        .select("model_name", "part_id", inline(array(final_state)))
        .select(
            "model_name",
            "part_id",
            *map(snap_column, ("demand", "ordered", "unmet")),
            col("n_short_days").cast("int"),
            snap_to_zero(col("stock_days") / n_days).alias("mean_stock"),
            snap_column("final_stock"),
        )
    )
