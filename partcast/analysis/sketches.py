"""Approximate monthly statistics using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from partcast.functions.numeric import is_demand

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def demand_size_quantiles(daily: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate daily demand size quantiles per month, with rank error at most ``1 / accuracy``."""
    estimates = percentile_approx("consumption", list(QUANTILES.values()), accuracy)
    return (
        daily.filter(is_demand())
        .groupBy(trunc("process_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_demands"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def monthly_distinct_counts(movements: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of parts and movement ids.

    Cumulative counts merge the monthly HyperLogLog sketches, so the input is scanned only once.
    The standard error is ``1.04 / sqrt(2 ** precision)``, by default 0.8%.
    """

    def build_sketch(name: str) -> Column:
        # Hash first because the sketch ignores empty strings, which are valid ids.
        return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), precision)

    def estimate_distinct(sketch: Column | str) -> Column:
        # Union the sketch with itself, since an unmerged sketch's estimate depends on row order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    def estimate_cumulative(name: str) -> Column:
        # The unpartitioned window is safe because there is only one row per month.
        return estimate_distinct(
            hll_union_agg(name).over(Window.orderBy("month_start"))
        )

    return (
        movements.filter(col("process_date").isNotNull())
        .groupBy(trunc("process_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            build_sketch("part_id").alias("parts"),
            build_sketch("movement_id").alias("movement_ids"),
        )
        .select(
            "month_start",
            "n_rows",
            estimate_distinct("parts").alias("n_parts"),
            estimate_distinct("movement_ids").alias("n_movement_ids"),
            estimate_cumulative("parts").alias("parts_to_date"),
            estimate_cumulative("movement_ids").alias("movement_ids_to_date"),
        )
    )
