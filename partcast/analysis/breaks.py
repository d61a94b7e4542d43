"""Detect anomalies that distort forecasts: outliers, zero-demand periods and level shifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode_outer,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    percentile,
    row_number,
    struct,
    transform,
    when,
)

from partcast.functions.numeric import (
    VARIANCE_TOLERANCE,
    ZERO_TOLERANCE,
    is_demand,
    zero_if_null,
    snap_to_zero,
)
from partcast.operators.consumption import Demand


def cap_outliers(
    history: Demand, iqr_factor: float = 3.0, min_demand_days: int = 8
) -> DataFrame:
    """Return the daily history with consumption ``capped`` at ``Q3 + iqr_factor * IQR``.

    Quartiles are computed over each part's demand days. ``upper_limit`` is null for parts with
    fewer than ``min_demand_days``.
    """
    part_window = Window.partitionBy("part_id")
    demand_size = when(is_demand(), col("consumption"))
    q1 = get("quartiles", 0)
    q3 = get("quartiles", 1)
    upper_limit = when(col("n_demands") >= min_demand_days, q3 + iqr_factor * (q3 - q1))
    return (
        history.daily()
        .withColumn(
            "quartiles", percentile(demand_size, [0.25, 0.75]).over(part_window)
        )
        .withColumn("n_demands", count(demand_size).over(part_window))
        .select(
            "part_id", "process_date", "consumption", upper_limit.alias("upper_limit")
        )
        .withColumn("capped", least("consumption", "upper_limit"))
    )


def find_zero_demand_periods(history: Demand, min_days: int = 30) -> DataFrame:
    """Return one row per zero-demand period of at least ``min_days``.

    ``spell_kind`` distinguishes a new part (``leading``), a temporary gap (``inner``), a
    discontinued part (``trailing``) and a part with no demand at all (``whole``).
    """
    window = history.window
    # Sentinel demand days just outside the window bound the first and last periods.
    boundaries = concat(array(lit(0)), col("series.day"), array(lit(window.n_days + 1)))
    periods = transform(
        "marks",
        lambda day, i: struct(
            (day + 1).alias("first"), (get("marks", i + 1) - 1).alias("last")
        ),
    )
    first, last = col("first"), col("last")
    at_start = first == 1
    at_end = last == window.n_days
    kind = (
        when(at_start & at_end, "whole")
        .when(at_start, "leading")
        .when(at_end, "trailing")
    )
    return (
        history.series(only=is_demand())
        .select("part_id", boundaries.alias("marks"))
        .select("part_id", inline(periods))
        .select(
            "part_id",
            window.date_of(first).alias("first_date"),
            window.date_of(last).alias("last_date"),
            (last - first + 1).alias("n_days"),
            kind.otherwise("inner").alias("spell_kind"),
        )
        .filter(col("n_days") >= min_days)
    )


def detect_level_shifts(history: Demand, min_days: int = 28) -> DataFrame:
    """Find each part's change point in the mean that explains the most variance, or null if none.

    Both segments must span at least ``min_days``. Ties are broken by the earliest split.
    """
    n_days = history.window.n_days
    length = col("length")
    mean_before = col("before") / length
    mean_after = (col("total") - col("before")) / (n_days - length)
    gain = zero_if_null(
        (mean_before - mean_after) ** 2 * length * (n_days - length) / n_days
    )
    shift = struct(
        history.window.date_of(length + 1).alias("shift_date"),
        snap_to_zero(mean_before).alias("mean_before"),
        snap_to_zero(mean_after).alias("mean_after"),
    )
    is_best = (col("best") > VARIANCE_TOLERANCE) & (
        gain >= col("best") * (1 - ZERO_TOLERANCE)
    )
    return (
        _candidate_splits(history, min_days)
        .withColumn("best", F.max(gain).over(Window.partitionBy("part_id")))
        .groupBy("part_id")
        .agg(F.min(when(is_best, shift)).alias("shift"))
        .select("part_id", "shift.*")
    )


def _candidate_splits(history: Demand, min_days: int) -> DataFrame:
    """Return candidate splits: the first segment's ``length`` and sum ``before``, plus ``total``.

    ``before`` is constant between consecutive observed days, and within such an interval the gain
    peaks at an endpoint, so only the endpoints are returned.
    """
    n_days, day = history.window.n_days, history.day
    part_window = Window.partitionBy("part_id").orderBy("process_date")
    running_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily = history.daily().select(
        "part_id",
        day.alias("day"),
        lead(day, 1, n_days + 1).over(part_window).alias("next_day"),
        (row_number().over(part_window) == 1).alias("is_first"),
        F.sum("consumption").over(running_window).alias("so_far"),
        F.sum("consumption").over(full_window).alias("total"),
    )

    def build_interval(
        min_length: Column, max_length: Column, prefix_sum: Column
    ) -> Column:
        return struct(
            greatest(min_length, lit(min_days)).alias("shortest"),
            least(max_length, lit(n_days - min_days)).alias("longest"),
            prefix_sum.alias("before"),
        )

    intervals = array(
        build_interval(col("day"), col("next_day") - 1, col("so_far")),
        when(col("is_first"), build_interval(lit(0), col("day") - 1, lit(0.0))),
    )
    endpoints = when(col("shortest") <= col("longest"), array("shortest", "longest"))
    return daily.select("*", inline(intervals)).select(
        "part_id", explode_outer(endpoints).alias("length"), "before", "total"
    )
