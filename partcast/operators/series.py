"""Daily series and their totals over horizons, trailing windows and calendar periods."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    explode,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from partcast.functions.aggregates import sum_where
from partcast.functions.horizons import build_horizon_columns
from partcast.functions.literals import array_literal, date_literal
from partcast.functions.numeric import snap_to_zero
from partcast.operators.consumption import Demand
from partcast.session import repartition_by_keys
from partcast.settings import HORIZONS, DayRange, Horizons

GRAINS = ("week", "month", "quarter")

# Inclusive day offsets from an origin: (-6, 0) is the week that ends on the origin.
Span = tuple[int, int]


def calendar_days(window: DayRange) -> Column:
    """Explode ``window`` into one ``process_date`` row per day."""
    days = sequence(date_literal(window.first), date_literal(window.last))
    return explode(days).alias("process_date")


def build_calendar_grid(demand: Demand) -> DataFrame:
    """Expand each part in ``demand`` independently to one row per day of the window."""
    return demand.parts().select(calendar_days(demand.window), "part_id")


def fill_gaps(demand: Demand, filler: float | None = 0.0) -> DataFrame:
    """Return a dense daily series for each part in ``demand``, using ``filler`` for missing days.

    Each existing row generates the missing days after it, and a part's first row also generates
    those before it. The filled rows, which are the vast majority, are therefore never joined,
    sorted or shuffled.
    """
    return explode_fill_ranges(build_fill_ranges(demand), demand.window, filler)


def build_fill_ranges(demand: Demand) -> DataFrame:
    """Return each observed day (``own_day``) with its fill range, ``first_day`` to ``last_day``."""
    window, day = demand.window, demand.day
    part_window = Window.partitionBy("part_id").orderBy("process_date")
    return demand.daily().select(
        "part_id",
        "consumption",
        day.alias("own_day"),
        when(row_number().over(part_window) == 1, 1).otherwise(day).alias("first_day"),
        (lead(day, 1, window.n_days + 1).over(part_window) - 1).alias("last_day"),
    )


def explode_fill_ranges(
    fill_ranges: DataFrame, window: DayRange, filler: float | None = 0.0
) -> DataFrame:
    """Explode each range into daily rows, using ``filler`` for every day except ``own_day``."""
    filled = fill_ranges.withColumn("day", explode(sequence("first_day", "last_day")))
    consumption = when(col("day") == col("own_day"), col("consumption")).otherwise(
        filler
    )
    return filled.select(
        window.date_of(col("day")).alias("process_date"),
        "part_id",
        consumption.alias("consumption"),
    )


def actual_totals(holdout: DayRange, horizons: Horizons = HORIZONS) -> list[Column]:
    """Build aggregates that sum consumption per horizon, truncated at the end of ``holdout``."""
    day = holdout.day_number()
    return build_horizon_columns(
        "actual",
        horizons,
        lambda days: sum_where(day.between(1, min(days, holdout.n_days))),
    )


def horizon_actuals(holdout: Demand, horizons: Horizons = HORIZONS) -> DataFrame:
    """Return cumulative consumption per horizon. Parts without holdout rows are omitted."""
    return holdout.per_part(*actual_totals(holdout.window, horizons))


def totals_by_origin(
    demand: Demand, origins: Sequence[int], spans: Mapping[str, Span]
) -> DataFrame:
    """Sum each part's consumption over named spans relative to each ``origin`` (a day number).

    A total is null if the part has no rows in the span. Days between consecutive span boundaries
    are pre-aggregated, so only a few rows per part are shuffled and replicated for each origin.
    """
    boundary_offsets = {
        bound for first, last in spans.values() for bound in (first, last + 1)
    }
    boundaries = sorted(
        {1} | {origin + bound for origin in origins for bound in boundary_offsets}
    )
    start_days = [
        boundaries[bisect_right(boundaries, day) - 1]
        for day in range(1, demand.window.n_days + 1)
    ]
    period_start = demand.window.date_of(
        element_at(array_literal(start_days, "int"), demand.day)
    )
    offset = demand.day - col("origin")
    totals = [
        F.sum(when(offset.between(*span), col("consumption"))).alias(name)
        for name, span in spans.items()
    ]
    return (
        demand.by_period(period_start)
        .daily()
        .withColumn("origin", explode(array_literal(origins, "int")))
        .groupBy("part_id", "origin")
        .agg(*totals)
    )


def monthly_totals(demand: Demand, *aggregates: Column) -> DataFrame:
    """Return one row per part, with a ``monthly`` array of totals for the window's full months."""
    monthly_demand = demand.by_period(trunc("process_date", "month"))
    totals = [
        sum_where(col("process_date") == date_literal(month))
        for month in demand.window.whole_months().month_starts()
    ]
    return monthly_demand.per_part(array(*totals).alias("monthly"), *aggregates)


def rolling_totals(demand: Demand, horizons: Horizons = HORIZONS) -> DataFrame:
    """Return trailing consumption totals per part and day, null until the rolling window is full.

    Longer totals are built by adding lags of one short rolling sum. Nothing is subtracted, so a
    huge data entry error leaves no floating-point residue once it has left the window.
    """
    step = math.gcd(*horizons)
    part_window = Window.partitionBy("part_id").orderBy("process_date")
    step_sum = F.sum("consumption").over(part_window.rowsBetween(1 - step, 0))
    step_totals = fill_gaps(demand).withColumn(
        "last_step", when(demand.day >= step, step_sum)
    )

    def build_trailing_sum(days: int) -> Column:
        lagged_sums = (
            F.lag("last_step", lag).over(part_window) for lag in range(step, days, step)
        )
        return snap_to_zero(sum(lagged_sums, col("last_step")))

    return step_totals.select(
        "part_id",
        "process_date",
        *build_horizon_columns("trailing", horizons, build_trailing_sum),
    )


def period_totals(daily: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Sum daily consumption per part and calendar period; weeks start on Monday."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            trunc("process_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        repartition_by_keys(daily, "part_id")
        .select("part_id", "consumption", inline(array(*periods)))
        .groupBy("part_id", "grain", "period_start")
        .agg(
            F.sum("consumption").alias("consumption"),
            count("*").cast("int").alias("n_days"),
        )
    )
