"""Decompose each part's daily history into trend, weekly seasonality and remainder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, avg, col, get, when

from partcast.functions.numeric import snap_to_zero
from partcast.operators.consumption import Demand
from partcast.operators.series import fill_gaps
from partcast.settings import WEEK


def decompose(history: Demand, period: int = WEEK) -> DataFrame:
    """Decompose daily ``consumption`` additively into ``trend``, ``seasonal`` and ``remainder``.

    The trend is a centred moving average over ``period`` days, so it and the remainder are null at
    both ends of the history. The seasonal component is the mean detrended value at each position in
    the period, centred to sum to 0 over a period.

    Missing days are filled after the shuffle by part, and no further shuffle is needed.
    """
    radius = period // 2
    n_days = history.window.n_days
    day = history.day
    if period < 1 or period % 2 == 0 or n_days < 2 * period - 1:
        raise ValueError(
            f"need an odd period that fits twice into {n_days} days, got {period}"
        )

    part_window = Window.partitionBy("part_id")
    moving_avg = avg("consumption").over(
        part_window.orderBy("process_date").rowsBetween(-radius, radius)
    )
    trend = col("trend")
    seasonal = col("seasonal")
    detrended = col("consumption") - trend
    phase = day % period
    effects = [
        avg(when(phase == i, detrended)).over(part_window) for i in range(period)
    ]
    mean_effect = sum(col("effects")[i] for i in range(period)) / period
    components = {
        "consumption": col("consumption"),
        "trend": trend,
        "seasonal": seasonal,
        "remainder": detrended - seasonal,
    }
    return (
        fill_gaps(history)
        .withColumn("trend", when(day.between(1 + radius, n_days - radius), moving_avg))
        .withColumn("effects", array(*effects))
        .withColumn("seasonal", get("effects", phase) - mean_effect)
        .select(
            "part_id",
            "process_date",
            *(snap_to_zero(value).alias(name) for name, value in components.items()),
        )
    )
