"""Prediction intervals based on historical demand quantiles or past forecast errors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    least,
    lit,
    percentile_approx,
    when,
)

from partcast.forecasters import Forecaster
from partcast.functions.horizons import unpivot_horizons
from partcast.functions.numeric import TOLERANCE, zero_if_null, snap_to_zero
from partcast.operators.consumption import Demand
from partcast.operators.matrices import map_series
from partcast.operators.series import horizon_actuals
from partcast.settings import HORIZONS, ONE_DAY, TIMELINE, Horizons, Timeline

QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9}

# Errors scale with this power of the forecast: between Poisson (0.5) and multiplicative (1) noise.
_ERROR_GROWTH_EXPONENT = 0.75


def quantile_intervals(demand: Demand, timeline: Timeline = TIMELINE) -> DataFrame:
    """Compute quantiles of each part's historical rolling totals for each horizon length.

    ``demand`` must cover both history and holdout. Returns one row per horizon for each part with
    history, including the holdout ``actual`` and whether the interval ``covered`` it.
    """
    n_history_days = timeline.history.n_days
    horizons = timeline.horizons
    if demand.window != timeline.span or n_history_days < max(horizons):
        raise ValueError(
            "need the demand of the whole timeline and a history of a full horizon"
        )

    def compute_quantiles(series: np.ndarray) -> Iterator[dict]:
        history, holdout = np.hsplit(series, [n_history_days])
        for days in horizons:
            rolling_totals = sliding_window_view(history, days, axis=1).sum(axis=2)
            yield {
                "horizon_days": np.full(len(series), days, dtype=np.int32),
                **dict(
                    zip(
                        QUANTILES,
                        np.quantile(rolling_totals, list(QUANTILES.values()), axis=1),
                    )
                ),
                "actual": holdout[:, :days].sum(axis=1),
            }

    value_columns = [*QUANTILES, "actual"]
    schema_ddl = ", ".join(
        ["horizon_days int", *(f"{name} double" for name in value_columns)]
    )
    has_history = get("series", 0).day <= n_history_days
    covered = col("actual").between(col("q10") - TOLERANCE, col("q90") + TOLERANCE)
    return map_series(demand, compute_quantiles, schema_ddl, having=has_history).select(
        "part_id",
        "horizon_days",
        *[snap_to_zero(col(name)).alias(name) for name in value_columns],
        covered.alias("covered"),
    )


def conformal_intervals(
    history: Demand,
    forecaster: Forecaster,
    horizons: Horizons = HORIZONS,
    coverage: float = 0.8,
) -> DataFrame:
    """Add split conformal ``lower`` and ``upper`` bounds to any forecaster's horizon totals.

    The forecaster is backtested on the end of the history, and the intervals are calibrated to
    cover a ``coverage`` fraction of the parts in that period. Intervals widen with the magnitude of
    the forecast and may be asymmetric. A bound can be negative only if the forecast is negative.
    ``history`` is read three times.
    """
    window, daily = history.window, history.daily()
    calibration = Timeline(
        window.first, window.last - max(horizons) * ONE_DAY, window.last, horizons
    )
    scale = (1 + F.abs("forecast")) ** _ERROR_GROWTH_EXPONENT
    scaled_residual = (zero_if_null("actual") - col("forecast")) / scale
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    residual_quantiles = (
        forecaster(Demand.from_daily(daily, calibration.history), horizons)
        .join(
            horizon_actuals(Demand.from_daily(daily, calibration.holdout), horizons),
            "part_id",
            "left",
        )
        .select(unpivot_horizons(horizons, "actual", "forecast"))
        .groupBy("horizon_days")
        .agg(percentile_approx(scaled_residual, quantile_levels).alias("misses"))
    )
    lower, upper = (col("forecast") + get("misses", index) * scale for index in (0, 1))
    floor = least("forecast", lit(0.0))
    return (
        forecaster(history, horizons)
        .select("part_id", unpivot_horizons(horizons, "forecast"))
        # Small enough to broadcast: one row per horizon.
        .join(broadcast(residual_quantiles), "horizon_days", "left")
        .select(
            "part_id",
            "horizon_days",
            "forecast",
            when(lower < floor, floor).otherwise(lower).alias("lower"),
            when(upper < floor, floor).otherwise(upper).alias("upper"),
        )
    )
