"""Baseline forecasters that only sum over the history, so missing days need no zero-filling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, greatest, lit, when

from partcast.functions.aggregates import sum_where
from partcast.functions.draws import random_int
from partcast.functions.horizons import build_horizon_columns, constant_rate_totals
from partcast.functions.numeric import round_total, snap_to_zero
from partcast.operators.consumption import Demand
from partcast.operators.paths import daily_path, with_path_totals
from partcast.settings import HORIZONS, SEED, WEEK, Horizons

RECENT_DAYS = 12 * WEEK
SEASONAL_LAG_DAYS = 52 * WEEK
# Minimum and maximum daily amount for the random baseline.
RANDOM_RANGE = (0, 5)


def random_amounts(
    history: Demand, horizons: Horizons = HORIZONS, seed: int = SEED
) -> DataFrame:
    """Forecast a small random amount per day, as a baseline for other forecasters to beat."""
    random_path = daily_path(
        horizons, lambda lead: random_int(*RANDOM_RANGE, seed, "part_id", lead)
    )
    paths = history.parts().withColumn("daily_values", random_path)
    return with_path_totals(paths, col("daily_values"), horizons)


def moving_average(
    history: Demand, horizons: Horizons = HORIZONS, days: int = RECENT_DAYS
) -> DataFrame:
    """Forecast a constant ``daily_rate``, the mean consumption over the last ``days`` days."""
    n_days = history.window.n_days
    lookback_range = n_days - days + 1, n_days
    rate = sum_where(history.day.between(*lookback_range)) / min(days, n_days)
    rates = history.focus(*lookback_range).per_part(rate.alias("daily_rate"))
    return rates.select("*", *constant_rate_totals(col("daily_rate"), horizons))


def history_mean(history: Demand, horizons: Horizons = HORIZONS) -> DataFrame:
    """Forecast each day as the mean daily consumption over the full history."""
    return moving_average(history, horizons, history.window.n_days)


def seasonal_naive(
    history: Demand, horizons: Horizons = HORIZONS, lag: int = SEASONAL_LAG_DAYS
) -> DataFrame:
    """Forecast each day as the consumption ``lag`` days earlier, or 0 if not in the history."""
    lagged_origin = history.window.n_days - lag
    lead = history.day - lagged_origin
    totals = build_horizon_columns(
        "forecast", horizons, lambda days: round_total(sum_where(lead.between(1, days)))
    )
    return history.focus(lagged_origin + 1, lagged_origin + max(horizons)).per_part(
        *totals
    )


def repeat_last(history: Demand, horizons: Horizons = HORIZONS) -> DataFrame:
    """Repeat the last ``max(horizons)`` days, right-padded with zeros if the history is shorter."""
    return seasonal_naive(history, horizons, min(max(horizons), history.window.n_days))


def weekday_mean(
    history: Demand, horizons: Horizons = HORIZONS, weeks: int = 26
) -> DataFrame:
    """Forecast each day as its day-of-week mean over the last ``weeks`` (Monday is index 0)."""
    window = history.window
    weeks = max(1, min(weeks, window.n_days // WEEK))
    lookback_range = window.n_days - weeks * WEEK + 1, window.n_days
    weekday = when(history.day.between(*lookback_range), F.weekday("process_date"))
    means = array(*[sum_where(weekday == index) / weeks for index in range(WEEK)])
    path = daily_path(
        horizons,
        lambda lead: get("weekday_means", (lead + window.last.weekday()) % WEEK),
    )
    weekday_profiles = history.focus(*lookback_range).per_part(
        means.alias("weekday_means")
    )
    return with_path_totals(weekday_profiles, path, horizons)


def linear_trend(history: Demand, horizons: Horizons = HORIZONS) -> DataFrame:
    """Extrapolate a least-squares linear trend in daily consumption, clipped at 0."""
    n_days = history.window.n_days
    mean_day = (n_days + 1) / 2
    day_sum_squares = n_days * (n_days**2 - 1) / 12
    slope = F.sum((history.day - mean_day) * col("consumption")) / (
        day_sum_squares or 1.0
    )
    intercept = F.sum("consumption") / n_days - slope * mean_day
    coefficients = history.per_part(
        snap_to_zero(intercept).alias("intercept"), snap_to_zero(slope).alias("slope")
    )
    path = daily_path(
        horizons,
        lambda lead: greatest(
            col("intercept") + col("slope") * (n_days + lead), lit(0.0)
        ),
    )
    return with_path_totals(coefficients, path, horizons)
