"""Forecasts for parts with too few movements to be modelled individually.

The demand rate is estimated by credibility weighting (Bühlmann and Straub, 1970):
each part's fraction of demand days is shrunk towards the mean of all rare parts. The weight on the
part's own rate increases with its observation period and with the between-part variance.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from partcast.functions.horizons import constant_rate_totals
from partcast.functions.numeric import is_demand, zero_if_null, snap_to_zero
from partcast.operators.consumption import Demand
from partcast.session import materialize
from partcast.settings import ELIGIBILITY, HORIZONS, DayRange, Eligibility, Horizons


class DemandRatePrior(NamedTuple):
    """The mean demand rate of all rare parts, and the variance between their true rates."""

    mean_rate: float
    variance: float


def forecast_rare_parts(
    movements: DataFrame,
    history: DayRange,
    eligibility: Eligibility = ELIGIBILITY,
    horizons: Horizons = HORIZONS,
) -> DataFrame:
    """Forecast parts that appear in ``history`` but have too few qualifying movements.

    The daily forecast is ``demand_rate`` times the part's mean demand size. ``credibility`` is the
    weight on the part's own rate, and is 0 if sampling noise explains all between-part variation.
    """
    part_stats = materialize(rare_part_stats(movements, history, eligibility))
    prior = estimate_rate_prior(part_stats)
    age = col("age")
    scaled_variance = age * prior.variance
    credibility = (
        scaled_variance / (scaled_variance + prior.mean_rate)
        if prior.variance > 0
        else lit(0.0)
    )
    rate = credibility * col("n_demands") / age + (1 - credibility) * prior.mean_rate
    return part_stats.select(
        "part_id",
        snap_to_zero(credibility).alias("credibility"),
        rate.alias("demand_rate"),
        *constant_rate_totals(rate * col("size"), horizons),
    )


def rare_part_stats(
    movements: DataFrame, history: DayRange, eligibility: Eligibility
) -> DataFrame:
    """Compute ``age`` (days since first seen), ``n_demands`` and mean ``size`` per rare part."""
    daily_demand = Demand.from_movements(
        movements, history, replace(eligibility, min_movements=1)
    ).by_day()
    part_stats = daily_demand.per_part(
        F.sum("n_movements").alias("n_movements"),
        (history.n_days + 1 - F.min(daily_demand.day)).alias("age"),
        count_if(is_demand()).alias("n_demands"),
        zero_if_null(avg(when(is_demand(), col("consumption")))).alias("size"),
    )
    return part_stats.filter(col("n_movements") < eligibility.min_movements)


def estimate_rate_prior(part_stats: DataFrame) -> DemandRatePrior:
    """Estimate the mean demand rate and the between-part variance in excess of Poisson noise."""
    age = col("age").cast("double")
    demand_count = col("n_demands")
    n_parts, exposure, sum_squared_ages, total_demands, weighted_sum_squares = (
        part_stats.agg(
            count("*"),
            F.sum(age),
            F.sum(age * age),
            F.sum(demand_count),
            F.sum(demand_count * demand_count / age),
        ).first()
    )
    mean_rate = total_demands / exposure if n_parts else 0.0
    if n_parts < 2:
        return DemandRatePrior(mean_rate, 0.0)
    excess_variation = (
        weighted_sum_squares - total_demands * mean_rate - (n_parts - 1) * mean_rate
    )
    return DemandRatePrior(
        mean_rate, max(excess_variation / (exposure - sum_squared_ages / exposure), 0.0)
    )
