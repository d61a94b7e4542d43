"""Test credibility-weighted forecasts on portfolios with known demand rates."""

from __future__ import annotations

import random

import pytest

from partcast import DayRange, Eligibility
from partcast.forecasters.rare_parts import forecast_rare_parts
from partcast.sources import schemas
from tests.awkward import day
from tests.building import collect_by_part, table

HUNDRED_DAYS = DayRange(day(1), day(100))


def forecast(spark, usage_records, threshold=50):
    rows = [
        (part, 10, day(day_number), "m", usage)
        for part, day_number, usage in usage_records
    ]
    movements = table(spark, rows, schemas.MOVEMENTS)
    return collect_by_part(
        forecast_rare_parts(movements, HUNDRED_DAYS, Eligibility(10, threshold))
    )


def test_weighted_rates_outperform_per_part_and_pooled_rates(spark):
    rng = random.Random(1)
    rates = {str(i): rng.gammavariate(3, 0.01) for i in range(400)}
    demand_days = {
        p: [n for n in range(2, 101) if rng.random() < rate]
        for p, rate in rates.items()
    }
    rows = [(part, 1, 0) for part in rates] + [
        (p, n, 2) for p in rates for n in demand_days[p]
    ]
    result = forecast(spark, rows)
    pooled_rate = sum(map(len, demand_days.values())) / 100 / len(rates)

    def sse(estimator):
        return sum((estimator(part) - rate) ** 2 for part, rate in rates.items())

    baseline_sse = min(
        sse(lambda part: len(demand_days[part]) / 100), sse(lambda part: pooled_rate)
    )
    assert sse(lambda part: result[part].demand_rate) < 0.7 * baseline_sse


def test_single_rare_part_uses_its_observed_rate(spark):
    excluded_rows = [("eligible", n, 1) for n in (1, 2, 3, 500)] + [
        ("no history", 101, 1)
    ]
    excluded_rows.append(("never valid", 5, None))
    result = forecast(
        spark, [*excluded_rows, ("rare", 91, 4), ("rare", 95, -1), ("rare", 100, 1)], 4
    )
    assert list(result.values()) == [("rare", 0, pytest.approx(0.2), 15, 30, 45)]


def test_parts_within_sampling_noise_use_pooled_rate(spark):
    result = forecast(spark, [("a", 1, 10), ("b", 1, 20), ("b", 2, 20), ("c", 1, 0)])
    assert [row[1:3] for row in result.values()] == [(0, pytest.approx(0.01))] * 3
    assert {part: row.forecast_90d for part, row in result.items()} == {
        "a": 9,
        "b": 18,
        "c": 0,
    }
