"""Test seasonal decomposition on synthetic series with known components."""

from __future__ import annotations

import pytest

from partcast.analysis.decomposition import decompose
from tests.building import make_demand


@pytest.mark.parametrize("season", [(3, -1, -2, 0, 4, -4, 0), (1, 1, -2)])
def test_recovers_linear_trend_and_seasonality_with_zero_remainder(spark, season):
    period = len(season)
    half_window = len(season) // 2
    series = [n / 2 + season[n % period] for n in range(30)]
    rows = sorted(decompose(make_demand(spark, {"a": series}), period).collect())
    assert [row.consumption for row in rows] == series
    assert [row.seasonal for row in rows] == pytest.approx(
        [season[n % period] for n in range(30)]
    )
    for n, row in enumerate(rows):
        has_full_window = half_window <= n < 30 - half_window
        assert (row.trend, row.remainder) == (
            (pytest.approx(n / 2), 0) if has_full_window else (None, None)
        )


def test_no_shuffle_after_gap_filling(spark):
    plan = (
        decompose(make_demand(spark, {"a": range(20)}))
        ._jdf.queryExecution()
        .executedPlan()
    )
    downstream_plan, _ = plan.toString().split("Generate")
    assert "Exchange" not in downstream_plan


@pytest.mark.parametrize(("n_days", "period"), [(12, 7), (30, 4)])
def test_rejects_even_period_or_insufficient_history(spark, n_days, period):
    with pytest.raises(ValueError, match="odd period"):
        decompose(make_demand(spark, {"a": range(n_days)}), period)
