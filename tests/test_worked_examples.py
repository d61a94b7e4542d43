"""Tests on small datasets with hand-calculated expected results."""

from __future__ import annotations

import pytest

from partcast import Eligibility, Timeline
from partcast.analysis.breaks import find_zero_demand_periods, detect_level_shifts
from partcast.analysis.classes import classify_abc_xyz
from partcast.analysis.holidays import detect_plant_holidays
from partcast.evaluation.stock import simulate_inventory
from partcast.plans.refresh import refresh_forecasts
from partcast.settings import DayRange
from partcast.sources import schemas
from partcast.sources.result_table import ResultTable
from tests.awkward import day
from tests.building import make_demand, table


def test_abc_uses_preceding_cumulative_share_and_xyz_uses_monthly_cv(spark):
    def make_series(july_qty, august_qty):
        return [0] * 17 + [july_qty] + [0] * 60 + [august_qty]

    # Preceding cumulative shares are 0%, 70%, 90% and 97%. For two months, CV = |a - b| / (a + b).
    series = {
        "a": make_series(35, 35),
        "b": make_series(15, 5),
        "c": make_series(7, 0),
        "d": make_series(2, 1),
    }
    classified = (
        classify_abc_xyz(make_demand(spark, series)).orderBy("part_id").collect()
    )
    assert [row.abc_class + row.xyz_class for row in classified] == [
        "AX",
        "AY",
        "BZ",
        "CX",
    ]
    assert [row.monthly_cv for row in classified] == pytest.approx([0, 0.5, 1, 1 / 3])


def test_zero_demand_periods_span_returns_and_exclude_short_gaps(spark):
    series = {"a": [0, 0, 1, 0, 1, 0, -2, 0, 1, 0, 0], "never": [0]}
    assert sorted(
        find_zero_demand_periods(make_demand(spark, series), min_days=2).collect()
    ) == [
        ("a", day(1), day(2), 2, "leading"),
        ("a", day(6), day(8), 3, "inner"),
        ("a", day(10), day(11), 2, "trailing"),
        ("never", day(1), day(11), 11, "whole"),
    ]


def test_level_shift_requires_min_days_on_each_side(spark):
    series = {"flat": [2] * 6, "late": [0, 0, 0, 0, 0, 8], "step": [1, 1, 1, 5, 5, 5]}
    assert sorted(
        detect_level_shifts(make_demand(spark, series), min_days=2).collect()
    ) == [
        ("flat", None, None, None),
        ("late", day(5), 0, 4),
        ("step", day(4), 1, 5),
    ]


def test_holiday_detection_flags_low_activity_weekdays_but_not_weekends(spark):
    regular = [1, 1, 1, 1, 1, 0, 0] * 3
    with_holiday = [*regular[:9], 0, *regular[10:]]
    demand = make_demand(spark, {"a": regular, "b": with_holiday, "c": with_holiday})
    assert detect_plant_holidays(demand.daily(), demand.window).collect() == [
        (day(10), 1, 3)
    ]


def test_inventory_follows_order_up_to_policy_with_lost_sales(spark):
    schema = "model_name string, part_id string, forecast_2d double, forecast_4d double"
    forecasts = table(spark, [("m", "a", 5, 9)], schema)
    # Order 5, 2 unmet, 1 returned, order 3, consume 1, no demand: closing stock is 0, 1, 3 and 3.
    result = simulate_inventory(
        make_demand(spark, {"a": [7, -1, 1, 0]}), forecasts, (2, 4)
    )
    assert result.collect() == [("m", "a", 8, 8, 2, 1, 1.75, 3)]


def test_refresh_is_idempotent_and_publishes_nothing_on_failure(spark, tmp_path):
    def run_refresh(inbox, last_day, **kwargs):
        movements = table(spark, [("a", 10, day(1), "m", 2)], schemas.MOVEMENTS)
        args = movements, inbox, f"{tmp_path}/out", DayRange(day(1), day(last_day))
        return refresh_forecasts(
            *args, eligibility=Eligibility(10, 1), horizons=(10,), **kwargs
        )

    # The delivery file, including its truncated line, is synthetic test data.
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "monday.csv").write_text(f"a;10;{day(2)};n;6\ncut;10\n")
    assert run_refresh(None, 1).collect() == [("a", 0, None, 20)]
    for _ in range(2):
        assert run_refresh(f"{tmp_path}/inbox", 2).collect() == [("a", 1, 20, 40)]
    with pytest.raises(ZeroDivisionError):
        run_refresh(None, 3, forecaster=lambda history, horizons: 1 / 0)
    assert spark.read.parquet(f"{tmp_path}/out/forecasts").collect() == [
        ("a", 1, 20, 40)
    ]
    quarantine_df = ResultTable(spark, f"{tmp_path}/out/deliveries/quarantine").read()
    assert quarantine_df.select("status", "rejected_line").collect() == [
        ("bad_shape", "cut;10")
    ]
