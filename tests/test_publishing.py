"""Test that a published folder keeps one complete, consistent version when a rename fails."""

from __future__ import annotations

import threading
from pathlib import Path
from unittest import mock

import pytest

from partcast import DayRange, Eligibility
from partcast.plans.refresh import published_forecasts, refresh_forecasts
from partcast.sources import schemas
from partcast.sources.folders import Folder
from tests.awkward import day
from tests.building import table
from tests.stopping import SimulatedCrash, fail_on_rename

EDITIONS = {
    "old": ["old 1", "old 2", "old 3"],
    "new": ["new 1", "new 2"],
    "next": ["next 1"],
}
# One rename each for the pointer, three journal steps, the old and new markers, and five files.
N_RENAMES = 11


def test_renames_run_concurrently(spark, tmp_path):
    barrier = threading.Barrier(8, timeout=30)
    with mock.patch.object(Folder, "move", lambda *_: barrier.wait()):
        Folder(spark, str(tmp_path)).move_all({str(n): f"new-{n}" for n in range(8)})


def test_unpublished_refresh_is_not_used_as_previous_forecast(spark, tmp_path):
    def refresh(last_day):
        movements = table(spark, [("a", 10, day(1), "m", 12)], schemas.MOVEMENTS)
        args = movements, None, str(tmp_path), DayRange(day(1), day(last_day))
        return refresh_forecasts(
            *args, eligibility=Eligibility(10, 1), horizons=(10,)
        ).collect()

    assert refresh(1) == [("a", 0, None, 120)]
    with fail_on_rename("forecasts-00001.parquet".__eq__), pytest.raises(
        SimulatedCrash
    ):
        refresh(2)
    assert spark.read.parquet(f"{tmp_path}/forecasts").collect() == [
        ("a", 0, None, 120)
    ]
    assert refresh(3) == published_forecasts(spark, str(tmp_path)).read().collect()
    assert spark.read.parquet(f"{tmp_path}/forecasts").collect() == [("a", 0, 120, 40)]
