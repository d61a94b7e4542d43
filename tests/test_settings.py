"""Tests for settings validation and Spark session helpers."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest

from partcast import DayRange, Eligibility, Timeline
from partcast.session import (
    CHECKPOINT_SETTING,
    run_concurrently,
    scratch_folder,
    task_count,
)
from partcast.settings import CUTOFF, TIMELINE


def fake_cluster_session(**conf):
    context = SimpleNamespace(
        master="yarn", defaultParallelism=2, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_default_timeline():
    assert (TIMELINE.history.n_days, TIMELINE.holdout.n_days) == (641, 90)
    assert TIMELINE.history.whole_months() == DayRange(
        date(2021, 7, 1), date(2023, 2, 28)
    )
    assert len(TIMELINE.history.whole_months().month_starts()) == 20


def test_whole_months_preserves_month_aligned_range():
    year = DayRange(date(2022, 1, 1), date(2022, 12, 31))
    assert year.whole_months() == year


@pytest.mark.parametrize(
    "changes",
    [
        {"end": CUTOFF},
        {"start": date(2023, 3, 17)},
        {"horizons": ()},
        {"horizons": (0, 30)},
        {"horizons": (60, 30)},
    ],
)
def test_invalid_timelines_are_rejected(changes):
    with pytest.raises(ValueError):
        Timeline(**changes)


def test_min_movements_must_be_positive():
    with pytest.raises(ValueError):
        Eligibility(min_movements=0)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(fake_cluster_session(), "job")


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    session = fake_cluster_session(**{CHECKPOINT_SETTING: "hdfs:///shared/"})
    first = scratch_folder(session, "job")
    second = scratch_folder(session, "job")
    assert first != second and first.startswith("hdfs:///shared/job-")


def test_task_count_uses_shuffle_partitions_during_cluster_startup():
    assert (
        task_count(fake_cluster_session(**{"spark.sql.shuffle.partitions": "4000"}))
        == 4000
    )


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
