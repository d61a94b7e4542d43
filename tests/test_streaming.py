"""Streaming jobs match batch results despite out-of-order data and restarts."""

from __future__ import annotations

import os
from collections import defaultdict
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from partcast.operators.consumption import filter_valid_keys, daily_consumption
from partcast.operators.submissions import with_horizon_totals
from partcast.queries import duckdb_sql
from partcast.queries.inputs import QueryInputs
from partcast.sources import schemas
from partcast.sources.movement_text import HEADER
from partcast.sources.result_table import ResultTable
from partcast.streaming import consumption, monitors
from partcast.streaming.deliveries import ingest_deliveries
from partcast.streaming.jobs import read_file_stream
from tests.awkward import make_edge_case_tables, day
from tests.building import table
from tests.comparing import assert_same_rows
from tests.stopping import crash_before_commit


@pytest.fixture
def inputs(spark, awkward_dir):
    return QueryInputs(spark, awkward_dir)


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path):
    """Stream three out-of-order micro-batches, crash before the second commits, then restart."""

    def run(
        make_job, target_table, source="movements", schema=schemas.LOADED_MOVEMENTS
    ):
        rows = pq.read_table(Path(awkward_dir) / f"{source}.parquet")
        input_dir = tmp_path / "feed"
        input_dir.mkdir()
        for batch_id in range(3):
            pq.write_table(rows[batch_id::3], input_dir / f"{batch_id}.parquet")

        def build_job():
            return make_job(
                read_file_stream(spark, str(input_dir), schema, 1),
                str(tmp_path / "job"),
            )

        with crash_before_commit(target_table, version=2):
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                build_job().catch_up()
        assert build_job().read().count() > 0
        return build_job().catch_up()

    return run


def test_daily_consumption(run_with_a_stop, inputs):
    result = run_with_a_stop(consumption.live_daily_consumption, "days")
    expected = daily_consumption(inputs.movements())
    assert_same_rows(result.select(expected.columns), expected)
    assert (
        sum(row.n_rows for row in result.collect())
        == filter_valid_keys(inputs.movements()).count()
    )


def test_overruns(run_with_a_stop, inputs):
    forecast = inputs.challenger_forecasts().join(inputs.holdout().parts(), "part_id")

    def make_job(stream_df, folder):
        return consumption.stream_overruns(stream_df, forecast, folder)

    expected = consumption.find_overruns(inputs.holdout().daily(), forecast)
    assert_same_rows(run_with_a_stop(make_job, "alerts"), expected)


def test_eligibility(run_with_a_stop):
    load_times = defaultdict(list)
    for (
        part_id,
        part_type,
        _,
        movement_id,
        usage,
        loaded_at,
        _,
    ) in make_edge_case_tables()["movements"]:
        if part_type == 10 and None not in (part_id, movement_id, usage):
            load_times[part_id].append(loaded_at)
    assert set(run_with_a_stop(monitors.live_eligibility, "parts").collect()) == {
        (part_id, len(times), sorted(times)[49] if len(times) >= 50 else None)
        for part_id, times in load_times.items()
    }


def test_arrivals(run_with_a_stop):
    dates_by_load_date = defaultdict(list)
    expected = set()
    for _, _, process_date, _, _, loaded_at, _ in make_edge_case_tables()["movements"]:
        dates_by_load_date[loaded_at.date()].append(process_date)
    for load_date, dates in dates_by_load_date.items():
        delays = [
            (load_date - process_date).days for process_date in dates if process_date
        ]
        n_late = sum(delay > 7 for delay in delays)
        n_early = sum(delay < 0 for delay in delays)
        expected.add(
            (load_date, len(dates), dates.count(None), n_late, n_early, max(delays))
        )
    assert (
        set(run_with_a_stop(monitors.live_arrivals, "arrivals").collect()) == expected
    )


def test_submissions(run_with_a_stop, inputs):
    submissions = defaultdict(list)
    paths = with_horizon_totals(inputs.forecast_paths()).dropna(subset="part_id")
    for path in paths.orderBy("submitted_at", "submission_id").collect():
        submissions[path.model_name, path.part_id].append(
            (path.submission_id, *path[-3:])
        )
    source_args = "forecast_paths", schemas.FORECAST_PATHS
    result = run_with_a_stop(monitors.live_submissions, "submissions", *source_args)
    assert set(result.collect()) == {
        (*key, len(rows), *rows[-1]) for key, rows in submissions.items()
    }


def test_late_rows_update_and_retract_alerts_but_subsequent_returns_do_not(
    spark, tmp_path
):
    forecast = table(spark, [("a", 10, 99, 99)], schemas.CHALLENGER_FORECASTS)

    def ingest_and_get_alerts(day_number, movement_id, usage):
        movement_df = table(
            spark, [("a", 10, day(day_number), movement_id, usage)], schemas.MOVEMENTS
        )
        movement_df.write.parquet(f"{tmp_path}/feed", mode="append")
        stream_df = read_file_stream(spark, f"{tmp_path}/feed", schemas.MOVEMENTS)
        alerts = consumption.stream_overruns(
            stream_df, forecast, f"{tmp_path}/job"
        ).catch_up()
        return alerts.select("overrun_date", "consumed").collect()

    assert ingest_and_get_alerts(650, "first", 11) == [(day(650), 11)]
    assert ingest_and_get_alerts(655, "return", -11) == [(day(650), 11)]
    assert ingest_and_get_alerts(645, "late", 12) == [(day(645), 12)]
    assert ingest_and_get_alerts(645, "late", -20) == []


def test_tables_reject_batches_from_different_checkpoint(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "monday.csv").write_text("007;10;2023-09-01;m;1\n")
    job = ingest_deliveries(spark, str(inbox), str(tmp_path / "job"))
    job.catch_up()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        replace(job, folder=str(tmp_path / "fresh")).catch_up()
    assert job.read().count() == 1


def test_delivery_files_are_ingested_exactly_once(spark, tmp_path):
    # The delivery files, including their malformed lines, are synthetic test data.
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = ingest_deliveries(spark, str(inbox), str(tmp_path / "job"))
    assert job.catch_up().count() == 0

    (inbox / "monday.csv").write_bytes(
        f"{HEADER}\r\nÜ;10;2023-09-01;m;1\r\ncut;10\r\n".encode()
    )
    with crash_before_commit("quarantine", version=2), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up()
    (inbox / "tuesday.csv").write_text("007;10;2023-09-02;m;1\n" * 2)
    os.utime(
        inbox / "tuesday.csv", (1e9, 1e9)
    )  # Simulate a file copied in with a years-old mtime
    job.catch_up()
    rows = job.catch_up().collect()
    actual = [
        (Path(r.source_file).stem, r.status, r.part_id or r.rejected_line) for r in rows
    ]
    assert sorted(actual) == [
        ("monday", "bad_shape", "cut;10"),
        ("monday", "ok", "Ü"),
        ("tuesday", "ok", "007"),
        ("tuesday", "ok", "007"),
    ]


@pytest.mark.parametrize("job", ["verdict", "overruns"])
def test_micro_batch_reads_one_state_row_per_part_regardless_of_day_count(
    spark, tmp_path, job
):
    forecast = table(
        spark, [("a", 1, 2, 3), ("b", 4, 5, 6)], schemas.CHALLENGER_FORECASTS
    )
    baseline = forecast.toDF("part_id", "baseline_30d", "baseline_60d", "baseline_90d")
    row_counts, original_read = [], ResultTable.read

    def counting_read(result_table, *partitions):
        row_counts.append(original_read(result_table, *partitions).count())
        return original_read(result_table, *partitions)

    def ingest_rows(rows):
        table(spark, rows, schemas.MOVEMENTS).write.parquet(
            f"{tmp_path}/feed", mode="append"
        )
        stream_df = read_file_stream(spark, f"{tmp_path}/feed", schemas.MOVEMENTS)
        if job == "verdict":
            return consumption.stream_verdict(
                stream_df, baseline, forecast, f"{tmp_path}/job"
            ).catch_up()
        return consumption.stream_overruns(
            stream_df, forecast, f"{tmp_path}/job"
        ).catch_up()

    ingest_rows(
        [
            ("a", 10, day(n), movement_id, 1)
            for n in range(642, 732)
            for movement_id in "xyz"
        ]
    )
    with mock.patch.object(ResultTable, "read", counting_read):
        ingest_rows([("b", 10, day(650), "m", 9)])
    assert row_counts and max(row_counts) <= 2
