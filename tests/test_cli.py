"""Test the command-line interface."""

from __future__ import annotations

import shutil

import pytest

from partcast.cli import main
from partcast.queries import duckdb_sql
from partcast.sources.result_table import ResultTable
from tests.comparing import assert_matches_sql


def test_forecast_writes_result_table(spark, small_dir, tmp_path):
    main(
        [
            "forecast",
            "--data",
            small_dir,
            "--output",
            str(tmp_path),
            "--forecaster",
            "mean",
        ]
    )
    result_df = ResultTable(spark, f"{tmp_path}/forecasts").read()
    assert_matches_sql(result_df, duckdb_sql("forecast_resume"), small_dir)


def test_backtests_accepts_forecaster_option(spark, small_dir, tmp_path):
    main(
        [
            "backtests",
            "--data",
            small_dir,
            "--output",
            str(tmp_path),
            "--forecaster",
            "croston",
        ]
    )
    assert (
        ResultTable(spark, f"{tmp_path}/verdict")
        .read()
        .drop("failure")
        .dropna()
        .count()
        > 1
    )


def test_query_writes_result_table(spark, small_dir, tmp_path):
    main(["query", "horizon_actuals", "--data", small_dir, "--output", str(tmp_path)])
    result_df = ResultTable(spark, str(tmp_path)).read()
    assert_matches_sql(result_df, duckdb_sql("horizon_actuals"), small_dir)


def test_stream_processes_backlog_and_prints_result(spark, small_dir, tmp_path, capsys):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{small_dir}/movements.parquet", tmp_path / "feed")
    main(
        [
            "stream",
            "arrivals",
            "--feed",
            f"{tmp_path}/feed",
            "--output",
            f"{tmp_path}/job",
        ]
    )
    assert "max_delay_days" in capsys.readouterr().out


def test_invalid_forecast_paths_are_quarantined_in_output_dir(
    spark, awkward_dir, tmp_path
):
    main(
        [
            "query",
            "path_horizon_totals",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
        ]
    )
    quarantined = ResultTable(spark, f"{tmp_path}/unusable-paths").read().collect()
    invalid = ResultTable(spark, str(tmp_path)).read().filter("NOT usable").collect()
    assert {row.submission_id for row in quarantined} == {
        row.submission_id for row in invalid
    }
    reasons = {str(row.daily_values): row.fault for row in quarantined}
    expected = {
        "None": "no_values",
        "[None]": "null_value",
        "[2.0, inf]": "non_finite_value",
    }
    assert expected.items() <= reasons.items()


def test_list_describes_each_query(capsys):
    main(["list"])
    assert (
        "Decide whether the handed-in challenger beats the baseline."
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("query nothing --data in", "no query nothing"),
        (
            "backtest --data in --output out --cutoff 2030-01-01",
            "start <= cutoff < end",
        ),
        (
            "backtest --data in --output out --forecaster nothing",
            "neither built in nor importable",
        ),
        ("backtest --data in --output out --forecaster math:pi", "not a function"),
        ("stream verdict --feed in --output out", "needs --data"),
    ],
)
def test_invalid_options_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err
