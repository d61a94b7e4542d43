"""Queries for the end-to-end backtest and its individual stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from partcast.forecasters.simple import repeat_last
from partcast.functions.horizons import horizon_column_names
from partcast.operators import cohort, scoring, series
from partcast.operators.joins import filter_to_parts
from partcast.plans.backtest import Backtest, run_backtest, set_aside_incomplete
from partcast.plans.settings_batch import run_backtests
from partcast.queries.inputs import QueryInputs
from partcast.queries.options import get_query_options, output_folder
from partcast.session import materialize
from partcast.settings import COHORT_SIZE, HORIZONS
from partcast.sources.csv_export import export_history, read_history


def select_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible parts, with ``pick_order`` set for the sampled cohort (pinned first)."""
    inputs = QueryInputs(spark, data_dir)
    parts = materialize(cohort.flag_pinned(inputs.eligible_parts(), inputs.pin_list()))
    return parts.join(
        cohort.sample_cohort(parts).select("part_id", "pick_order"), "part_id", "left"
    )


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sparse daily consumption per eligible part, up to and including the cutoff."""
    return QueryInputs(spark, data_dir).history().daily()


def daily_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sparse daily consumption per eligible part after the cutoff."""
    return QueryInputs(spark, data_dir).holdout().daily()


def horizon_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual consumption per eligible part in the 30, 60 and 90 days after the cutoff."""
    return QueryInputs(spark, data_dir).actuals()


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored forecasts for eligible parts, with values unchanged."""
    inputs = QueryInputs(spark, data_dir)
    return filter_to_parts(inputs.baseline(), inputs.eligible_parts())


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with one row per part and day, filling missing days with 0."""
    return series.fill_gaps(QueryInputs(spark, data_dir).history())


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gap-filled history to CSV for spreadsheets and read it back."""
    output_dir = output_folder(spark, "history")
    export_history(QueryInputs(spark, data_dir).history(), output_dir)
    return read_history(spark, output_dir)


def history_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gap-filled history to CSV and return reconciliation statistics per part."""
    return (
        csv_export(spark, data_dir)
        .groupBy("part_id")
        .agg(
            count("*").alias("n_days"),
            F.min("process_date").alias("first_date"),
            F.max("process_date").alias("last_date"),
            F.sum("consumption").alias("total_consumption"),
            F.max("consumption").alias("max_consumption"),
        )
    )


def forecast_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast by repeating each part's last 90 days (the catalogue backtest's challenger)."""
    return repeat_last(QueryInputs(spark, data_dir).history())


def comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join actuals, baseline and submitted challenger for parts present in all three."""
    inputs = QueryInputs(spark, data_dir)
    forecast = inputs.challenger_forecasts()
    return scoring.comparison_table(inputs.actuals(), inputs.baseline(), forecast)


def score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-horizon and mean R-squared for the baseline and the submitted challenger."""
    return scoring.build_score_report(
        scoring.score_models(_audited_errors(spark, data_dir))
    )


def pick_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether the handed-in challenger beats the baseline."""
    return scoring.verdict(_audited_errors(spark, data_dir))


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ``repeat_last`` (90 days) on all eligible parts and return the comparison."""
    return _run_backtest(
        QueryInputs(spark, data_dir), forecaster=repeat_last
    ).comparison


def backtest_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ``repeat_last`` (90 days) on all eligible parts and return the verdict."""
    return _run_backtest(QueryInputs(spark, data_dir), forecaster=repeat_last).verdict


def backtest_as_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the random placeholder on an 11-part cohort, adding the verdict to each row."""
    inputs = QueryInputs(spark, data_dir)
    result = _run_backtest(inputs, cohort_size=COHORT_SIZE, pins=inputs.pin_list())
    verdict = result.verdict.select(
        struct("r2_baseline", "r2_challenger", "winner")
    ).scalar()
    total_cols = horizon_column_names("actual", HORIZONS) + horizon_column_names(
        "forecast", HORIZONS
    )
    return (
        result.cohort.join(result.actuals, "part_id", "left")
        .join(result.forecast, "part_id", "left")
        .withColumn("verdict", verdict)
        .select("pick_order", "part_id", "pinned", *total_cols, "verdict.*")
    )


def backtest_settings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one backtest per valid settings row and report on all rows, including invalid ones."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = output_folder(spark, "backtests")
    tables = inputs.movements(), inputs.stored_forecasts(), inputs.run_settings()
    return run_backtests(
        *tables, output_dir, part_type=get_query_options().eligibility.part_type
    ).drop("failure")


def _run_backtest(inputs: QueryInputs, **settings) -> Backtest:
    return run_backtest(
        inputs.movements(),
        inputs.stored_forecasts(),
        output_folder(inputs.spark, "backtest"),
        timeline=get_query_options().timeline,
        eligibility=get_query_options().eligibility,
        **settings,
    )


def _audited_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = QueryInputs(spark, data_dir)
    set_aside_incomplete(inputs.baseline(), output_folder(spark, "scoring"))
    return inputs.errors()
