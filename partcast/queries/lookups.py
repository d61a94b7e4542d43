"""Queries that run the standalone SQL scripts for pinned parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partcast.queries.options import get_query_options
from partcast.scripts import collect_part_ids, run_script
from partcast.settings import SEED, DayRange
from partcast.sources.tables import SourceTables

TRIAL_SIZE = 5


def sql_select_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five trial parts with more than ``min_movements`` valid rows, pinned parts first."""
    tables = SourceTables(spark, data_dir)
    return run_script(
        spark,
        "trial_parts",
        movements=tables.movements(),
        part_type=get_query_options().eligibility.part_type,
        more_than=get_query_options().eligibility.min_movements,
        pins=collect_part_ids(tables.pin_list()),
        size=TRIAL_SIZE,
        seed=SEED,
    )


def sql_part_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the daily history and holdout for pinned parts."""
    return _query_consumption(
        SourceTables(spark, data_dir), get_query_options().timeline.span
    )


def sql_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the daily history for pinned parts."""
    return _query_consumption(
        SourceTables(spark, data_dir), get_query_options().timeline.history
    ).drop("period_name")


def sql_daily_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the daily holdout for pinned parts."""
    return _query_consumption(
        SourceTables(spark, data_dir), get_query_options().timeline.holdout
    ).drop("period_name")


def sql_part_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored forecasts for pinned parts."""
    tables = SourceTables(spark, data_dir)
    return run_script(
        spark,
        "part_baseline",
        stored_forecasts=tables.stored_forecasts(),
        part_ids=collect_part_ids(tables.pin_list()),
    )


def _query_consumption(tables: SourceTables, window: DayRange) -> DataFrame:
    return run_script(
        tables.spark,
        "part_consumption",
        movements=tables.movements(),
        part_ids=collect_part_ids(tables.pin_list()),
        first_day=window.first,
        last_day=window.last,
        cutoff=get_query_options().timeline.cutoff,
    )
