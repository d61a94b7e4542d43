"""Jobs that build and maintain tables and return their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from partcast.functions.horizons import horizon_column_names
from partcast.operators.consumption import DAY_KEY, movement_usage
from partcast.operators.submissions import with_horizon_totals
from partcast.plans.daily_table import DailyTable
from partcast.plans.forecast_store import archive_forecasts, publish_forecasts
from partcast.plans.movement_store import MovementStore
from partcast.queries.options import get_query_options, output_folder
from partcast.settings import HORIZONS
from partcast.sources import schemas
from partcast.sources.result_table import save
from partcast.sources.tables import SourceTables


def movement_usage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per movement, flagging movements with conflicting duplicates."""
    usage_df = movement_usage(SourceTables(spark, data_dir).movements())
    return save(usage_df, output_folder(spark, "movement-usage"))


def movement_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load movements by month as of the cutoff, then reload months with later-arriving rows."""
    export_df = SourceTables(spark, data_dir).movements(schemas.MOVEMENT_EXPORT)
    store = MovementStore(spark, output_folder(spark, "movement-store"))
    store.load(export_df, before=get_query_options().timeline.holdout.first)
    store.reload(export_df, since=get_query_options().timeline.holdout.first)
    return store.report()


def daily_consumption_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table as of the cutoff, then upsert later arrivals in monthly batches."""
    movements = SourceTables(spark, data_dir).movements(schemas.LOADED_MOVEMENTS)
    table = DailyTable(spark, output_folder(spark, "daily-consumption"))
    table.merge_by_arrival(
        movements, first_build_before=get_query_options().timeline.holdout.first
    )
    return table.read().select(*DAY_KEY, "consumption", "row_state")


def path_horizon_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return horizon totals for all submitted paths; quarantine invalid ones with their error."""
    paths_df = SourceTables(spark, data_dir).forecast_paths()
    validated_df = with_horizon_totals(paths_df)
    is_valid = col("fault").isNull()
    invalid_df = validated_df.filter(~is_valid).select(*paths_df.columns, "fault")
    save(invalid_df, output_folder(spark, "unusable-paths"))
    return validated_df.select(
        "submission_id",
        "model_name",
        "part_id",
        array_size("daily_values").alias("n_values"),
        is_valid.alias("usable"),
        *horizon_column_names("forecast", HORIZONS),
    )


def forecast_publish_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the challenger totals into a copy of the stored forecasts."""
    tables = SourceTables(spark, data_dir)
    path = output_folder(spark, "published")
    return publish_forecasts(
        tables.stored_forecasts(), tables.challenger_forecasts(), path
    )


def forecast_archive_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the forecasts from all three sources in one long-format table."""
    tables = SourceTables(spark, data_dir)
    return archive_forecasts(
        tables.stored_forecasts(),
        tables.challenger_forecasts(),
        tables.forecast_paths(),
        output_folder(spark, "archive"),
        edition=get_query_options().timeline.cutoff.isoformat(),
    )
