"""The recurring forecast job: ingest new deliveries, advance the cutoff and republish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from partcast.forecasters import Forecaster
from partcast.forecasters.simple import moving_average
from partcast.functions.horizons import horizon_column_names
from partcast.operators.consumption import Demand
from partcast.operators.scoring import validated_forecast_columns
from partcast.settings import ELIGIBILITY, HORIZONS, DayRange, Eligibility, Horizons
from partcast.sources import schemas
from partcast.sources.published import PublishedFiles
from partcast.sources.runs import Run, new_run, successful_runs
from partcast.streaming.deliveries import ingest_deliveries


def refresh_forecasts(
    movements: DataFrame,
    inbox: str | None,
    output: str,
    history: DayRange,
    *,
    forecaster: Forecaster = moving_average,
    eligibility: Eligibility = ELIGIBILITY,
    horizons: Horizons = HORIZONS,
) -> DataFrame:
    """Forecast from ``movements`` and all files delivered to ``inbox``, and publish the result.

    ``output/forecasts`` holds the plain Parquet files of the last successful run. Each part also
    gets ``n_delivered``, its count of accepted records, and its longest-horizon total as published
    at the previous cutoff, ignoring failed runs. Each file is ingested once, so reruns are
    idempotent. Rejected records go to ``output/deliveries/quarantine``.
    """
    spark = movements.sparkSession
    cutoff = history.last.isoformat()
    max_horizon = max(horizons)
    movements = schemas.conform_to_schema(movements, schemas.MOVEMENTS)
    published = published_forecasts(spark, output)

    with published.new_edition() as edition, new_run(spark, output, edition) as run:
        delivered = movements.limit(0)
        if inbox:
            ingested = ingest_deliveries(
                spark, inbox, f"{output}/deliveries"
            ).catch_up()
            delivered = ingested.filter(col("status") == "ok").select(
                schemas.MOVEMENTS.names
            )

        demand = Demand.from_movements(movements.union(delivered), history, eligibility)
        totals = forecaster(demand, horizons).select(
            "part_id", *validated_forecast_columns(horizons)
        )
        forecast = run.save(totals, "forecast")
        run.note("cutoff", cutoff)

        previous_run = _find_previous_run(spark, output, cutoff)
        previous_forecast = (
            previous_run.read("forecast") if previous_run else forecast.limit(0)
        )
        previous_total = col(f"forecast_{max_horizon}d").alias(
            f"previous_{max_horizon}d"
        )
        report = (
            forecast.join(
                previous_forecast.select("part_id", previous_total), "part_id", "left"
            )
            .join(delivered.groupBy("part_id").count(), "part_id", "left")
            .select(
                "part_id",
                zeroifnull("count").alias("n_delivered"),
                f"previous_{max_horizon}d",
                *horizon_column_names("forecast", horizons),
            )
        )
        report.write.parquet(edition.target)
    return published.read()


def published_forecasts(spark: SparkSession, output: str) -> PublishedFiles:
    """Return the fixed location that runs under ``output`` publish to."""
    return PublishedFiles(spark, f"{output}/forecasts", "forecasts", "parquet")


def _find_previous_run(spark: SparkSession, output: str, cutoff: str) -> Run | None:
    """Return the last run published for the latest cutoff before ``cutoff``, if any."""
    cutoffs = {run: run.noted("cutoff") for run in successful_runs(spark, output)}
    return max(
        (run for run in cutoffs if cutoffs[run] < cutoff), key=cutoffs.get, default=None
    )
