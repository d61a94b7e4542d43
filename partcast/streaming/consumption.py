"""Streaming jobs for daily consumption, forecast scores and overrun alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, min_by, struct

from partcast.functions.horizons import unpivot_horizons
from partcast.functions.numeric import TOLERANCE
from partcast.operators.cohort import cohort_movements
from partcast.operators.consumption import DAY_KEY
from partcast.operators.scoring import pick_winner
from partcast.operators.series import actual_totals
from partcast.plans.daily_table import DailyTable
from partcast.settings import ELIGIBILITY, TIMELINE, Eligibility, Timeline
from partcast.sources.change_log import ChangeLog, keep_latest_by
from partcast.sources.folders import Folder
from partcast.sources.result_table import ResultTable
from partcast.streaming.changes import compute_demand_delta, with_running_usage
from partcast.streaming.jobs import StreamJob

# Guards against resuming totals from a checkpoint that lacks the state of earlier movements.
_LAYOUT = {"layout": "totals per part"}


def live_daily_consumption(movements: DataFrame, folder: str) -> StreamJob:
    """Maintain ``n_rows`` and ``consumption`` for each part and day."""
    table = DailyTable(movements.sparkSession, folder)
    return StreamJob(
        movements,
        folder,
        table.merge,
        lambda: table.read().select(*DAY_KEY, "n_rows", "consumption"),
    )


def stream_verdict(
    movements: DataFrame,
    baseline: DataFrame,
    forecast: DataFrame,
    folder: str,
    timeline: Timeline = TIMELINE,
    eligibility: Eligibility = ELIGIBILITY,
) -> StreamJob:
    """Rescore the baseline and challenger after each micro-batch.

    Each batch adds its deltas to one row of totals per part, without reading stored daily data.
    Totals are tracked for all parts, so a part that becomes eligible later is counted in full.
    """
    spark = movements.sparkSession
    holdout = timeline.holdout
    horizons = timeline.horizons
    Folder(spark, folder).claim(
        {"timeline": timeline, "eligibility": eligibility, **_LAYOUT}
    )
    part_state = ChangeLog(spark, f"{folder}/actuals", _sum_by_part)
    verdict_table = ResultTable(spark, f"{folder}/verdict", tidy=True)
    count_exprs = F.sum("n_movements").alias("n_movements"), count(
        "process_date"
    ).alias("n_changes")
    is_scored = (col("n_movements") >= eligibility.min_movements) & (
        col("n_changes") > 0
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        agg_exprs = *actual_totals(holdout, horizons), *count_exprs
        part_state.update(
            compute_demand_delta(batch_df, holdout).per_part(
                *agg_exprs, keep_idle=True
            ),
            label,
        )
        actuals = part_state.read().filter(is_scored).drop("n_movements", "n_changes")
        verdict_table.replace(pick_winner(actuals, baseline, forecast, horizons), label)

    stream = with_running_usage(movements, holdout, eligibility.part_type)
    return StreamJob(
        stream, folder, process_batch, verdict_table.read, output_mode="update"
    )


def find_overruns(
    daily: DataFrame, forecast: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Return the first day cumulative consumption exceeds the forecast, per part and horizon."""
    cumulative_window = Window.partitionBy("part_id").orderBy("process_date")
    return (
        daily.filter(timeline.holdout.contains())
        .withColumn("consumed", F.sum("consumption").over(cumulative_window))
        .join(forecast, "part_id")
        .select(*DAY_KEY, "consumed", unpivot_horizons(timeline.horizons, "forecast"))
        .filter(timeline.holdout.day_number() <= col("horizon_days"))
        .filter(col("consumed") > col("forecast") + TOLERANCE)
        .groupBy("part_id", "horizon_days")
        .agg(
            F.min("process_date").alias("overrun_date"),
            F.min("forecast").alias("forecast"),
            min_by("consumed", "process_date").alias("consumed"),
        )
    )


def stream_overruns(
    movements: DataFrame,
    forecast: DataFrame,
    folder: str,
    timeline: Timeline = TIMELINE,
) -> StreamJob:
    """Maintain a table of ``find_overruns`` alerts; late rows can update or retract an alert.

    Each part has one row holding its holdout days and alerts. A batch reads and rewrites only
    the rows of the parts it contains, so a new ``forecast`` requires a new ``folder``.
    """
    spark = movements.sparkSession
    holdout = timeline.holdout
    Folder(spark, folder).claim({"timeline": timeline, **_LAYOUT})
    part_state = ChangeLog(spark, f"{folder}/alerts", keep_latest_by(["part_id"]))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        consumption = compute_demand_delta(batch_df, holdout).rows.select(
            *DAY_KEY, "consumption"
        )
        if part_state.changes.exists():
            affected_parts = batch_df.select("part_id").distinct()
            existing_df = part_state.read(
                lambda rows: cohort_movements(rows, affected_parts)
            )
            consumption = consumption.unionByName(
                existing_df.select("part_id", inline("days"))
            )
        daily = consumption.groupBy(*DAY_KEY).agg(
            F.sum("consumption").alias("consumption")
        )
        alerts = _collect_by_part(find_overruns(daily, forecast, timeline), "alerts")
        # Parts with no overrun get null from the left join, which retracts their earlier alerts.
        updated_df = _collect_by_part(daily, "days").join(alerts, "part_id", "left")
        part_state.update(updated_df.sortWithinPartitions("part_id"), label)

    def read_result() -> DataFrame:
        return part_state.read().select("part_id", inline("alerts"))

    stream = with_running_usage(movements.filter(holdout.contains()), holdout)
    return StreamJob(stream, folder, process_batch, read_result, output_mode="update")


def _sum_by_part(rows: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in rows.drop("part_id").columns]
    return rows.groupBy("part_id").agg(*sum_exprs)


def _collect_by_part(rows: DataFrame, output_col: str) -> DataFrame:
    row_struct = struct(*rows.drop("part_id").columns)
    return rows.groupBy("part_id").agg(collect_list(row_struct).alias(output_col))
