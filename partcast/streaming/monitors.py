"""Streaming monitors for part eligibility, data arrival and model submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    get,
    sort_array,
    spark_partition_id,
    struct,
)

from partcast.functions.horizons import horizon_column_names
from partcast.operators.arrivals import arrivals_per_day
from partcast.operators.cohort import is_qualifying_movement
from partcast.operators.submissions import (
    SUBMISSION_KEY,
    SUBMISSION_ORDER,
    with_horizon_totals,
)
from partcast.settings import ELIGIBILITY, HORIZONS, Eligibility, Horizons
from partcast.sources.change_log import ChangeLog, keep_latest_by
from partcast.sources.folders import Folder
from partcast.sources.result_table import ResultTable
from partcast.streaming.jobs import StreamJob

# Number of salt buckets used to spread the ranking of a skewed part's rows across tasks.
_N_SALT_BUCKETS = 32


def live_eligibility(
    movements: DataFrame, folder: str, eligibility: Eligibility = ELIGIBILITY
) -> StreamJob:
    """Track each part's ``n_movements`` and ``eligible_since``, the load time it met the minimum.

    Rows can arrive out of order, so each part's earliest ``min_movements`` load times are retained.
    """
    spark = movements.sparkSession
    min_movements = eligibility.min_movements
    Folder(spark, folder).claim({"eligibility": eligibility})

    def merge_state(partial_df: DataFrame) -> DataFrame:
        load_times = sort_array(flatten(collect_list("earliest")))
        return partial_df.groupBy("part_id").agg(
            F.sum("n_movements").alias("n_movements"),
            F.slice(load_times, 1, min_movements).alias("earliest"),
        )

    part_state = ChangeLog(spark, f"{folder}/parts", merge_state)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Spark pushes a small row_number limit down into each task, ahead of the shuffle.
        row_number = F.row_number().over(
            Window.partitionBy("part_id", "lane").orderBy("loaded_at")
        )
        earliest_df = (
            batch_df.withColumn("lane", spark_partition_id() % _N_SALT_BUCKETS)
            .withColumn("place", row_number)
            .filter(col("place") <= min_movements)
            .select("part_id", array("loaded_at").alias("earliest"))
        )
        counts = batch_df.groupBy("part_id").agg(count("*").alias("n_movements"))
        part_state.update(
            merge_state(counts.unionByName(earliest_df, allowMissingColumns=True)),
            label,
        )

    def read_result() -> DataFrame:
        eligible_since = get("earliest", min_movements - 1).alias("eligible_since")
        return part_state.read().select("part_id", "n_movements", eligible_since)

    qualifying_df = movements.filter(
        is_qualifying_movement(eligibility.part_type)
    ).select("part_id", "loaded_at")
    return StreamJob(qualifying_df, folder, process_batch, read_result)


def live_arrivals(movements: DataFrame, folder: str) -> StreamJob:
    """Track volume and delays by arrival date; the state holds one row per day."""
    table = ResultTable(movements.sparkSession, f"{folder}/arrivals", tidy=True)
    return StreamJob(
        arrivals_per_day(movements), folder, table.replace, table.read, "complete"
    )


def live_submissions(
    paths: DataFrame, folder: str, horizons: Horizons = HORIZONS
) -> StreamJob:
    """Track ``n_submissions`` and the latest totals (null if invalid) per model and part."""
    change_log = ChangeLog(
        paths.sparkSession, f"{folder}/submissions", keep_latest_by(SUBMISSION_KEY)
    )
    submission = struct(*SUBMISSION_ORDER, *horizon_column_names("forecast", horizons))
    updates = (
        with_horizon_totals(paths.filter(col("part_id").isNotNull()), horizons)
        .groupBy(*SUBMISSION_KEY)
        .agg(count("*").alias("n_submissions"), F.max(submission).alias("last"))
        .select(*SUBMISSION_KEY, "n_submissions", "last.*")
        .drop("submitted_at")
    )
    return StreamJob(updates, folder, change_log.update, change_log.read, "update")
