"""Test physical plan properties that determine job performance on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from partcast.operators.cohort import cohort_movements
from partcast.operators.joins import join_parts
from partcast.queries.catalogue import all_queries
from tests.building import table

QUERIES = all_queries()

# Maximum number of shuffles per query. None of these queries needs a join or a Python UDF.
SHUFFLE_COUNTS = {
    "daily_history": 3,
    "fill_gaps": 3,
    "horizon_actuals": 2,
    "random_forecaster": 2,
    "forecast_moving_average": 2,
    "forecast_linear_trend": 2,
    "forecast_exponential_smoothing": 2,
    "forecast_holt_winters": 2,
    "forecast_croston": 3,
    "best_model_per_part": 3,
    "rolling_consumption": 3,
    "level_shift_detection": 3,
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_is_jvm_only_with_single_scan_and_partial_aggregation(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert plan.count("FileScan") == 1 and "booking_text" not in plan
    assert plan.count("Exchange") <= SHUFFLE_COUNTS[name]
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert not any(
        keyword in plan for keyword in ("Join", "Python", "Arrow", "SinglePartition")
    )


def test_date_filter_is_pushed_down_when_eligibility_is_not_needed(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["conditional_horizon_sum"](spark, small_dir), "formatted")
    assert "GreaterThanOrEqual(process_date,2023-03-17)" in plan


def test_small_cohort_id_filter_is_pushed_down(spark, small_dir, plan_of):
    movements = QUERIES["scan_movements"](spark, small_dir)
    cohort = table(spark, [("007",), ("7",)], "part_id string")
    assert "In(part_id, [007,7])" in plan_of(
        cohort_movements(movements, cohort), "formatted"
    )


@pytest.mark.parametrize(
    "name",
    [
        "filter_part",
        "sql_part_consumption",
        "sql_daily_history",
        "sql_daily_holdout",
        "sql_part_baseline",
    ],
)
def test_lookup_id_filter_is_pushed_down(spark, small_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small_dir), "formatted")
    assert re.search(r"PushedFilters: .*In\((part_id|group_by_value), ", plan)


def test_sort_by_date_returns_ascending_dates(spark, small_dir):
    dates = [
        row.process_date for row in QUERIES["sort_by_date"](spark, small_dir).collect()
    ]
    assert dates == sorted(dates) and dates[0] < dates[-1]


def test_join_with_aggregate_splits_skewed_partition(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    part_id = when(col("id") % 10 > 0, "hot").otherwise(
        (col("id") % 997).cast("string")
    )
    skewed_df = session.range(100_000, numPartitions=8).withColumn("part_id", part_id)
    joined_df = join_parts(skewed_df, skewed_df.groupBy("part_id").count())
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in plan_of(joined_df)
