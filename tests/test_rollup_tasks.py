"""Rollup partition counts scale with input size to bound the keys each task holds in memory."""

from __future__ import annotations

from partcast.operators.consumption import daily_consumption
from partcast.operators.series import period_totals
from partcast.session import task_count, estimate_task_count
from tests.task_sizes import explicit_partition_counts, write_movements


def test_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("partcast.session.BYTES_PER_TASK", 100)

    def get_partition_counts(n_rows):
        movements = write_movements(spark, tmp_path / str(n_rows), n_rows)
        return explicit_partition_counts(period_totals(daily_consumption(movements)))

    small_counts = get_partition_counts(2_000)
    large_counts = get_partition_counts(20_000)
    assert len(small_counts) == len(large_counts) == 2 and min(large_counts) > 8 * max(
        small_counts
    )


def test_unknown_source_size_falls_back_to_default_task_count(spark):
    df = spark.sparkContext.parallelize([("a",)]).toDF("part_id string")
    assert estimate_task_count(df) == task_count(spark)
