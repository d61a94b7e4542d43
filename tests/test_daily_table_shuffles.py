"""Test that a merge shuffles few rows outside its batch, even with more days than slots."""

from __future__ import annotations

from partcast.plans import daily_table
from partcast.sources.result_table import ResultTable, partition_by_month
from tests.task_sizes import write_movements


def test_batch_filling_all_slots_reaggregates_few_unaffected_days(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    sum_movements = daily_table._sum_movements

    def spy_sum_movements(bookings):
        row_counts.append(bookings.count())
        return sum_movements(bookings)

    monkeypatch.setattr(daily_table, "_sum_movements", spy_sum_movements)
    monkeypatch.setattr(daily_table, "DAY_SLOTS", 200)
    movements = write_movements(spark, tmp_path / "movements", 10_000)
    target = daily_table.DailyTable(spark, str(tmp_path))
    target.merge(movements, "first")
    target.merge(
        movements.filter("int(part_id) < 50").replace(1.0, 3.0, "usage_qty"), "late"
    )
    assert 2_000 <= row_counts[-1] < 2_500
    assert dict(target.read().groupBy("consumption").count().collect()) == {
        1: 9_000,
        2: 1_000,
    }


def test_append_does_not_shuffle_prepartitioned_rows(spark, tmp_path):
    df = spark.range(60, numPartitions=6).selectExpr(
        "id", "DATE '2022-01-05' AS process_date"
    )
    target = ResultTable(
        spark, str(tmp_path), partitioning=partition_by_month()
    ).append(df, arranged=True)
    assert (
        target.partitions() == ["2022-01-01"] and len(target.read().inputFiles()) == 6
    )
    assert sorted(target.read().collect()) == df.collect()
