"""Test that daily table partition counts scale with data size to bound in-memory keys per task."""

from __future__ import annotations

from partcast.plans.daily_table import DailyTable
from tests.task_sizes import explicit_partition_counts, write_movements


def test_aggregation_partition_count_scales_with_batch_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("partcast.session.BYTES_PER_TASK", 100)
    daily_table = DailyTable(spark, str(tmp_path / "table"))
    batches = [
        write_movements(spark, tmp_path / str(size), size) for size in (2_000, 20_000)
    ]
    [small_count], [large_count] = (
        explicit_partition_counts(daily_table._bookings(batch, 0)) for batch in batches
    )
    assert large_count > 8 * small_count


def test_read_partition_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    daily_table = DailyTable(spark, str(tmp_path))
    daily_table.merge(write_movements(spark, tmp_path / "movements", 20_000), "first")
    monkeypatch.setattr("partcast.session.BYTES_PER_TASK", 20)
    size_bytes = sum(
        file.stat().st_size for file in (tmp_path / "days").rglob("*.parquet")
    )
    assert explicit_partition_counts(daily_table.read()) == [size_bytes // 20]
