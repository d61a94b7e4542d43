"""A daily consumption table, maintained incrementally by merging batches of movement rows."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    lit,
    pmod,
    shiftrightunsigned,
    trunc,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from partcast.functions.numeric import zero_if_null
from partcast.operators.arrivals import loaded_before
from partcast.operators.cohort import is_qualifying_movement
from partcast.operators.consumption import DAY_KEY, MOVEMENT_KEY, filter_valid_keys
from partcast.operators.joins import filter_to_parts
from partcast.session import (
    run_concurrently,
    scratch_folder,
    repartition_by_keys,
    estimate_task_count,
)
from partcast.settings import PART_TYPE
from partcast.sources.change_log import ChangeLog, keep_latest_by
from partcast.sources.result_table import ResultTable, partition_by_month

# Number of hash slots for a batch's day keys. Bounds the broadcast size regardless of batch size.
DAY_SLOTS = 2_000_000

_FIRST_BUILD, _MERGED = "first build", "merged"
_LOAD_LABEL_PATTERN = re.compile(r"(\d+) rows loaded through (.+)")


class DailyTable:
    """Consumption per part and day, always equal to a full recompute over all merged rows.

    A late-arriving row changes its movement's mean, which cannot be derived from the daily total
    alone. Each batch therefore appends its per-movement sums and counts to a ledger, and the
    affected days are then recomputed from that ledger. A merge reads only the monthly partitions
    in its batch, and writes only that batch's movements and days.
    """

    def __init__(self, spark: SparkSession, folder: str, part_type: int = PART_TYPE):
        self._ledger = ResultTable(
            spark, f"{folder}/ledger", partitioning=partition_by_month(), tidy=True
        )
        self._days = ChangeLog(
            spark, f"{folder}/days", keep_latest_by(DAY_KEY), partition_by_month()
        )
        self._part_type = part_type

    def merge(self, movements: DataFrame, batch_label: str) -> None:
        """Merge the labelled batch idempotently, after completing any interrupted batch."""
        self._settle()
        bookings = self._bookings(movements, self._ledger.n_changes())
        self._ledger.append(bookings, batch_label, arranged=True)
        self._settle()

    def merge_by_arrival(self, movements: DataFrame, first_build_before: date) -> None:
        """Build from the rows loaded before the given date, then merge one batch per arrival month.

        The latest merged ``loaded_at`` is stored as a watermark and only later rows are merged, so
        ``movements`` may end at any time. Raises ``ValueError`` if new rows have appeared at or
        before the watermark.
        """
        self._settle()
        spark = movements.sparkSession
        arrival_partitioning = partition_by_month("loaded_at")
        prior_loads = [
            match
            for label in self._ledger.labels()
            if (match := _LOAD_LABEL_PATTERN.fullmatch(label))
        ]
        n_rows, watermark = (
            (int(prior_loads[-1][1]), prior_loads[-1][2]) if prior_loads else (0, None)
        )
        batch_key = (
            when(col("loaded_at") <= lit(watermark).cast("timestamp_ntz"), _MERGED)
            .when(
                loaded_before(first_build_before) & lit(not prior_loads), _FIRST_BUILD
            )
            .otherwise(arrival_partitioning.value)
        )
        # Small enough to collect: one row per arrival month.
        batch_stats = movements.groupBy(batch_key).agg(
            count("*"), F.max("loaded_at").alias("last")
        )
        labels = {_FIRST_BUILD: _FIRST_BUILD}
        for name, batch_size, max_loaded_at in sorted(
            batch_stats.collect(), key=lambda row: row.last
        ):
            if name != _MERGED:
                n_rows += batch_size
                labels[name] = f"{n_rows} rows loaded through {max_loaded_at}"
            elif batch_size > n_rows:
                raise ValueError(
                    f"{batch_size - n_rows} new rows lie in the time merged, to {watermark}"
                )

        def run_initial_load() -> None:
            if not prior_loads:
                self.merge(
                    movements.filter(loaded_before(first_build_before)),
                    labels[_FIRST_BUILD],
                )

        # Partition the incremental rows by batch once, to avoid scanning all movements per batch.
        pending = ResultTable(
            spark, scratch_folder(spark, "pending"), partitioning=arrival_partitioning
        )
        incremental_rows = movements.filter(~batch_key.isin(_MERGED, _FIRST_BUILD))
        run_concurrently(
            spark, run_initial_load, lambda: pending.replace(incremental_rows)
        )
        for month in pending.partitions():
            self.merge(pending.read([month]), labels[month])

    def touched_by(self, batch_label: str, keys: Sequence[str] = DAY_KEY) -> DataFrame:
        """Return the distinct ``keys`` (by default part and day) in the latest batch."""
        return self._ledger.read_change(batch_label).select(*keys).distinct()

    def read(self, parts: DataFrame | None = None) -> DataFrame:
        """Return daily ``n_rows``, qualifying ``n_movements``, ``consumption`` and ``row_state``.

        ``row_state`` is ``kept``, ``updated`` or ``inserted``, relative to the first batch. If
        ``parts`` is given, the result is filtered to those parts.
        """
        row_state = (
            when(col("last_batch") == 0, "kept")
            .when(col("first_batch") == 0, "updated")
            .otherwise("inserted")
        )
        daily = self._days.read(
            lambda df: df if parts is None else filter_to_parts(df, parts)
        )
        return daily.withColumn("row_state", row_state).drop(
            "first_batch", "last_batch"
        )

    def _settle(self) -> None:
        """Sync the daily totals with the ledger, which is at most one batch ahead."""
        for batch_label in set(self._ledger.labels()[-1:]) - set(
            self._days.changes.labels()
        ):
            self._days.update(self._days_after(batch_label), batch_label)
            self._ledger.compact()

    def _days_after(self, batch_label: str) -> DataFrame:
        """Recompute the totals of the days affected by the ledger's latest change."""
        batch_number = self._ledger.n_changes() - 1
        months = self._ledger.partitions_written(batch_label)
        bookings = self._ledger.read(months)
        if not batch_number or not months:
            return _aggregate_daily(bookings)
        candidates = _prefilter_by_day_hash(
            bookings, self._ledger.read_change(batch_label), len(months)
        )
        return _aggregate_daily(_sum_movements(candidates)).filter(
            col("last_batch") == batch_number
        )

    def _bookings(self, movements: DataFrame, batch_number: int) -> DataFrame:
        """Aggregate per movement; one range shuffle both groups the rows and clusters them by day."""
        qualifies = is_qualifying_movement(self._part_type).alias("qualifies")
        valid_rows = filter_valid_keys(movements).select(
            *MOVEMENT_KEY, "usage_qty", qualifies
        )
        return (
            valid_rows.repartitionByRange(
                estimate_task_count(valid_rows),
                "process_date",
                "part_id",
                "movement_id",
            )
            .groupBy(*MOVEMENT_KEY)
            .agg(
                count("*").alias("n_rows"),
                count_if("qualifies").alias("n_movements"),
                count("usage_qty").alias("n_usages"),
                F.sum("usage_qty").alias("usage_sum"),
            )
            .withColumns(
                {"first_batch": lit(batch_number), "last_batch": lit(batch_number)}
            )
        )


def _prefilter_by_day_hash(
    bookings: DataFrame, batch: DataFrame, n_months: int
) -> DataFrame:
    """Filter ``bookings`` to the day keys in ``batch`` with a Bloom filter, allowing false positives.

    Joining on the day key itself would send all movements of a hot key to one task. Each month has
    its own slots, so a full new month causes no false positives in old months with few late rows.
    Each key sets two of its slot's 64 bits, so the filter stays selective even when a large batch
    uses every slot.
    """
    slots_per_month = max(1, DAY_SLOTS // n_months)
    key_hash = xxhash64(*DAY_KEY)
    month = unix_date(trunc("process_date", "month")).cast("bigint")
    slot = month * slots_per_month + pmod(key_hash, lit(slots_per_month))
    bit_positions = [
        (shiftrightunsigned(key_hash, shift) % 64).cast("int") for shift in (52, 58)
    ]
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = batch.groupBy(slot.alias("slot")).agg(bit_or(mask).alias("bits"))
    might_contain = (slot == col("slot")) & (mask.bitwiseAND(col("bits")) == mask)
    return bookings.join(broadcast(bloom_filter), might_contain, "left_semi")


def _sum_movements(bookings: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_usages", "usage_sum")]
    return (
        repartition_by_keys(bookings, *MOVEMENT_KEY)
        .groupBy(*MOVEMENT_KEY)
        .agg(*sums, *_provenance_aggregates())
    )


def _aggregate_daily(movements: DataFrame) -> DataFrame:
    consumption = zero_if_null(F.sum(try_divide("usage_sum", "n_usages"))).alias(
        "consumption"
    )
    return movements.groupBy(*DAY_KEY).agg(consumption, *_provenance_aggregates())


def _provenance_aggregates() -> list[Column]:
    return [
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_movements").alias("n_movements"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    ]
