"""Aggregation of raw movement rows into consumption.

One movement can span several rows of the export, so usage is averaged per part, day and movement
before it is summed. Rows with a null movement id form one movement per part and day. All rows of
a part are included regardless of type, and returns count as negative consumption.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from partcast.functions.literals import date_literal
from partcast.functions.numeric import zero_if_null
from partcast.operators.cohort import is_qualifying_movement
from partcast.session import repartition_by_keys, task_count
from partcast.settings import ELIGIBILITY, DayRange, Eligibility

DAY_KEY = ("part_id", "process_date")
MOVEMENT_KEY = (*DAY_KEY, "movement_id")


def filter_valid_keys(movements: DataFrame) -> DataFrame:
    """Keep the rows with a non-null ``part_id`` and ``process_date``."""
    return movements.filter(
        col("part_id").isNotNull() & col("process_date").isNotNull()
    )


def movement_usage(movements: DataFrame) -> DataFrame:
    """Average the usage per movement, flagging it as ``conflicting`` if its values differ."""
    has_conflict = F.min("usage_qty") != F.max("usage_qty")
    return (
        repartition_by_keys(filter_valid_keys(movements), *MOVEMENT_KEY)
        .groupBy(*MOVEMENT_KEY)
        .agg(
            count("*").alias("n_rows"),
            count("usage_qty").alias("n_usages"),
            avg("usage_qty").alias("usage_qty"),
            coalesce(has_conflict, lit(False)).alias("conflicting"),
        )
    )


def daily_consumption(movements: DataFrame) -> DataFrame:
    """Sum ``consumption`` for each part and day with rows, using 0 if all usage is null."""
    grouped = movement_usage(movements).groupBy("process_date", "part_id")
    return grouped.agg(zero_if_null(F.sum("usage_qty")).alias("consumption"))


def mask_outside_window(
    movements: DataFrame, window: DayRange, part_type: int
) -> DataFrame:
    """Null out the date and movement id outside ``window``, so those rows form one group per part.

    Before masking, ``n_movements`` is set to 1 on rows that count towards eligibility, else to 0.
    """
    in_window = window.contains()
    return movements.filter(col("part_id").isNotNull()).withColumns(
        {
            "n_movements": when(is_qualifying_movement(part_type), 1).otherwise(0),
            "process_date": when(in_window, col("process_date")),
            "movement_id": when(in_window, col("movement_id")),
        }
    )


@dataclass(frozen=True)
class Demand:
    """The consumption of a set of parts over a date window, not yet aggregated to a fixed grain.

    Eligibility depends on all of a part's rows, and consumption only on those in the window. The
    qualifying row count is aggregated alongside the quantities, so both come from one scan without
    joining raw rows on a skewed part id. The threshold is applied after the shuffle by part, by
    which point the rows have been pre-aggregated to at most one per day.

    Attributes:
        rows: ``part_id``, ``process_date``, ``consumption`` and ``n_movements``. Rows with a null
            date and consumption represent all movements outside the window.
        window: The date range that the demand covers.
        min_movements: Parts with a lower total ``n_movements`` are excluded from every result.
        is_daily: Whether ``rows`` has at most one row per part and date.
        source: The movement rows that ``rows`` was derived from, if available.
        part_type: The part type whose rows ``n_movements`` counts, if known.
    """

    rows: DataFrame
    window: DayRange
    min_movements: int = 0
    is_daily: bool = False
    source: DataFrame | None = None
    part_type: int | None = None

    @classmethod
    def from_movements(
        cls,
        movements: DataFrame,
        window: DayRange,
        eligibility: Eligibility | None = ELIGIBILITY,
    ) -> Demand:
        """Build the demand for eligible parts, or for all parts if ``eligibility`` is ``None``."""
        if eligibility is None:
            window_movements = filter_valid_keys(movements).filter(window.contains())
            source = window_movements.withColumn("n_movements", lit(0))
            return cls(_aggregate_by_movement(source), window, source=source)
        part_type = eligibility.part_type
        threshold = eligibility.min_movements
        source = mask_outside_window(movements, window, part_type)
        return cls(
            _aggregate_by_movement(source),
            window,
            threshold,
            source=source,
            part_type=part_type,
        )

    @classmethod
    def from_daily(cls, daily: DataFrame, window: DayRange) -> Demand:
        """Build the demand from a table with at most one row per part and day."""
        df = daily.filter(window.contains()).select(*DAY_KEY, "consumption")
        return cls(df.withColumn("n_movements", lit(0)), window, is_daily=True)

    @property
    def day(self) -> Column:
        """A row's day number in the window, for use in aggregates."""
        return self.window.day_number()

    def focus(self, first_day: int, last_day: int) -> Demand:
        """Keep the same parts, but guarantee consumption only for this range of day numbers.

        Other days may show no consumption, which avoids shuffling their individual movements.
        """
        if self.source is None:
            return self
        in_range = self.day.between(first_day, last_day)
        masked_cols = {
            name: when(in_range, col(name)) for name in ("movement_id", "usage_qty")
        }
        day = when(~in_range, date_literal(self.window.first)).otherwise(
            col("process_date")
        )
        source = self.source.withColumns({**masked_cols, "process_date": day})
        return replace(
            self, rows=_aggregate_by_movement(source), is_daily=False, source=source
        )

    def per_part(self, *aggregates: Column, keep_idle: bool = False) -> DataFrame:
        """Aggregate by part, dropping parts with no rows in the window unless ``keep_idle`` is set.

        Weighted sums of ``consumption`` are the same at any grain and need no pre-aggregation.
        Call ``by_day`` first for aggregates that require one row per day.
        """
        include = (
            F.sum("n_movements") >= self.min_movements
            if self.min_movements
            else lit(True)
        )
        if not keep_idle:
            include &= count("process_date") > 0
        parts = self.rows.groupBy("part_id").agg(include.alias("kept"), *aggregates)
        return parts.filter("kept").drop("kept")

    def parts(self) -> DataFrame:
        """Return the ids of the parts with rows in the window, repartitioned for parallelism."""
        demand = self if self.source is None else replace(self, rows=self.source)
        return _repartition_by_part(demand.per_part())

    def by_period(self, period_start: Column) -> Demand:
        """Sum to one row per part and period, dated ``period_start``, and repartition by part."""
        period_totals = self.rows.groupBy(
            "part_id", period_start.alias("process_date")
        ).agg(
            F.sum("consumption").alias("consumption"),
            F.sum("n_movements").alias("n_movements"),
        )
        return replace(self, rows=_repartition_by_part(period_totals), is_daily=True)

    def by_day(self) -> Demand:
        """Sum to one row per part and day, and repartition by part."""
        if self.is_daily:
            return replace(self, rows=_repartition_by_part(self.rows))
        return self.by_period(col("process_date"))

    def eligible_days(self) -> DataFrame:
        """Return the ``by_day`` rows of parts that meet the threshold, including null dates."""
        daily_totals = self.by_day().rows
        if not self.min_movements:
            return daily_totals
        is_eligible = (
            F.sum("n_movements").over(Window.partitionBy("part_id"))
            >= self.min_movements
        )
        return daily_totals.withColumn("kept", is_eligible).filter("kept").drop("kept")

    def daily(self) -> DataFrame:
        """Return ``process_date``, ``part_id`` and ``consumption`` for the days with rows."""
        daily_totals = self.eligible_days().filter(col("process_date").isNotNull())
        return daily_totals.select("process_date", "part_id", "consumption")

    def series(self, only: Column | None = None, keep_idle: bool = False) -> DataFrame:
        """Return one row per part with a ``series`` array of ``(day, consumption)`` in date order.

        The array covers the days with rows, optionally filtered by the predicate ``only``.
        """
        entry = _null_if_undated(struct(self.day.alias("day"), "consumption"))
        entries = collect_list(entry if only is None else when(only, entry))
        return self.by_day().per_part(
            sort_array(entries).alias("series"), keep_idle=keep_idle
        )


def movement_counts(demand_rows: DataFrame) -> DataFrame:
    """Sum ``n_movements`` per part from the stored rows of a ``Demand``."""
    return demand_rows.groupBy("part_id").agg(F.sum("n_movements").alias("n_movements"))


def _aggregate_by_movement(source: DataFrame) -> DataFrame:
    consumption = _null_if_undated(zero_if_null(avg("usage_qty"))).alias("consumption")
    n_movements = F.sum("n_movements").alias("n_movements")
    return (
        source.groupBy(*MOVEMENT_KEY).agg(consumption, n_movements).drop("movement_id")
    )


def _null_if_undated(value: Column) -> Column:
    return when(col("process_date").isNotNull(), value)


def _repartition_by_part(df: DataFrame) -> DataFrame:
    return df.repartition(task_count(df.sparkSession), "part_id")
