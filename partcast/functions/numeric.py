"""Rounding and comparison helpers that are robust to floating-point summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, lit, rint, when

# Values within ZERO_TOLERANCE of 0 count as 0; those within TOLERANCE of each other count as equal.
ZERO_TOLERANCE = 1e-9
TOLERANCE = 1e-6
# Variances and sums of squares below this threshold are treated as 0.
VARIANCE_TOLERANCE = 1e-12


def round_total(total: Column) -> Column:
    """Round half to even, treating values within ``TOLERANCE`` of a half as ties."""
    nearest_half = rint(total * 2) / 2
    snapped = when(F.abs(total - nearest_half) <= TOLERANCE, nearest_half).otherwise(
        total
    )
    # Small negative totals round to -0.0; adding 0.0 normalises that to 0.0.
    return rint(snapped) + 0.0


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of 0 with exactly 0 to remove cancellation error."""
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def round_for_comparison(value: Column | str) -> Column:
    """Round to six decimal places for comparison with class thresholds or other values."""
    return F.round(value, 6)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0.0))


def array_sum(values: Column | str, start: Column | float = 0.0) -> Column:
    """Add array elements to ``start`` in order; return null if the array or any element is null."""
    return aggregate(values, lit(start), lambda acc, value: acc + value)


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def is_demand(column: str = "consumption") -> Column:
    """Check whether net consumption is positive; zero usage and net returns are not demand."""
    return col(column) > ZERO_TOLERANCE
