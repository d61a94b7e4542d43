"""Aggregates composed of Spark built-ins, so they support map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, covar_pop, try_divide, when

from partcast.functions.numeric import VARIANCE_TOLERANCE, ZERO_TOLERANCE, zero_if_null


def sum_where(condition: Column, column: str = "consumption") -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return zero_if_null(F.sum(when(condition, col(column))))


def sum_squared_deviations(value: Column, weight: Column) -> Column:
    """Compute the weighted sum of squared deviations from the weighted mean in one pass.

    Spark has no weighted variance, and the textbook ``sum(w*x*x) - sum(w*x)**2 / sum(w)`` suffers
    catastrophic cancellation when the mean is much larger than the standard deviation. This uses an
    equivalent, numerically stable form based on two covariances.
    """
    mean = try_divide(F.sum(weight * value), F.sum(weight))
    scaled_variance = covar_pop(weight * value, value) - mean * covar_pop(weight, value)
    return when(
        F.max(value) - F.min(value) > ZERO_TOLERANCE, count(value) * scaled_variance
    ).otherwise(0.0)


def r_squared(n_rows: Column, ss_res: Column, ss_tot: Column) -> Column:
    """Compute R-squared from the residual and total sums of squares.

    Returns null for fewer than two rows. With constant actuals, a perfect forecast scores 1 and any
    other scores 0. Spark's ``regr_r2`` is a squared correlation, so it would ignore forecast bias.
    """
    r2 = (
        when(ss_tot > 0, 1 - ss_res / ss_tot)
        .when(ss_res < VARIANCE_TOLERANCE, 1.0)
        .otherwise(0.0)
    )
    return when(n_rows >= 2, r2)
