"""Catalogue-wide monthly demand factors that are robust to new and discontinued parts.

The model is ``part level * month factor``, fitted on each part's active months, from its first
through its last consumption. Parts with the same first and last month can be pooled, so Spark
aggregates the catalogue to at most one row per pair of months, which is sufficient for the fit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, count, get, transform, when

from partcast.functions.numeric import VARIANCE_TOLERANCE, ZERO_TOLERANCE, TOLERANCE
from partcast.operators.consumption import Demand
from partcast.operators.series import monthly_totals
from partcast.session import create_literal_df

_MAX_STEPS = 500


def month_factors(history: Demand) -> DataFrame:
    """Return ``n_parts``, ``consumption`` and ``factor`` per complete month with active parts.

    The fit reproduces each part's total and each month's total, and the factors average 1.
    """
    months = history.window.whole_months().month_starts()
    clipped = transform(
        "monthly", lambda total: when(total > ZERO_TOLERANCE, total).otherwise(0.0)
    )
    demand_months = transform("monthly", lambda total, month: when(total > 0, month))
    lifetimes = (
        monthly_totals(history)
        .withColumn("monthly", clipped)
        .groupBy(
            array_min(demand_months).alias("first"),
            array_max(demand_months).alias("last"),
        )
        .agg(
            count("*"), *[F.sum(get("monthly", month)) for month in range(len(months))]
        )
        .collect()
    )
    table = np.array([row for row in lifetimes if row.first is not None], dtype=float)
    first, last, n_parts, totals = np.hsplit(
        table.reshape(-1, 3 + len(months)), [1, 2, 3]
    )
    is_active = (first <= np.arange(len(months))) & (np.arange(len(months)) <= last)
    factors = fit_factors(is_active, totals) * is_active.any(axis=0).sum()
    rows = zip(
        months,
        (is_active * n_parts).sum(axis=0).astype(int),
        totals.sum(axis=0),
        factors,
    )
    return create_literal_df(
        history.rows.sparkSession,
        [row for row in rows if row[1]],
        "month_start date, n_parts bigint, consumption double, factor double",
    )


def fit_factors(mask: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Fit column factors that sum to 1 and match both marginals of ``totals`` within ``mask``.

    Iterative proportional fitting converges slowly when few parts link two ranges of months, so
    each iteration is followed by a Newton step in log space.
    """
    factors = np.zeros(mask.shape[1])
    has_demand = totals.sum(axis=0) > 0
    if not has_demand.any():
        return factors
    mask, row_totals, month_totals = (
        mask[:, has_demand],
        totals.sum(axis=1),
        totals.sum(axis=0)[has_demand],
    )

    def allocate_totals(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shares = mask * weights / (mask @ weights)[:, None]
        return shares, row_totals @ shares

    weights = np.ones(len(month_totals))
    for _ in range(_MAX_STEPS):
        weights *= month_totals / allocate_totals(weights)[1]
        shares, fitted = allocate_totals(weights)
        if np.allclose(fitted, month_totals, rtol=VARIANCE_TOLERANCE, atol=0):
            break
        jacobian = (
            np.eye(len(fitted)) - (shares.T * row_totals) @ shares / fitted[:, None]
        )
        step = np.linalg.lstsq(
            jacobian, month_totals / fitted - 1, rcond=VARIANCE_TOLERANCE
        )[0]
        weights *= np.exp(step / max(1.0, np.ptp(step)))
    if not np.allclose(fitted, month_totals, rtol=TOLERANCE, atol=0):
        raise ArithmeticError(f"the month factors did not settle in {_MAX_STEPS} steps")
    factors[has_demand] = weights / weights.sum()
    return factors
