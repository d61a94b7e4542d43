"""Linear calibration of forecasts to actuals by least absolute deviations (L1) regression.

The loss is convex in intercept and slope. Each Spark pass evaluates the loss and gradient at a few
dozen candidates, and each candidate excludes a half-plane of coefficients that cannot meaningfully
improve on the best fit so far (Kelley's cutting-plane method). Once the feasible region is empty,
the best fit is optimal within tolerance. This takes a handful of passes and collects only a few
numbers per candidate to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    get,
    sequence,
    signum,
    struct,
)

from partcast.functions.horizons import unpivot_horizons
from partcast.functions.literals import array_literal
from partcast.functions.numeric import VARIANCE_TOLERANCE, snap_to_zero
from partcast.operators.joins import join_parts
from partcast.session import materialize, create_literal_df
from partcast.settings import HORIZONS, SEED, Horizons

_TRIALS_PER_PASS = 96
_MAX_PASSES = 60
_EMPTY_FIT = (0, None, None, None, None)
_SCHEMA = (
    "horizon_days int, n_rows bigint, intercept double, slope double, "
    "error_before double, error_after double"
)


def fit_linear_calibration(
    actuals_df: DataFrame,
    forecasts_df: DataFrame,
    horizons: Horizons = HORIZONS,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Fit ``intercept + slope * forecast`` to the actuals for each horizon.

    ``error_after`` is within relative ``tolerance`` of the minimum total absolute error of any
    linear fit. ``error_before`` is the total absolute error of the uncalibrated forecasts.
    """
    points_df = materialize(
        join_parts(forecasts_df, actuals_df).select(
            unpivot_horizons(horizons, "actual", "forecast")
        )
    )
    point = struct("forecast", "actual")
    summary_df = points_df.groupBy("horizon_days").agg(
        count("*").alias("n_rows"),
        F.sum(F.abs(col("actual") - col("forecast"))).alias("error_before"),
        F.sum(F.abs("actual")).alias("volume"),
        F.min(point).alias("leftmost"),
        F.max(point).alias("rightmost"),
    )
    solvers = {
        row.horizon_days: _LineSearch(row, tolerance) for row in summary_df.collect()
    }
    for _ in range(_MAX_PASSES):
        candidates = {
            days: solver.propose()
            for days, solver in solvers.items()
            if solver.is_open()
        }
        if not candidates:
            break
        for days, evaluations in _compute_loss_and_gradient(
            points_df, candidates
        ).items():
            solvers[days].learn(candidates[days], evaluations)
    else:
        raise RuntimeError(f"no line was proven good enough in {_MAX_PASSES} passes")
    results = {days: solver.result() for days, solver in solvers.items()}
    rows = [(days, *results.get(days, _EMPTY_FIT)) for days in horizons]
    return create_literal_df(points_df.sparkSession, rows, _SCHEMA)


def _compute_loss_and_gradient(
    points_df: DataFrame, candidates: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute the L1 loss and its (intercept, slope) gradient for each horizon's candidates."""
    intercepts, slopes = (
        array_literal(values) for values in np.vstack(list(candidates.values())).T
    )
    horizon_idx = (
        array_position(array_literal(candidates, "int"), col("horizon_days")).cast(
            "int"
        )
        - 1
    )
    offset = horizon_idx * _TRIALS_PER_PASS
    forecast = col("forecast")
    residual = (
        get(intercepts, "trial") + get(slopes, "trial") * forecast - col("actual")
    )
    evaluations_df = (
        points_df.filter(horizon_idx >= 0)
        .withColumn("trial", explode(sequence(offset, offset + _TRIALS_PER_PASS - 1)))
        .withColumn("excess", residual)
        .withColumn("side", signum(snap_to_zero(col("excess"))))
        .groupBy("trial")
        .agg(F.sum(F.abs("excess")), F.sum("side"), F.sum(col("side") * forecast))
    )
    return dict(
        zip(
            candidates,
            np.split(
                np.array(sorted(evaluations_df.collect()))[:, 1:], len(candidates)
            ),
        )
    )


class _LineSearch:
    """Cutting-plane solver tracking the best fit and the feasible (intercept, slope) polygon."""

    def __init__(self, summary: Row, tolerance: float):
        self._summary = summary
        self._tolerance = tolerance
        self._line = np.array([0.0, 1.0])
        self._error = summary.error_before
        self._planes = np.zeros((0, 3))
        self._random = np.random.default_rng(SEED)
        (left_x, left_y), (right_x, right_y) = summary.leftmost, summary.rightmost
        if left_x == right_x:
            # Constant forecasts leave the slope unconstrained, so use an arbitrary second point.
            right_x = left_x + max(1.0, abs(left_x))
            right_y = left_y
        # The current total loss bounds any better fit's residuals at the two extreme points.
        residual_bounds = self._error * np.array([[-1, -1], [1, -1], [1, 1], [-1, 1]])
        y_bounds = residual_bounds + [left_y, right_y]
        self._corners = np.linalg.solve([[1, left_x], [1, right_x]], y_bounds.T).T

    def is_open(self) -> bool:
        """Return whether the fit may still improve by more than the tolerance."""
        return (
            len(self._corners) > 0
            and self._error > VARIANCE_TOLERANCE * self._summary.volume
        )

    def propose(self) -> np.ndarray:
        """Sample candidates at the polygon's centre and between it and random boundary points."""
        centre = self._corners.mean(axis=0)
        n_candidates = _TRIALS_PER_PASS
        offsets = self._corners - centre
        next_offsets = np.roll(offsets, -1, axis=0)
        cum_areas = np.abs(
            offsets[:, 0] * next_offsets[:, 1] - offsets[:, 1] * next_offsets[:, 0]
        ).cumsum()
        edges = np.searchsorted(
            cum_areas, self._random.random(n_candidates) * cum_areas[-1]
        )
        fraction = self._random.random((n_candidates, 1))
        scale = np.linspace(0, 1, n_candidates)[:, None]
        return centre + scale * (
            fraction * offsets[edges] + (1 - fraction) * next_offsets[edges]
        )

    def learn(self, candidates: np.ndarray, evaluations: np.ndarray) -> None:
        """Update the best fit and clip the feasible polygon by all accumulated cutting planes."""
        losses = evaluations[:, 0]
        gradients = evaluations[:, 1:]
        if losses.min() < self._error:
            self._line, self._error = candidates[losses.argmin()], float(losses.min())
        tangents = np.column_stack(
            [gradients, losses - (gradients * candidates).sum(axis=1)]
        )
        self._planes = np.vstack([self._planes, tangents])
        target_loss = (
            self._error * (1 - self._tolerance)
            - VARIANCE_TOLERANCE * self._summary.error_before
        )
        for plane in self._planes:
            self._corners = _clip_polygon(
                self._corners, self._corners @ plane[:2] + plane[2] - target_loss
            )

    def result(self) -> tuple:
        """Return ``(n_rows, intercept, slope, error_before, error_after)`` for the best fit."""
        return (
            self._summary.n_rows,
            *self._line.tolist(),
            self._summary.error_before,
            self._error,
        )


def _clip_polygon(vertices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Clip a convex polygon to where a linear function, given at the vertices, is negative."""
    clipped = []
    for i in range(len(vertices)):
        if (values[i - 1] < 0) != (values[i] < 0):
            fraction = values[i - 1] / (values[i - 1] - values[i])
            clipped.append(vertices[i - 1] + fraction * (vertices[i] - vertices[i - 1]))
        if values[i] < 0:
            clipped.append(vertices[i])
    return np.array(clipped).reshape(-1, 2)
