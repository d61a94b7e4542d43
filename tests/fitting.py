"""Synthetic series and a timing-independent cost metric for testing the automatic models."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pytest

LEADS = np.array([3, 30])


def make_sparse_series(n_parts: int, n_days: int) -> np.ndarray:
    """Generate intermittent demand with weekly seasonality and a random-walk log level."""
    rng = np.random.default_rng(5)
    level = np.exp(rng.normal(0, 0.05, (n_parts, n_days)).cumsum(axis=1))
    return rng.poisson(level * np.resize([1, 2, 1, 1, 1, 0.1, 0], n_days)).astype(float)


def count_executed_lines(fits: Iterator[dict]) -> int:
    """Count the lines of partcast code executed while consuming ``fits``."""
    n_lines, previous_tracer = 0, sys.gettrace()

    def trace_lines(frame, event, _):
        nonlocal n_lines
        n_lines += event == "line"
        return (
            trace_lines
            if frame.f_globals.get("__name__", "").startswith("partcast.")
            else None
        )

    sys.settrace(trace_lines)
    try:
        list(fits)
    finally:
        sys.settrace(previous_tracer)
    return n_lines


def assert_fit_is_batch_independent(
    fit: Callable, series: np.ndarray, candidates: list
) -> None:
    """Assert that the first and last parts get the same fits in a subset as in the full batch."""
    indices = [0, -1]
    fit_pairs = zip(
        fit(series[indices], LEADS, candidates),
        fit(series, LEADS, candidates),
        strict=True,
    )
    for subset_fit, full_fit in fit_pairs:
        assert subset_fit["aicc"] == pytest.approx(full_fit["aicc"][indices], rel=1e-8)
        assert subset_fit["totals"] == pytest.approx(
            full_fit["totals"][indices], rel=1e-5, abs=1e-6
        )
