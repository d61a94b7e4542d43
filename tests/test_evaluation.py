"""Test resampling, calibration and blending against exhaustive search."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pytest

from partcast.evaluation.bootstrap import baseline_win_share, draw_block_counts
from partcast.evaluation.calibration import fit_linear_calibration
from partcast.evaluation.influence import score_influence
from partcast.forecasters.ensemble import min_norm_convex_weights
from partcast.operators.scoring import compute_part_errors
from partcast.queries import duckdb_sql, forecasts
from tests.building import (
    ACTUALS_SCHEMA,
    MODEL_FORECASTS_SCHEMA,
    collect_by_part,
    sql_rows,
    table,
)


def r2(pairs: list[tuple]) -> float | None:
    if len(pairs) < 2:
        return None
    actual, forecast = np.array(pairs, dtype=float).T
    if np.ptp(actual) == 0:
        return float((actual == forecast).all())
    return 1 - np.mean((forecast - actual) ** 2) / actual.var()


def least_absolute_error(points: np.ndarray) -> float:
    """Return the minimum total absolute error of a linear fit.

    There is always an optimal line that passes through two points or is horizontal through one.
    """
    x, y = points.T
    pairs = product(range(len(x)), repeat=2)
    slopes = [(i, (y[j] - y[i]) / (x[j] - x[i] or np.inf)) for i, j in pairs]
    return min(np.abs(y[i] + slope * (x - x[i]) - y).sum() for i, slope in slopes)


def least_blend_error(errors: np.ndarray) -> float:
    """Return the minimum sum of squared errors over convex combinations of the models.

    The optimum is the sum-to-one least-squares fit, without sign constraints, of some model subset.
    """
    min_sse = np.inf
    for size in range(1, errors.shape[1] + 1):
        for first, *others in combinations(range(errors.shape[1]), size):
            directions = errors[:, others] - errors[:, [first]]
            weights = np.linalg.lstsq(directions, -errors[:, first])[0]
            if (weights >= 0).all() and weights.sum() <= 1:
                min_sse = min(
                    min_sse, np.sum((errors[:, first] + directions @ weights) ** 2)
                )
    return min_sse


@pytest.mark.parametrize(
    "actuals", [[1e12, 1, 2, 4, 3], [9, 5, 5, 5], [5, 5, 5], [1, 2], [1]]
)
def test_influence_is_exact_when_one_part_dominates_variance(spark, actuals):
    pairs = {
        str(part): (actual, actual + (part == 0)) for part, actual in enumerate(actuals)
    }
    actuals_df = table(
        spark, [(part, pair[0]) for part, pair in pairs.items()], ACTUALS_SCHEMA
    )
    forecasts_df = table(
        spark,
        [("baseline", part, pair[1]) for part, pair in pairs.items()],
        MODEL_FORECASTS_SCHEMA,
    )
    result = collect_by_part(
        score_influence(compute_part_errors(actuals_df, forecasts_df, [30]), [30])
    )
    for part in pairs:
        other_pairs = [pair for other, pair in pairs.items() if other != part]
        assert result[part].score_without == pytest.approx(r2(other_pairs))


@pytest.mark.parametrize("n_parts", [1, 4, 5, 23])
def test_block_counts_form_uniform_resample_of_all_parts(n_parts):
    counts = np.hstack(
        [
            draw_block_counts(start, 4, n_parts, 4_000, 1)
            for start in range(0, n_parts, 4)
        ]
    )
    assert counts.shape == (4_000, n_parts) and (counts.sum(axis=1) == n_parts).all()
    assert counts.mean(axis=0) == pytest.approx(1, abs=0.07)
    assert counts.var(axis=0) == pytest.approx(1 - 1 / n_parts, abs=0.12)


@pytest.mark.parametrize("parts_per_block", [2, 100])
def test_bootstrap_win_share_matches_exhaustive_resampling(spark, parts_per_block):
    actuals = {"a": 1.1, "b": 5.0, "c": 5.0, "d": 1e6, "uncovered": 3.0}
    baseline = [("a", 1.1), ("a", 4), ("b", 5), ("c", 5), ("d", 1e6 + 3)]
    challenger = [("a", 2), ("b", 6), ("d", 1e6)]
    wins = []
    for resample in product(actuals, repeat=len(actuals)):
        scores = [
            r2(
                [
                    (actuals[part], value)
                    for part in resample
                    for part_id, value in model
                    if part_id == part
                ]
            )
            for model in (baseline, challenger)
        ]
        wins.append(None not in scores and scores[0] > scores[1])
    rows = [("baseline", *row) for row in baseline] + [
        ("challenger", *row) for row in challenger
    ]
    args = (
        table(spark, list(actuals.items()), ACTUALS_SCHEMA),
        table(spark, rows, MODEL_FORECASTS_SCHEMA),
        [30],
    )
    result = baseline_win_share(*args, parts_per_block=parts_per_block).first()
    assert result.n_parts == 5
    assert result.baseline_win_share == pytest.approx(np.mean(wins), abs=0.03)
    repartitioned = [df.repartition(3) for df in args[:2]]
    assert (
        baseline_win_share(
            *repartitioned, [30], parts_per_block=parts_per_block
        ).first()
        == result
    )


@pytest.mark.parametrize(
    "points",
    [
        [(3, 7)],
        [(1, 1), (2, 2)],
        [(1, 5), (2, 3), (4, -1)],
        [(1, 0), (2, 0), (7, 0)],
        [(2, 1), (2, 4), (2, 50)],
        [(1, 2), (2, 4.5), (3, 6), (4, 1e9), (5, 10)],
        [(1, 2), (2, 4.5), (3, 6), (1e9, 8), (5, 10)],
    ],
)
def test_calibration_handles_degenerate_points(spark, points):
    actuals_df = table(
        spark, [(str(i), y) for i, (_, y) in enumerate(points)], ACTUALS_SCHEMA
    )
    forecasts_df = table(
        spark,
        [("baseline", str(i), x) for i, (x, _) in enumerate(points)],
        MODEL_FORECASTS_SCHEMA,
    )
    fit = fit_linear_calibration(actuals_df, forecasts_df, [30]).first()
    assert (
        fit.error_after
        <= least_absolute_error(np.array(points, dtype=float)) * 1.0006 + 1e-9
    )


@pytest.mark.parametrize("seed", range(60))
def test_min_norm_convex_weights_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    errors = rng.normal(size=(rng.choice([1, 3, 30]), 6)) + rng.normal()
    errors[:, 0] *= rng.choice([0, 1, 1, 1, 1e6])
    errors[:, 5] = errors[:, rng.choice([4, 5])]
    weights = min_norm_convex_weights(errors)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert (
        np.sum((errors @ weights) ** 2)
        <= least_blend_error(errors) * (1 + 1e-6) + 1e-12
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_blend_minimizes_squared_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT map(list(model_name), list(sums[3] - actual_90d)), avg(sums[3] - actual_90d)
        FROM current_paths JOIN actuals USING (part_id) GROUP BY part_id
    """
    part_errors = [(dict(by_model), mean) for by_model, mean in sql_rows(sql, data_dir)]
    blend = forecasts.blend_weights(spark, data_dir).collect()
    assert {row.model_name for row in blend} == {
        model for by_model, _ in part_errors for model in by_model
    }
    errors = np.array(
        [
            [by_model.get(row.model_name, mean) for row in blend]
            for by_model, mean in part_errors
        ]
    )
    assert blend[0].sse == pytest.approx(
        np.sum((errors @ [row.weight for row in blend]) ** 2)
    )
    assert blend[0].sse == pytest.approx(least_blend_error(errors))
