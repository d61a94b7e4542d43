"""Test approximate statistics and fitted profiles against exact results."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from partcast.analysis.clusters import cluster_demand_profiles
from partcast.analysis.month_factors import fit_factors
from partcast.analysis.neighbours import find_nearest_profiles
from partcast.queries import analysis
from tests.building import (
    collect_by_part,
    make_demand,
    sql_monthly_totals,
    sql_rows,
    table,
)

WITH_BOTH_DATASETS = pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])


def active_period_mask(totals: np.ndarray) -> np.ndarray:
    has_demand = totals > 0
    return (has_demand.cumsum(axis=1) > 0) & (has_demand[:, ::-1].cumsum(axis=1) > 0)[
        :, ::-1
    ]


def assert_factors_reproduce(totals: np.ndarray, factors: np.ndarray) -> None:
    mask = active_period_mask(totals)
    levels = totals.sum(axis=1) / (mask @ factors)
    assert levels @ mask * factors == pytest.approx(totals.sum(axis=0), rel=1e-6)


def recall(profiles: dict[str, np.ndarray], rows: list) -> float:
    """Validate neighbour rows and return recall@5 with a correlation tolerance of 0.02."""
    rows_by_part = defaultdict(list)
    matrix = np.array(list(profiles.values()))
    hits = []
    for row in sorted(rows):
        rows_by_part[row.part_id].append(row)
    for part, profile in profiles.items():
        _, ranks, neighbours, correlations = zip(*rows_by_part[part])
        top_correlations = np.sort(matrix @ profile)[-6:-1]
        assert ranks == tuple(range(1, len(top_correlations) + 1))
        assert len({part, *neighbours}) == len(top_correlations) + 1
        assert np.allclose(
            correlations, [profile @ profiles[other] for other in neighbours]
        )
        assert list(correlations) == sorted(correlations, reverse=True)
        hits += [
            correlation >= top_correlations[0] - 0.02 for correlation in correlations
        ]
    return np.mean(hits)


def standardize_to_unit_norm(values: np.ndarray) -> np.ndarray:
    return (values - values.mean()) / np.linalg.norm(values - values.mean())


@WITH_BOTH_DATASETS
def test_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT date_trunc('month', process_date)::DATE, list(consumption ORDER BY consumption)
        FROM all_days WHERE consumption > 1e-9 GROUP BY ALL
    """
    sizes_by_month = dict(sql_rows(sql, data_dir))
    for month, n, *estimates in analysis.approx_consumption_quantiles(
        spark, data_dir
    ).collect():
        sizes = sizes_by_month.pop(month)
        assert n == len(sizes)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low = max(math.floor((q - 0.005) * n), 1)
            high = math.ceil((q + 0.005) * n)
            assert sizes[low - 1] - 1e-9 <= estimate <= sizes[high - 1] + 1e-9
    assert not sizes_by_month


@WITH_BOTH_DATASETS
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT date_trunc('month', process_date)::DATE, count(*), list(part_id), list(movement_id)
        FROM movements WHERE process_date IS NOT NULL GROUP BY ALL ORDER BY 1
    """
    result = sorted(analysis.approx_active_counts(spark, data_dir).collect())
    all_parts, all_ids = set(), set()
    for row, (month, n_rows, parts, ids) in zip(
        result, sql_rows(sql, data_dir), strict=True
    ):
        all_parts.update(parts)
        all_ids.update(ids)
        exact_counts = [
            len(set(values) - {None}) for values in (parts, ids, all_parts, all_ids)
        ]
        assert row[:2] == (month, n_rows) and row[2:] == pytest.approx(
            exact_counts, rel=0.05
        )


@WITH_BOTH_DATASETS
def test_month_factors_reproduce_marginal_totals(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    totals = np.array(
        [months * (months > 1e-9) for months in sql_monthly_totals(data_dir).values()]
    )
    totals = totals[totals.any(axis=1)]
    result = sorted(analysis.pooled_month_factors(spark, data_dir).collect())
    _, n_parts, consumption, factors = zip(*result)
    assert n_parts == tuple(active_period_mask(totals).sum(axis=0))
    assert consumption == pytest.approx(totals.sum(axis=0))
    assert np.mean(factors) == pytest.approx(1)
    assert_factors_reproduce(totals, np.array(factors))


@pytest.mark.parametrize("seed", range(100))
def test_fit_factors_converges_on_sparse_totals(seed):
    rng = np.random.default_rng(seed)
    totals = rng.lognormal(0, 3, (6, 12)) * (rng.random((6, 12)) < 0.2)
    totals = totals[totals.any(axis=1)]
    assert_factors_reproduce(totals, fit_factors(active_period_mask(totals), totals))


@WITH_BOTH_DATASETS
def test_clustering_converges_to_compact_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clipped = {
        part: np.maximum(months, 0)
        for part, months in sql_monthly_totals(data_dir).items()
    }
    result = collect_by_part(analysis.demand_shape_clusters(spark, data_dir))
    assert result.keys() == {
        part for part, months in clipped.items() if months.sum() > 1e-9
    }
    profiles = np.array([clipped[part] / clipped[part].sum() for part in result])
    labels = np.array([row.cluster_id for row in result.values()])
    assert set(labels) == set(range(8))
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(8)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(profiles)), labels]
    assert [row.distance for row in result.values()] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    assert np.sum(assigned_distances**2) <= 0.85 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize("n_parts", [1, 3])
def test_fewer_parts_than_clusters_yields_singleton_clusters(spark, n_parts):
    amounts = np.random.default_rng(0).integers(5, size=(n_parts, 641))
    clustering = cluster_demand_profiles(make_demand(spark, dict(zip("abc", amounts))))
    assert sorted(row.cluster_id for row in clustering.parts.collect()) == list(
        range(n_parts)
    )


@pytest.mark.parametrize("n_shapes", [1, 3, 8])
def test_rare_profiles_get_separate_clusters_when_available(spark, n_shapes):
    common = [0] * 20 + [1e5] + [0] * 30 + [1] + [0] * 30
    series = {f"copy {copy}": common for copy in range(200)}
    series |= {
        f"rare {n}": [*common[:52], 9**n, *common[53:]] for n in range(1, n_shapes)
    }
    clustering = cluster_demand_profiles(make_demand(spark, series))
    sizes = sorted(row.n_parts for row in clustering.groups.collect())
    assert sizes == [1] * (n_shapes - 1) + [200]
    assert max(row.distance for row in clustering.parts.collect()) < 1e-9


@WITH_BOTH_DATASETS
def test_approx_similar_parts_has_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = {
        part: standardize_to_unit_norm(x)
        for part, x in sql_monthly_totals(data_dir).items()
        if np.ptp(x) > 1e-6
    }
    rows = analysis.approx_similar_parts(spark, data_dir).collect()
    assert len(rows) == 5 * len(profiles)
    assert recall(profiles, rows) >= 0.9


@pytest.mark.parametrize("n_different, n_copies", [(3, 0), (2_000, 1_000)])
def test_neighbour_search_handles_few_parts_and_many_duplicates(
    spark, n_different, n_copies
):
    vectors = [
        standardize_to_unit_norm(row)
        for row in np.random.default_rng(0).normal(size=(n_different, 20))
    ]
    profiles = {
        str(part): vector
        for part, vector in enumerate(vectors + vectors[:1] * n_copies)
    }
    df = table(spark, list(profiles.items()), "part_id string, profile array<double>")
    assert (
        recall(profiles, find_nearest_profiles(df, 20, 5, parts_per_cell=64).collect())
        >= 0.9
    )
