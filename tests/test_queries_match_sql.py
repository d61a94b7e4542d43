"""Test queries against their DuckDB reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from partcast.queries import duckdb_sql
from partcast.queries.catalogue import all_queries
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
SQL_FILES = (resources.files("partcast.queries") / "sql").iterdir()
QUERIES_WITH_SQL = sorted(
    file.name.removesuffix(".sql") for file in SQL_FILES if file.name != "_views.sql"
)
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(QUERIES_WITH_SQL))


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(name, data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), duckdb_sql(name), data_dir)

    futures, pool = {}, ThreadPoolExecutor(4)
    for test in request.session.items:
        if "comparisons" in test.fixturenames:
            name, tables = test.callspec.params["name"], test.callspec.params["tables"]
            futures[name, tables] = pool.submit(
                compare, name, request.getfixturevalue(tables)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name",
    [
        "abc_xyz_classes",
        "demand_pattern_classes",
        "forecast_exponential_smoothing",
        "forecast_linear_trend",
        "forecast_quantile_ranges",
        "forecast_tuned_smoothing",
        "level_shift_detection",
        "rolling_consumption",
        "series_autocorrelation",
    ],
)
def test_offsetting_amounts_leave_no_floating_point_error(spark, awkward_dir, name):
    magnitudes = (
        QUERIES[name](spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .select_dtypes(float)
        .abs()
    )
    assert not ((magnitudes > 0) & (magnitudes <= 1e-9)).any(axis=None)
