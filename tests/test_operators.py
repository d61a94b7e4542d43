"""Test edge cases in rounding, sampling, ranking, gap filling and R-squared scoring."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, floor

from partcast.forecasters.simple import random_amounts
from partcast.functions.numeric import round_total
from partcast.operators import scoring
from partcast.operators.cohort import select_parts
from partcast.operators.consumption import Demand
from partcast.operators.ranking import running_total
from partcast.operators.series import fill_gaps, totals_by_origin, rolling_totals
from partcast.operators.submissions import with_horizon_totals
from partcast.queries.inputs import QueryInputs
from partcast.settings import TIMELINE
from tests.building import (
    ACTUALS_SCHEMA,
    MODEL_FORECASTS_SCHEMA,
    collect_by_part,
    make_demand,
    table,
)
from tests.comparing import assert_same_rows

FEW_EXAMPLES = settings(max_examples=8, deadline=None, derandomize=True, database=None)
AMOUNTS = st.lists(st.sampled_from([0, 0, 0, -2, 0.5, 3]), min_size=1, max_size=25)


def verdict(spark, actuals, **forecasts):
    actuals_df = table(
        spark,
        [(str(part), value) for part, value in enumerate(actuals)],
        ACTUALS_SCHEMA,
    )
    rows = [
        (model, str(i), x)
        for model, values in forecasts.items()
        for i, x in enumerate(values)
    ]
    errors = scoring.compute_part_errors(
        actuals_df, table(spark, rows, MODEL_FORECASTS_SCHEMA), [30]
    )
    return scoring.verdict(errors, [30]).first()


def test_totals_round_half_to_even_despite_floating_point_error(spark):
    cases = {0.5: 0, 1.5: 2, 2.5: 2, -2.5: -2, 1e300: 1e300}
    cases |= {2.5000009: 2, 3.4999991: 4, 2.500002: 3}
    df = table(spark, [(value,) for value in [*cases, -0.3]], "x double")
    rounded = dict(df.select("x", round_total(col("x"))).collect())
    assert math.copysign(1, rounded.pop(-0.3)) == 1
    assert rounded == cases


def test_horizon_totals_sum_available_days_and_flag_invalid_paths(spark):
    cases = [
        ([0.25] * 90, (None, 8, 15, 22)),
        ([1.0] * 40, (None, 30, 40, 40)),
        ([], (None, 0, 0, 0)),
        ([1.0] * 90 + [None, math.nan], (None, 30, 60, 90)),
        (None, ("no_values", None, None, None)),
        ([1.0] * 89 + [None], ("null_value", None, None, None)),
        ([1.0, math.nan], ("non_finite_value", None, None, None)),
        ([-math.inf], ("non_finite_value", None, None, None)),
    ]
    paths = table(spark, [(path,) for path, _ in cases], "daily_values array<double>")
    assert [row[1:] for row in with_horizon_totals(paths).collect()] == [
        expected for _, expected in cases
    ]


def test_sampling_depends_on_seed_and_not_on_partitioning(spark, small_dir):
    movements = QueryInputs(spark, small_dir).movements()
    repartitioned = movements.repartition(7)
    assert_same_rows(select_parts(repartitioned), select_parts(movements))
    assert collect_by_part(select_parts(movements, seed=1)) != collect_by_part(
        select_parts(movements)
    )
    demand = Demand.from_movements(movements, TIMELINE.history)
    repartitioned_demand = Demand.from_movements(repartitioned, TIMELINE.history)
    assert_same_rows(random_amounts(demand), random_amounts(repartitioned_demand))


def test_random_amounts_are_uniform_and_differ_between_parts(spark, medium_dir):
    rows = random_amounts(QueryInputs(spark, medium_dir).history()).collect()
    counts = Counter(amount for row in rows for amount in row.daily_values)
    assert sorted(counts) == [0, 1, 2, 3, 4, 5]
    assert all(
        abs(n / counts.total() - 1 / 6) < 2 / counts.total() ** 0.5
        for n in counts.values()
    )
    assert len({tuple(row.daily_values) for row in rows}) == len(rows)


def test_running_total_spans_buckets_and_resets_per_group(spark):
    df = table(
        spark,
        [(group, x) for group in "ab" for x in range(1, 60)],
        "group string, x int",
    )
    x = col("x")
    totals_df = running_total(df.repartition(5), ["group"], floor(x / 7), [x], x)
    expected = list(zip(range(1, 60), accumulate(range(59)), [sum(range(60))] * 59))
    result = [
        (row.x, row.preceding, row.group_total) for row in sorted(totals_df.collect())
    ]
    assert result == expected * 2


@FEW_EXAMPLES
@given(amounts=AMOUNTS)
def test_filling_gaps_restores_the_series(spark, amounts):
    filled = fill_gaps(make_demand(spark, {"a": amounts})).collect()
    assert [row.consumption for row in sorted(filled)] == amounts


@FEW_EXAMPLES
@given(amounts=AMOUNTS, first=st.integers(-12, 4), length=st.integers(0, 12))
def test_totals_by_origin_match_reference_sums(spark, amounts, first, length):
    windows = {"total": (first, first + length)}
    for row in totals_by_origin(
        make_demand(spark, {"a": amounts}), [3, 10], windows
    ).collect():
        in_window = [
            x
            for day, x in enumerate(amounts, 1)
            if 0 <= day - row.origin - first <= length
        ]
        assert (row.total or 0) == sum(in_window)


def test_rolling_totals_keep_precision_after_large_value_leaves_window(spark):
    totals_df = rolling_totals(make_demand(spark, {"a": [1e18, 1, 2, 3, 4]}), (2, 4))
    assert max(totals_df.collect())[2:] == (7, 10)


@pytest.mark.parametrize(
    "actuals, forecasts, r2",
    [
        ([1, 2, 3], [1, 2, 3], 1),
        ([1, 2, 3], [11, 12, 13], -149),
        ([1e9 + 1, 1e9 + 2, 1e9 + 3], [1e9 + 1, 1e9 + 2, 1e9 + 4], 0.5),
        ([5, 5], [5, 5], 1),
        ([5, 5], [6, 5], 0),
        ([0.1 + 0.2, 0.3], [1, 1], 0),
        ([5], [5], None),
        ([], [], None),
    ],
)
def test_r2(spark, actuals, forecasts, r2):
    assert verdict(spark, actuals, challenger=forecasts).r2_challenger == pytest.approx(
        r2
    )


def test_score_from_aggregated_errors_matches_row_level_score(spark):
    rng = np.random.default_rng(0)
    actual = 1e7 + rng.normal(size=20)
    part_ids = np.concatenate([np.arange(20), np.zeros(200, dtype=int)])
    forecast = actual[part_ids] + rng.normal(size=len(part_ids))
    actuals_df = table(
        spark, [(str(i), x) for i, x in enumerate(actual)], ACTUALS_SCHEMA
    )
    forecasts_df = table(
        spark,
        [("baseline", str(i), x) for i, x in zip(part_ids, forecast)],
        MODEL_FORECASTS_SCHEMA,
    )
    score = (
        scoring.score_models(
            scoring.compute_part_errors(actuals_df, forecasts_df, [30]), [30]
        )
        .first()
        .score
    )
    assert score == pytest.approx(
        1 - np.mean((forecast - actual[part_ids]) ** 2) / actual[part_ids].var()
    )


@pytest.mark.parametrize(
    "baseline, challenger, winner",
    [
        ([1, 2], [1, 3], "baseline"),
        ([1, 3], [1, 3], "challenger"),
        ([1, 2], [9], "challenger"),
        ([1], [9, 9], "challenger"),
    ],
)
def test_baseline_wins_only_with_a_strictly_higher_score(
    spark, baseline, challenger, winner
):
    assert (
        verdict(spark, [1, 2], baseline=baseline, challenger=challenger).winner
        == winner
    )


def test_tie_tolerance_is_relative_to_error_magnitude(spark):
    scores = [(0.1 + 0.2, 0.3), (1 - 1e-15, 1 - 2e-15), (0.3, -math.inf)]
    scores_df = table(spark, scores, "r2_baseline double, r2_challenger double")
    winners = [name for (name,) in scores_df.select(scoring.winner()).collect()]
    assert winners == ["challenger", "baseline", "baseline"]


@pytest.mark.parametrize("total", [None, math.nan, math.inf])
def test_null_or_non_finite_challenger_total_raises_error(spark, total):
    forecast = table(spark, [("007", total)], "part_id string, forecast_30d double")
    with pytest.raises(SparkRuntimeException, match="part '007'"):
        scoring.challenger_entries(forecast, [30]).collect()
