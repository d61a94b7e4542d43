"""Run one backtest per row of a settings table, from a single scan of the movements."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import batched

from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    when,
    zeroifnull,
)

from partcast.forecasters import Forecaster
from partcast.forecasters.simple import repeat_last
from partcast.functions.horizons import horizon_column_names
from partcast.functions.literals import array_literal
from partcast.operators import scoring
from partcast.operators.baseline import select_stored_predictions
from partcast.operators.cohort import sampling_key
from partcast.operators.consumption import Demand, movement_counts
from partcast.operators.ranking import rank_by_sampling_key
from partcast.operators.series import horizon_actuals
from partcast.plans.backtest import set_aside_incomplete
from partcast.session import (
    materialize,
    run_concurrently,
    scratch_folder,
    create_literal_df,
)
from partcast.settings import PART_TYPE, SEED, DayRange, Eligibility, Timeline
from partcast.sources import schemas
from partcast.sources.result_table import Partitioning, ResultTable, save

# Maximum number of runs that share one set of Spark jobs; larger tables take several such waves.
RUNS_PER_WAVE = 32

_RUN_PART_KEY = ["run_id", "part_id"]
_RESULT_TABLES = ("cohort", "comparison", "verdict")
_VERDICT_SCHEMA = (
    "run_id bigint, n_eligible bigint, n_cohort bigint, n_pinned bigint, "
    "r2_baseline double, r2_challenger double, winner string, failure string"
)
_MAX_ERROR_CHARS = 2_000


def has_valid_settings() -> Column:
    """Check that a settings row has ordered dates, a positive threshold and no negative size."""
    dates_ordered = (col("date_min") <= col("date_end")) & (
        col("date_end") < col("date_pred")
    )
    counts_valid = (col("min_num_movements") > 0) & (zeroifnull("num_records") >= 0)
    return coalesce(dates_ordered & counts_valid, lit(False))


def run_backtests(
    movements: DataFrame,
    stored: DataFrame,
    settings: DataFrame,
    output: str,
    *,
    forecaster: Forecaster = repeat_last,
    part_type: int = PART_TYPE,
    seed: int = SEED,
    runs_per_wave: int = RUNS_PER_WAVE,
) -> DataFrame:
    """Backtest each valid row of ``settings`` and report on all rows, with a ``valid`` flag.

    The ``cohort``, ``comparison`` and ``verdict`` tables under ``output`` are partitioned by run.
    If the forecaster fails on a run's timeline, that run records a ``failure`` instead of a winner
    and the other runs continue.
    """
    spark = movements.sparkSession
    movements = schemas.conform_to_schema(movements, schemas.MOVEMENTS)
    baseline = select_stored_predictions(
        schemas.conform_to_schema(stored, schemas.STORED_FORECASTS)
    )
    settings = schemas.conform_to_schema(settings, schemas.RUN_SETTINGS).withColumn(
        "valid", has_valid_settings()
    )
    valid_settings = settings.filter("valid")
    report = settings.select("run_id", "valid")
    bounds = valid_settings.agg(
        F.min("date_min"), F.max("date_pred"), F.min("min_num_movements")
    )
    first_day, last_day, threshold = bounds.first()
    if first_day is None:
        return report.join(
            create_literal_df(spark, [], _VERDICT_SCHEMA), "run_id", "left"
        )

    min_eligibility = Eligibility(part_type, threshold)
    demand = Demand.from_movements(
        movements, DayRange(first_day, last_day), min_eligibility
    )
    daily, _ = run_concurrently(
        spark,
        lambda: save(demand.eligible_days(), scratch_folder(spark, "days")),
        lambda: set_aside_incomplete(baseline, output),
    )
    pinned_parts = valid_settings.select(
        "run_id", explode("part_ids").alias("part_id")
    ).distinct()
    run_partitioning = Partitioning("run", col("run_id"))
    tables = {
        name: ResultTable(spark, f"{output}/{name}", partitioning=run_partitioning)
        for name in _RESULT_TABLES
    }
    for wave_index, runs in enumerate(
        batched(valid_settings.drop("part_ids").toLocalIterator(), runs_per_wave)
    ):
        results = _run_wave(runs, daily, pinned_parts, baseline, forecaster, seed)
        write = ResultTable.append if wave_index else ResultTable.replace
        run_concurrently(
            spark,
            *[partial(write, tables[name], results[name]) for name in _RESULT_TABLES],
        )
    return report.join(tables["verdict"].read(), "run_id", "left")


def _run_wave(
    runs: Sequence[Row],
    daily: DataFrame,
    pinned_parts: DataFrame,
    baseline: DataFrame,
    forecaster: Forecaster,
    seed: int,
) -> dict[str, DataFrame]:
    failures: dict[Timeline, str] = {}

    def compute_actuals(timeline: Timeline) -> DataFrame:
        return horizon_actuals(Demand.from_daily(daily, timeline.holdout))

    def compute_forecast(timeline: Timeline) -> DataFrame:
        horizons = timeline.horizons
        try:
            forecast = forecaster(Demand.from_daily(daily, timeline.history), horizons)
            return materialize(
                forecast.select(
                    "part_id", *scoring.validated_forecast_columns(horizons)
                )
            )
        except (
            ValueError,
            ArithmeticError,
            PythonException,
            SparkRuntimeException,
        ) as error:
            failures[timeline] = (
                f"{type(error).__name__}: {str(error).strip()[-_MAX_ERROR_CHARS:]}"
            )
            placeholder_columns = dict.fromkeys(
                horizon_column_names("forecast", horizons), lit(0.0)
            )
            return daily.select("part_id").withColumns(placeholder_columns).limit(0)

    eligible, actuals, forecast = run_concurrently(
        daily.sparkSession,
        lambda: materialize(_sample_cohorts(runs, daily, pinned_parts, seed)),
        lambda: materialize(
            _compute_per_timeline(daily.sparkSession, runs, compute_actuals)
        ),
        lambda: _compute_per_timeline(daily.sparkSession, runs, compute_forecast),
    )
    cohort = eligible.filter("drawn").drop("drawn")
    actuals = actuals.join(cohort, _RUN_PART_KEY, "left_semi")
    challenger = scoring.challenger_entries(forecast, keys=["run_id"])
    errors = scoring.compute_part_errors(
        actuals, scoring.baseline_entries(baseline)
    ).unionByName(scoring.compute_part_errors(actuals, challenger, keys=["run_id"]))
    part_counts = eligible.groupBy("run_id").agg(
        count("*").alias("n_eligible"),
        count_if("drawn").alias("n_cohort"),
        count_if(col("drawn") & col("pinned")).alias("n_pinned"),
    )
    failure_rows = [(run.run_id, failures.get(_get_timeline(run))) for run in runs]
    verdict = (
        create_literal_df(
            daily.sparkSession, failure_rows, "run_id bigint, reason string"
        )
        .join(part_counts, "run_id", "left")
        .fillna(0)
        .join(scoring.verdict(errors, keys=["run_id"]), "run_id", "left")
        .withColumn("winner", when(isnull("reason"), scoring.winner()))
        .withColumn("failure", col("reason"))
        .drop("n_baseline", "n_challenger", "reason")
    )
    comparison = scoring.comparison_table(actuals, baseline, forecast, keys=["run_id"])
    return {"cohort": cohort, "comparison": comparison, "verdict": verdict}


def _sample_cohorts(
    runs: Sequence[Row], daily: DataFrame, pinned_parts: DataFrame, seed: int
) -> DataFrame:
    """Rank each run's eligible parts (``pick_order``) and flag those in its cohort as ``drawn``."""
    run_params = arrays_zip(
        array_literal([run.run_id for run in runs], "long").alias("run_id"),
        array_literal([run.min_num_movements for run in runs], "int").alias(
            "threshold"
        ),
        lit([run.num_records for run in runs]).cast("array<int>").alias("size"),
    )
    eligible = (
        movement_counts(daily)
        .select("*", inline(run_params))
        .filter(col("n_movements") >= col("threshold"))
        .join(pinned_parts.withColumn("pinned", lit(True)), _RUN_PART_KEY, "left")
        .fillna({"pinned": False})
    )
    return rank_by_sampling_key(eligible, ["run_id"], sampling_key(seed)).select(
        "run_id",
        col("rank").alias("pick_order"),
        "part_id",
        "n_movements",
        "pinned",
        coalesce(col("rank") <= col("size"), lit(True)).alias("drawn"),
    )


def _compute_per_timeline(
    spark: SparkSession, runs: Sequence[Row], compute: Callable[[Timeline], DataFrame]
) -> DataFrame:
    """Call ``compute`` once per distinct timeline and replicate the rows for each of its runs."""
    run_ids = defaultdict(list)
    for run in runs:
        run_ids[_get_timeline(run)].append(run.run_id)

    def compute_with_run_ids(timeline: Timeline) -> DataFrame:
        ids = array_literal(run_ids[timeline], "long")
        return compute(timeline).withColumn("run_id", explode(ids))

    actions = [partial(compute_with_run_ids, timeline) for timeline in run_ids]
    return reduce(DataFrame.unionByName, run_concurrently(spark, *actions))


def _get_timeline(run: Row) -> Timeline:
    return Timeline(run.date_min, run.date_end, run.date_pred)
