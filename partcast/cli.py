"""Forecast part consumption and backtest it. Options can be kept in a file, given as @FILE."""

from __future__ import annotations

import os
import pkgutil
import shlex
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from partcast import settings
from partcast.forecasters import FORECASTERS, Forecaster, series_forecaster
from partcast.operators.consumption import Demand
from partcast.plans.backtest import run_backtest, run_database_backtest
from partcast.plans.backtest_log import backtest_log
from partcast.plans.refresh import refresh_forecasts
from partcast.plans.resumable import forecast_in_chunks
from partcast.plans.settings_batch import run_backtests
from partcast.queries.catalogue import all_queries
from partcast.queries.inputs import QueryInputs
from partcast.queries.options import query_options
from partcast.session import build_session, create_literal_df
from partcast.sources import schemas
from partcast.sources.csv_export import export_history, read_history
from partcast.sources.database_totals import DatabaseTotals
from partcast.sources.extract import extract_database
from partcast.sources.jdbc import Database
from partcast.sources.published import recover
from partcast.sources.reconciliation import require_reconciled
from partcast.sources.result_table import save
from partcast.streaming import consumption, monitors
from partcast.streaming.deliveries import ingest_deliveries
from partcast.streaming.jobs import StreamJob, read_file_stream

PASSWORD_ENV_VAR = "PARTCAST_DB_PASSWORD"
STREAM_JOBS = (
    "deliveries daily verdict overruns eligibility arrivals submissions".split()
)
FORECASTER_HELP = (
    f"one of {', '.join(FORECASTERS)}, or module:function for code of your own"
)
SETTINGS = {
    "--start": (date.fromisoformat, settings.HISTORY_START, "first day of the history"),
    "--cutoff": (date.fromisoformat, settings.CUTOFF, "last day of the history"),
    "--end": (date.fromisoformat, settings.HOLDOUT_END, "last day of the holdout"),
    "--part-type": (int, settings.PART_TYPE, "kind of part to forecast"),
    "--min-movements": (int, settings.MIN_MOVEMENTS, "valid rows that a part needs"),
    "--seed": (int, settings.SEED, "seed of the cohort and of the default forecaster"),
}
COMMON_SETTINGS = ("--start", "--cutoff", "--end", "--part-type", "--min-movements")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command line) and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except (ValueError, AnalysisException) as error:
        parser.exit(2, f"partcast: {error}\n")


def _backtest(options: Namespace) -> None:
    """Backtest a forecaster against the stored forecasts."""
    timeline, eligibility = _parse_common_settings(options)
    spark = build_session()
    if options.jdbc_url:
        run = partial(run_database_backtest, spark, _database(options))
    else:
        inputs = QueryInputs(spark, options.data)
        run = partial(run_backtest, inputs.movements(), inputs.stored_forecasts())
    result = run(
        options.output,
        forecaster=options.forecaster,
        timeline=timeline,
        eligibility=eligibility,
        cohort_size=options.cohort_size,
        pins=create_literal_df(
            spark, [(part_id,) for part_id in options.pin], "part_id string"
        ),
        seed=options.seed,
        label=options.label,
        verify=options.verify,
    )
    _show(result.comparison)
    _show(result.verdict)
    print(f"The tables are in {result.folder}")
    print(f"The history for spreadsheets is in {result.history_folder}")


def _log(options: Namespace) -> None:
    """Show the settings and the verdict of each backtest in an output folder, newest first."""
    log_df = backtest_log(build_session(), options.folder)
    log_df.orderBy("run", ascending=False).show(max(log_df.count(), 1), truncate=40)


def _export(options: Namespace) -> None:
    """Export the gap-filled history of all eligible parts as CSV for spreadsheets."""
    export_history(_load_history(options), options.output, verify=options.verify)
    print(f"The history for spreadsheets is in {options.output}")


def _reconcile(options: Namespace) -> None:
    """Reconcile a published export against the movements, row by row."""
    require_reconciled(
        _load_history(options), read_history(build_session(), options.folder)
    )
    print("The export matches the history")


def _backtests(options: Namespace) -> None:
    """Run one backtest for each row of the run_settings table."""
    inputs = QueryInputs(build_session(), options.data)
    tables = inputs.movements(), inputs.stored_forecasts(), inputs.run_settings()
    _show(
        run_backtests(*tables, options.output, forecaster=options.forecaster).orderBy(
            "run_id"
        )
    )


def _forecast(options: Namespace) -> None:
    """Write forecasts for all eligible parts to a table; rerun to resume an interrupted job."""
    history = _load_history(options)
    _show(
        forecast_in_chunks(
            history, options.forecaster, options.output, n_chunks=options.chunks
        )
    )


def _refresh(options: Namespace) -> None:
    """Ingest new deliveries, recompute forecasts for all eligible parts and publish the result."""
    published_df = refresh_forecasts(
        QueryInputs(build_session(), options.data).movements(),
        options.inbox,
        options.output,
        settings.DayRange(options.start, options.cutoff),
        forecaster=options.forecaster,
        eligibility=settings.Eligibility(options.part_type, options.min_movements),
    )
    _show(published_df)


def _recover(options: Namespace) -> None:
    """Recover a published folder from an interrupted swap without rerunning the job."""
    outcome = recover(build_session(), options.folder)
    print(
        f"The open swap has been {outcome}"
        if outcome
        else "No swap is open in this folder"
    )


def _query(options: Namespace) -> None:
    """Run a built-in query."""
    queries = all_queries()
    if options.name not in queries:
        raise ValueError(
            f"there is no query {options.name}; the command 'list' names them all"
        )
    timeline, eligibility = _parse_common_settings(options)
    with query_options(
        timeline=timeline, eligibility=eligibility, output=options.output
    ):
        result_df = queries[options.name](build_session(), options.data)
    _show(save(result_df, options.output) if options.output else result_df)


def _list(options: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{query.__doc__}")


def _extract(options: Namespace) -> None:
    """Extract movements and stored forecasts, or only daily totals, from a SQL database."""
    spark = build_session()
    database = _database(options)
    if options.daily_totals:
        totals_df = DatabaseTotals(spark, database).report(
            *_parse_common_settings(options)
        )
        _show(save(totals_df, f"{options.output}/daily_totals"))
    else:
        _show(extract_database(spark, database, options.output))


def _stream(options: Namespace) -> None:
    """Run a streaming job that updates a table as new files arrive in a folder."""
    if options.job in ("verdict", "overruns") and not options.data:
        raise ValueError(f"the job {options.job} needs --data for its forecasts")
    job = _build_stream_job(options)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        _show(job.catch_up())


def _build_stream_job(options: Namespace) -> StreamJob:
    timeline, eligibility = _parse_common_settings(options)
    spark = build_session()
    output_dir = options.output
    if options.job == "deliveries":
        return ingest_deliveries(spark, options.feed, output_dir)
    schema = (
        schemas.FORECAST_PATHS
        if options.job == "submissions"
        else schemas.LOADED_MOVEMENTS
    )
    stream_df = read_file_stream(spark, options.feed, schema, options.files_per_batch)
    inputs = QueryInputs(spark, options.data)
    match options.job:
        case "daily":
            return consumption.live_daily_consumption(stream_df, output_dir)
        case "verdict":
            forecasts = inputs.baseline(), inputs.challenger_forecasts()
            return consumption.stream_verdict(
                stream_df, *forecasts, output_dir, timeline, eligibility
            )
        case "overruns":
            return consumption.stream_overruns(
                stream_df, inputs.challenger_forecasts(), output_dir, timeline
            )
        case "eligibility":
            return monitors.live_eligibility(stream_df, output_dir, eligibility)
        case "arrivals":
            return monitors.live_arrivals(stream_df, output_dir)
        case _:
            return monitors.live_submissions(stream_df, output_dir)


def _parse_common_settings(
    options: Namespace,
) -> tuple[settings.Timeline, settings.Eligibility]:
    timeline = settings.Timeline(options.start, options.cutoff, options.end)
    return timeline, settings.Eligibility(options.part_type, options.min_movements)


def _load_history(options: Namespace) -> Demand:
    window = settings.DayRange(options.start, options.cutoff)
    eligibility = settings.Eligibility(options.part_type, options.min_movements)
    movements_df = QueryInputs(build_session(), options.data).movements()
    return Demand.from_movements(movements_df, window, eligibility)


def _database(options: Namespace) -> Database:
    return Database(
        options.jdbc_url,
        options.jdbc_user,
        os.environ.get(PASSWORD_ENV_VAR),
        options.movements_table,
        options.forecasts_table,
        dict(options.column),
        options.connections,
        slice_by=options.slice_by,
        ids_per_statement=options.ids_per_statement,
    )


def _resolve_forecaster(name: str) -> Forecaster:
    if name in FORECASTERS:
        return FORECASTERS[name]
    try:
        model = pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise ArgumentTypeError(
            f"{name} is neither built in nor importable ({error})"
        ) from error
    if not callable(model):
        raise ArgumentTypeError(f"{name} is not a function")
    # Pickle the user's module by value, like partcast, so executors don't need it installed.
    cloudpickle.register_pickle_by_value(sys.modules[model.__module__])
    return series_forecaster(model)


def _show(df: DataFrame) -> None:
    df.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("partcast", description=__doc__, fromfile_prefix_chars="@")
    parser.convert_arg_line_to_args = lambda line: shlex.split(line, comments=True)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    backtest = add_command("backtest", _backtest)
    source_group = backtest.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder with the input tables")
    source_group.add_argument(
        "--jdbc-url", help="read the inputs from this database instead"
    )
    backtest.add_argument("--output", required=True, help="folder for the results")
    backtest.add_argument(
        "--forecaster", type=_resolve_forecaster, help=f"{FORECASTER_HELP} (random)"
    )
    _add_settings(backtest, *SETTINGS)
    backtest.add_argument(
        "--cohort-size", type=int, help="parts to draw (all eligible ones)"
    )
    backtest.add_argument(
        "--pin", nargs="+", action="extend", default=[], help="parts drawn first"
    )
    backtest.add_argument("--label", help="a name for this run in the log")
    _add_database_options(backtest)

    add_command("log", _log).add_argument(
        "folder", help="the output folder of the backtests"
    )

    export = add_command("export", _export)
    export.add_argument("--output", required=True, help="folder for the files")
    reconcile = add_command("reconcile", _reconcile)
    reconcile.add_argument("folder", help="the published folder, such as out/history")
    for command in (export, reconcile):
        command.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        _add_settings(command, "--start", "--cutoff", "--part-type", "--min-movements")
    for command in (backtest, export):
        command.add_argument(
            "--verify",
            action="store_true",
            help="read the export back before publishing it",
        )

    backtests = add_command("backtests", _backtests)
    forecast = add_command("forecast", _forecast)
    refresh = add_command("refresh", _refresh)
    for command in (backtests, forecast, refresh):
        command.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        command.add_argument("--output", required=True, help="folder for the results")
        command.add_argument(
            "--forecaster",
            required=True,
            type=_resolve_forecaster,
            help=FORECASTER_HELP,
        )
    for command in (forecast, refresh):
        _add_settings(command, "--start", "--cutoff", "--part-type", "--min-movements")
    refresh.add_argument("--inbox", help="folder in which delivered text files appear")
    forecast.add_argument(
        "--chunks", type=int, default=4, help="instalments to store (4)"
    )

    recovery = add_command("recover", _recover)
    recovery.add_argument("folder", help="the published folder, such as out/history")

    query = add_command("query", _query)
    query.add_argument("name")
    query.add_argument("--data", required=True, help="folder with the input tables")
    query.add_argument(
        "--output", help="folder for the result and all that the query writes"
    )
    _add_settings(query, *COMMON_SETTINGS)

    add_command("list", _list)

    extract = add_command("extract", _extract)
    extract.add_argument("--jdbc-url", required=True)
    extract.add_argument("--output", required=True, help="folder for the tables")
    extract.add_argument(
        "--daily-totals",
        action="store_true",
        help="let the database total the eligible parts' days on the timeline; copy only those",
    )
    _add_settings(extract, *COMMON_SETTINGS)
    _add_database_options(extract)

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--feed", required=True, help="folder in which new files appear"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the tables and the checkpoint"
    )
    stream.add_argument(
        "--data", help="folder with the forecasts, for verdict and overruns"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", help="keep running, e.g. '5 minutes' (default: catch up, stop)"
    )
    _add_settings(stream, *COMMON_SETTINGS)
    return parser


def _add_settings(parser: ArgumentParser, *names: str) -> None:
    for name in names:
        arg_type, default, help_text = SETTINGS[name]
        parser.add_argument(
            name, type=arg_type, default=default, help=f"{help_text} ({default})"
        )


def _add_database_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "database", f"The password is read from {PASSWORD_ENV_VAR}."
    )
    group.add_argument("--jdbc-user")
    group.add_argument("--movements-table", default=Database.movements_table)
    group.add_argument("--forecasts-table", default=Database.forecasts_table)
    group.add_argument("--connections", type=int, default=Database.connections)
    group.add_argument(
        "--ids-per-statement", type=int, default=Database.ids_per_statement
    )
    group.add_argument(
        "--slice-by", help="SQL for an integer that spreads movement rows evenly"
    )
    group.add_argument(
        "--column",
        nargs=2,
        action="append",
        default=[],
        metavar=("DECLARED", "SOURCE"),
        help="the database's name for a column; may be repeated",
    )
