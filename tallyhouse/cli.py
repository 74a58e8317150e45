"""Subscription analytics jobs. Exit codes: 1 job failure, 2 usage error, 3 data quality failure."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import queries as analytics_queries
from tallyhouse.dashboards import queries as dashboard_queries
from tallyhouse.learning import queries as learning_queries
from tallyhouse.plans.audit import measure_file_skipping, model_sizes
from tallyhouse.plans.backfill import HISTORIES, backfill_days, backfill_history
from tallyhouse.plans.build import build_warehouse, check_models
from tallyhouse.plans.catalog import LAYERS, MODELS, SELECTORS, Model, select_models
from tallyhouse.plans.deploy import deploy
from tallyhouse.plans.increments import RunOrderError
from tallyhouse.plans.trial import run_trial_build
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality import queries as quality_queries
from tallyhouse.quality import reports
from tallyhouse.quality.checks import ERROR, PASS, CheckReport
from tallyhouse.quality.contracts import ContractError
from tallyhouse.quality.freshness import check_freshness
from tallyhouse.quality.quarantine import screen_sources
from tallyhouse.runlog import queries as runlog_queries
from tallyhouse.runlog.calls import RunContext
from tallyhouse.runlog.steps import SUCCESS
from tallyhouse.runlog.store import InvalidLogError, RunLog
from tallyhouse.session import start_session
from tallyhouse.settings import Settings
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.schemas import LOOKUP_SCHEMAS
from tallyhouse.sources.tables import (
    MissingTableError,
    SchemaDriftError,
    discover_tables,
)
from tallyhouse.streaming.jobs import JOBS
from tallyhouse.streaming.warehouse_feed import refresh_warehouse

Command = Callable[[SparkSession, argparse.Namespace], bool]

QUERIES = {
    name: function
    for module in (
        dashboard_queries,
        analytics_queries,
        learning_queries,
        quality_queries,
        runlog_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

MAX_DISPLAY_ROWS = 200
JOB_BROKE, DATA_IS_FLAWED = 1, 3

# Errors with self-explanatory messages, reported without a traceback.
USER_FACING_ERRORS = (
    AnalysisException,
    ContractError,
    FileExistsError,
    MissingTableError,
    RunOrderError,
    SchemaDriftError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if usage_error := _get_usage_error(args):
        parser.error(usage_error)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(
        args.master, dict(args.conf)
    )
    try:
        return 0 if args.run(spark, args) else DATA_IS_FLAWED
    except USER_FACING_ERRORS as exc:
        print(f"error: {exc}", file=sys.stderr)
        return JOB_BROKE


def _get_usage_error(args: argparse.Namespace) -> str | None:
    """Return an error message if the combination of options is invalid, otherwise None."""
    if args.run is _check and not (args.source or args.warehouse):
        return "check needs --source, --warehouse or both"
    if args.run is _backfill and args.first_day > args.last_day:
        return "the first day is after the last"
    if args.run is _query:
        for name in (
            _get_filters(args).keys() - inspect.signature(QUERIES[args.name]).parameters
        ):
            return f"{args.name} has no filter --{name}"
    return None


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build or update the warehouse and run data quality checks."""
    build = build_warehouse(
        spark,
        args.source,
        args.warehouse,
        _build_settings(args),
        args.select,
        downstream=args.downstream,
        upstream=args.upstream,
        full_refresh=args.full_refresh,
    )
    return _show_findings(build.checks)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Backfill a date range, including late-arriving rows missed by the daily run."""
    date_range = (args.first_day, args.last_day)
    build = backfill_days(
        spark, args.source, args.warehouse, *date_range, _build_settings(args)
    )
    return _show_findings(build.checks)


def _feed(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Stream new files into bronze, refresh the other models and run data quality checks."""
    source = RawTables(spark, args.source)
    warehouse = refresh_warehouse(
        source, args.warehouse, _build_settings(args), args.files_per_batch
    )
    return _show_findings(check_models(warehouse, select_models()))


def _screen(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Quarantine invalid source rows and write the accepted rows as a source for builds."""
    screening = screen_sources(spark, args.source, args.target)
    print(f"worst status before screening: {screening.raw_checks.status}")
    checks_passed = _show_findings(screening.accepted_checks)
    return checks_passed and not (args.strict and screening.raw_checks.status == ERROR)


def _trial(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build changed models in a separate folder, check them and diff them against the warehouse."""
    trial = run_trial_build(
        spark,
        args.source,
        args.changed,
        args.warehouse,
        args.target,
        _build_settings(args),
    )
    print(f"freshness of the sources: {trial.freshness.status}")
    _show(trial.differences())
    return _show_findings(trial.checks)


def _compact(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Compact an incrementally loaded table into full-size, clustered files."""
    table = Warehouse(spark, args.warehouse).table(args.name)
    table.compact(args.rows_per_file)
    _show(measure_file_skipping(table, table.layout.cluster_by[0]))
    return True


def _superseded(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List the folders of superseded table versions for a retention job to remove."""
    for table in discover_tables(spark, args.warehouse):
        for folder in table.superseded():
            print(folder)
    return True


def _backfill_history(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Backfill user and product history from earlier extracts. Run before the first build."""
    warehouse = Warehouse(spark, args.warehouse, args.source, _build_settings(args))
    for name in HISTORIES:
        print(f"{name}: {backfill_history(warehouse, name).count()} versions")
    return True


def _deploy(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build the warehouse, skipping models downstream of failed checks, and log the run."""
    deployment = deploy(
        spark,
        args.source,
        args.warehouse,
        _build_run_context(args),
        _build_settings(args),
    )
    _show(deployment.model_steps())
    return deployment.status == SUCCESS


def _check(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run data quality checks on the raw tables, the stored models or both, without building."""
    if not args.warehouse:
        return _show_findings(reports.source_checks(spark, args.source))
    warehouse = Warehouse(spark, args.warehouse, args.source, _build_settings(args))
    return _show_findings(check_models(warehouse, _get_selected_models(args)))


def _freshness(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check the freshness of the raw tables."""
    return _show_findings(check_freshness(RawTables(spark, args.source), args.run_time))


def _audit(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Show the size of each stored model, and fail if one is missing."""
    warehouse = Warehouse(spark, args.warehouse)
    models = _get_selected_models(args)
    if missing := [model.name for model in models if not warehouse.has(model.name)]:
        print(f"missing: {', '.join(missing)}")
        return False
    _show(model_sizes(warehouse, models))
    return True


def _load_lookup(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Overwrite a lookup table with the contents of a CSV file."""
    _show(Warehouse(spark, args.warehouse).load_lookup(args.name, args.csv))
    return True


def _log_run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load JSON result files into the run log and validate the latest run."""
    run_log = RunLog(spark, Warehouse(spark, args.warehouse).operations_folder)
    jobs = (
        RawTables(spark, args.jobs_from)["warehouse_jobs"] if args.jobs_from else None
    )
    rejected_count = run_log.record_files(
        args.results, _build_run_context(args), args.exit_code, jobs
    )
    try:
        latest_run = run_log.validate()
    except InvalidLogError as exc:
        print(exc)
        return False
    print(f"latest run {latest_run['invocation_id']}: {latest_run['run_status']}")
    return rejected_count == 0


def _stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a streaming job indefinitely or until all available data is processed."""
    streams_dir = f"{args.warehouse}/streams"
    job = JOBS[args.name](
        RawTables(spark, args.source), streams_dir, _build_settings(args)
    )
    job.start(args.every, args.files_per_batch).awaitTermination()
    return True


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Show or save a dashboard table, an analysis or the results of a check suite."""
    query = getattr(reports, args.name, QUERIES[args.name])
    available_kwargs = {
        "settings": _build_settings(args),
        "checked_at": args.run_time,
        **_get_filters(args),
    }
    kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(query).parameters
        if name in available_kwargs
    }
    result = query(spark, args.folder, **kwargs)
    report = result if isinstance(result, CheckReport) else CheckReport(result, PASS)
    df = report.results
    _show_or_save(df if args.output else df.orderBy(*df.columns), args.output)
    return report.status != ERROR


def _get_filters(args: argparse.Namespace) -> dict[str, str]:
    filters = {"segment": args.segment, "category": args.category}
    return {name: value for name, value in filters.items() if value is not None}


def _sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a Spark SQL statement against the warehouse models and show or save the result."""
    Warehouse(spark, args.warehouse, settings=_build_settings(args)).register_views()
    return _show_or_save(spark.sql(args.statement), args.output)


def _show_or_save(df: DataFrame, output_path: str | None) -> bool:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)
    return True


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_findings(report: CheckReport) -> bool:
    _show(report.results.filter(report.results["status"] != PASS))
    print(f"worst status: {report.status}")
    return report.status != ERROR


def _get_selected_models(args: argparse.Namespace) -> list[Model]:
    return select_models(args.select, args.downstream, args.upstream)


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(run_time=args.run_time, lookback_days=args.lookback_days)


def _build_run_context(args: argparse.Namespace) -> RunContext:
    return RunContext(
        args.project, args.target_name, args.ci_run_id, args.commit, args.git_ref
    )


def _instant(text: str) -> datetime:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(f"{text!r} is not an ISO 8601 time") from None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda text: text.split("=", 1),
        metavar="K=V",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parent_parsers = _build_parent_parsers()

    def add_command(
        name: str, handler: Command, *groups: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=[parent_parsers[g] for g in groups], help=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    build = add_command("build", _build, "source", "warehouse", "clock", "selection")
    build.add_argument(
        "--full-refresh", action="store_true", help="reload incremental tables"
    )
    backfill = add_command("backfill", _backfill, "source", "warehouse", "clock")
    backfill.add_argument("first_day", type=date.fromisoformat)
    backfill.add_argument("last_day", type=date.fromisoformat)
    add_command("backfill-history", _backfill_history, "source", "warehouse", "clock")
    add_command("deploy", _deploy, "source", "warehouse", "clock", "origin")
    add_command("feed", _feed, "source", "warehouse", "clock").add_argument(
        "--files-per-batch", type=int
    )

    trial = add_command("trial", _trial, "source", "warehouse", "clock")
    trial.add_argument("changed", nargs="+", choices=MODELS, metavar="MODEL")
    trial.add_argument("--target", help="where to build; by default a scratch folder")

    screen = add_command("screen", _screen, "source")
    screen.add_argument(
        "target", help="the folder for the accepted and the quarantined rows"
    )
    screen.add_argument(
        "--strict", action="store_true", help="fail on errors in the raw rows too"
    )

    check = add_command("check", _check, "clock", "selection")
    check.add_argument("--source", help="the folder of raw tables")
    check.add_argument("--warehouse", help="the warehouse's folder")
    add_command("freshness", _freshness, "source", "clock")
    add_command("audit", _audit, "warehouse", "selection")
    add_command("superseded", _superseded, "warehouse")

    compact = add_command("compact", _compact, "warehouse")
    compact.add_argument(
        "name", choices=[name for name in MODELS if MODELS[name].increment]
    )
    compact.add_argument("--rows-per-file", type=int, default=5_000_000)

    load_lookup = add_command("load-lookup", _load_lookup, "warehouse")
    load_lookup.add_argument("name", choices=LOOKUP_SCHEMAS)
    load_lookup.add_argument("csv")

    log_run = add_command("log-run", _log_run, "warehouse", "origin")
    log_run.add_argument("results", help="a result file, or a folder of them")
    log_run.add_argument("--exit-code", type=int, default=0)
    log_run.add_argument(
        "--jobs-from", help="a raw folder with the warehouse_jobs table"
    )

    stream = add_command("stream", _stream, "source", "warehouse", "clock")
    stream.add_argument("name", choices=JOBS)
    stream.add_argument("--every", help='a trigger interval such as "1 minute"')
    stream.add_argument("--files-per-batch", type=int)

    query = add_command("query", _query, "clock", "output")
    query.add_argument("name", choices=sorted(QUERIES))
    query.add_argument("folder", help="a warehouse, or a folder of raw tables")
    query.add_argument(
        "--segment", help="a customer segment, for a dashboard with that filter"
    )
    query.add_argument(
        "--category", help="a product category, for a dashboard with that filter"
    )

    add_command("sql", _sql, "warehouse", "clock", "output").add_argument("statement")
    return parser


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    """Build parent parsers for the options shared across commands, keyed by group name."""
    parsers = defaultdict(lambda: argparse.ArgumentParser(add_help=False))
    parsers["source"].add_argument(
        "--source", required=True, help="the folder of raw tables"
    )
    parsers["warehouse"].add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    parsers["output"].add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )

    time_parser = parsers["clock"]
    time_parser.add_argument(
        "--run-time", type=_instant, default=datetime.now(UTC), help="default: now"
    )
    time_parser.add_argument(
        "--lookback-days", type=int, default=Settings.lookback_days
    )

    selection_parser = parsers["selection"]
    selection_parser.add_argument(
        "--select", nargs="+", choices=SELECTORS, default=LAYERS, metavar="NAME"
    )
    selection_parser.add_argument(
        "--downstream", action="store_true", help="and all that read them"
    )
    selection_parser.add_argument(
        "--upstream", action="store_true", help="and all that they read"
    )

    context_parser = parsers["origin"]
    context_parser.add_argument("--project", default=RunContext.project_id)
    context_parser.add_argument("--target-name", default=RunContext.target_name)
    for option in ("--ci-run-id", "--commit", "--git-ref"):
        context_parser.add_argument(option)
    return dict(parsers)
