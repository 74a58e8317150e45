"""Build all or selected models: a full load on an empty target, incremental otherwise."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.catalog import (
    LAYERS,
    MODELS,
    Model,
    get_raw_inputs,
    select_models,
)
from tallyhouse.plans.warehouse import Source, Warehouse
from tallyhouse.quality.checks import CheckReport, CheckResult, run_checks
from tallyhouse.quality.suites import get_checks_for_tables
from tallyhouse.session import build_defaults
from tallyhouse.settings import Settings
from tallyhouse.sources.tables import Layout, MissingTableError, Table

log = logging.getLogger(__name__)

Outcome = TypeVar("Outcome")


@dataclass(frozen=True)
class BuildResult:
    """The target warehouse, rebuilt models and data quality report of a completed build."""

    warehouse: Warehouse
    models: Sequence[Model]
    checks: CheckReport


def build_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None,
    settings: Settings | None = None,
    select: Collection[str] = LAYERS,
    *,
    downstream: bool = False,
    upstream: bool = False,
    full_refresh: bool = False,
) -> BuildResult:
    """Build the warehouse at ``target`` from the raw tables, then run data quality checks.

    Missing tables are fully loaded and existing ones are updated, so the same call handles the
    initial build, the daily run and a restart after a failure. Failed checks are recorded but
    non-blocking; a contract violation or schema drift aborts the build.

    Args:
        source: The raw data directory, or the raw tables themselves.
        target: The warehouse directory, or ``None`` to use a new temporary directory.
        settings: The run time and thresholds.
        select: Models, layers or gold groups to build. Other inputs are read as stored.
        downstream: Also build every model that depends on a selected one.
        upstream: Also build every model that a selected one depends on.
        full_refresh: Fully reload the selected incremental tables, e.g. after a backfill.
    """
    warehouse = Warehouse(spark, target, source, settings)
    models = select_models(select, downstream, upstream)
    publish_models(
        warehouse, models, full_refresh, refresh_lookups=len(models) == len(MODELS)
    )
    report = check_models(warehouse, models)
    store_check_results(warehouse, report.results)
    return BuildResult(warehouse, models, report)


def publish_models(
    warehouse: Warehouse,
    models: Sequence[Model],
    full_refresh: bool = False,
    refresh_lookups: bool = False,
) -> None:
    """Publish the models in dependency order, and raise if any is missing afterwards.

    An existing channel map is kept unless ``refresh_lookups`` is set.
    """
    if "channel_map" in get_raw_inputs(models):
        if refresh_lookups or not warehouse.has("channel_map"):
            refresh_channel_map(warehouse)
    with publisher(warehouse, models, full_refresh) as publish:
        for_each_model(warehouse.spark, models, lambda model, _inputs: publish(model))
    if missing := [model.name for model in models if not warehouse.has(model.name)]:
        raise MissingTableError(
            f"the build left these models unreadable: {', '.join(missing)}"
        )


def check_models(warehouse: Warehouse, models: Sequence[Model]) -> CheckReport:
    """Run the declared checks on the models, and on their raw inputs if a source is configured.

    A view's IDs map one-to-one to its bronze table's, so each ID uniqueness check runs once and
    its result is used for both.
    """
    sources = get_raw_inputs(models) if warehouse.source is not None else []
    tables = [*sources, *(model.name for model in models)]
    checks = get_checks_for_tables(tables, warehouse.settings)
    unique_id_checks = {
        (check.table, check.column): check
        for check in checks
        if check.name == "unique" and check.column.endswith("_id")
    }
    bronze_by_view = {model.name: model.inputs[0] for model in models if model.is_view}
    canonical_checks = {
        check: unique_id_checks.get((bronze_by_view.get(table), column), check)
        for (table, column), check in unique_id_checks.items()
    }

    def check_table(table: str) -> list[CheckResult]:
        table_checks = [
            c for c in checks if c.table == table and canonical_checks.get(c, c) is c
        ]
        return run_checks(warehouse.lean, table_checks)

    with build_defaults(warehouse.spark), ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(warehouse.spark)(check_table), t)
            for t in tables
        ]
    failures = {
        result.check: result.failures
        for future in futures
        for result in future.result()
    }
    results = [
        CheckResult(check, failures[canonical_checks.get(check, check)])
        for check in checks
    ]
    return CheckReport.of_results(warehouse.spark, results)


@contextmanager
def publisher(
    warehouse: Warehouse, models: Sequence[Model], full_refresh: bool = False
) -> Iterator[Callable[[Model], None]]:
    """Yield a function that publishes a model, reusing expensive views until the context exits."""
    selected = {model.name for model in models}
    consumer_counts = Counter(name for model in models for name in model.inputs)
    views_to_cache = [
        view
        for view in MODELS.values()
        if view.is_costly and consumer_counts[view.name] > 1
    ]
    with build_defaults(warehouse.spark), ExitStack() as cached_views:
        for view in views_to_cache:
            if selected.isdisjoint({view.name, *view.prerequisites}):
                cached_views.enter_context(warehouse.computed_once(view.name))

        def publish(model: Model) -> None:
            warehouse.publish(model.name, full_refresh)
            if model in views_to_cache:
                cached_views.enter_context(warehouse.computed_once(model.name))
            log.info("published %s", model.name)

        yield publish


def refresh_channel_map(warehouse: Warehouse) -> None:
    """Copy the raw channel map that the views need, without overwriting a manually loaded one."""
    name = "channel_map"
    is_source_managed = name in warehouse.source and not warehouse.is_loaded_by_hand(
        name
    )
    if is_source_managed or not warehouse.has(name):
        warehouse.store(name, warehouse.source[name])


def for_each_model(
    spark: SparkSession,
    models: Sequence[Model],
    task: Callable[[Model, dict[str, Outcome]], Outcome],
) -> dict[str, Outcome]:
    """Call ``task`` with each model and its upstream results, as soon as those are available.

    Independent models run concurrently and share the Spark cluster. An exception aborts all
    downstream tasks and is re-raised once the remaining models finish.
    """
    futures: dict[str, Future[Outcome]] = {}

    def run_when_ready(model: Model) -> Outcome:
        dependencies = [name for name in model.prerequisites if name in futures]
        return task(model, {name: futures[name].result() for name in dependencies})

    with ThreadPoolExecutor(max_workers=len(MODELS)) as pool:
        for model in models:
            futures[model.name] = pool.submit(
                inheritable_thread_target(spark)(run_when_ready), model
            )
    return {name: future.result() for name, future in futures.items()}


def check_results(warehouse: Warehouse) -> Table:
    """Return the table that stores the check results of every run."""
    path = f"{warehouse.operations_folder}/check_results"
    return Table(warehouse.spark, path, Layout("run_date"))


def store_check_results(warehouse: Warehouse, results_df: DataFrame) -> None:
    """Upsert check results by run time, so a rerun overwrites its earlier results."""
    settings = warehouse.settings
    run_metadata = {
        "run_id": settings.run_id,
        "run_time": settings.run_time,
        "run_date": settings.today,
    }
    check_results(warehouse).merge(
        results_df.withColumns(
            {name: F.lit(value) for name, value in run_metadata.items()}
        ),
        ["run_date", "run_time", "table_name", "column_name", "check_name"],
    )
