"""The production deploy: a build in which failed checks block downstream models.

The run is written to the run log regardless of the build's outcome, and the log is then validated.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.build import for_each_model, publisher, refresh_channel_map
from tallyhouse.plans.catalog import MODELS, Model, get_raw_inputs, select_models
from tallyhouse.plans.warehouse import Source, Warehouse
from tallyhouse.quality.checks import ERROR, PASS, WARN, Check, run_checks
from tallyhouse.quality.suites import get_checks_for_tables
from tallyhouse.runlog.calls import RunContext, get_accepted_calls, build_logging_call
from tallyhouse.runlog.steps import SUCCESS
from tallyhouse.runlog.store import RunLog
from tallyhouse.settings import Settings
from tallyhouse.sources.files import get_stored_bytes

log = logging.getLogger(__name__)

# In the run log, "fail" means an error-severity check found rows; "error" means a step raised.
FAIL, BROKE, SKIPPED = "fail", "error", "skipped"
_STEP_STATUS = {PASS: PASS, WARN: WARN, ERROR: FAIL}


@dataclass(frozen=True)
class StepResult:
    """The result of one model or check in a deploy. The third part of a check's ID is its table.

    ``bytes_read`` is the stored size of the step's input tables, before file skipping or column
    pruning.
    """

    unique_id: str
    materialization: str
    status: str
    message: str | None = None
    seconds: float = 0.0
    bytes_read: int = 0
    completed_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    @property
    def holds_back(self) -> bool:
        """Whether this step blocks downstream models."""
        return self.status in (FAIL, BROKE, SKIPPED)

    def as_result(self) -> dict[str, object]:
        """Serialize the step as an entry in a run results file."""
        started_at = self.completed_at - timedelta(seconds=self.seconds)
        timestamps = {"started_at": started_at, "completed_at": self.completed_at}
        return {
            "unique_id": self.unique_id,
            "status": self.status,
            "message": self.message,
            "execution_time": self.seconds,
            "adapter_response": {"bytes_processed": self.bytes_read},
            "config": {"materialized": self.materialization},
            "timing": [
                {name: timestamp.isoformat() for name, timestamp in timestamps.items()}
            ],
        }


@dataclass(frozen=True)
class DeployResult:
    """The result of a logged deploy. Success requires every model to build and check to pass."""

    invocation_id: str
    status: str
    bytes_read: int
    warehouse: Warehouse
    run_log: RunLog

    def model_steps(self) -> DataFrame:
        """Return this deploy's logged model steps, each with its cost and failed check count."""
        is_current_run = F.col("invocation_id") == self.invocation_id
        steps_df = self.run_log.steps.read().filter(is_current_run)
        failures_df = (
            steps_df.filter(F.col("resource_type") == "test")
            .groupBy(
                F.split_part("model_unique_id", F.lit("."), F.lit(3)).alias(
                    "model_name"
                )
            )
            .agg(F.count_if(F.col("status").isin(WARN, FAIL)).alias("failed_checks"))
        )
        failed_checks = F.when(
            F.col("status") != SKIPPED, F.coalesce("failed_checks", F.lit(0))
        )
        return (
            steps_df.filter(F.col("resource_type") == "model")
            .join(failures_df, "model_name", "left")
            .select(
                "invocation_id",
                "model_name",
                "status",
                failed_checks.alias("failed_checks"),
                F.lit(self.status).alias("run_status"),
                "execution_time_seconds",
                "bytes_consumed_bytes",
            )
        )


def deploy(
    spark: SparkSession,
    source: Source,
    target: str | None,
    context: RunContext,
    settings: Settings | None = None,
) -> DeployResult:
    """Build every model whose sources and upstream models pass their checks, and log the run.

    Warnings are non-blocking, a model that fails its own checks is not rolled back, and skipped
    tables are left unchanged. A retry with the same CI run ID and commit replaces its earlier log
    rows.
    """
    started_at = datetime.now(UTC)
    warehouse = Warehouse(spark, target, source, settings)
    steps = _run_gated_build(warehouse)

    run_log = RunLog(spark, warehouse.operations_folder)
    # Without an explicit invocation ID, the log derives one from the CI run, so retries share it.
    metadata = {} if context.ci_run_id else {"invocation_id": warehouse.settings.run_id}
    results_json = json.dumps(
        {"metadata": metadata, "results": [step.as_result() for step in steps]}
    )
    exit_code = int(any(step.holds_back for step in steps))
    call_df = build_logging_call(spark, context, results_json, started_at, exit_code)
    (invocation_id,) = get_accepted_calls(call_df).select("invocation_id").first()
    run_log.record(call_df, force=True)
    run = run_log.validate(invocation_id)
    return DeployResult(
        invocation_id,
        run.run_status,
        run.total_bytes_consumed_bytes,
        warehouse,
        run_log,
    )


def _run_gated_build(warehouse: Warehouse) -> list[StepResult]:
    models = select_models()
    seed_step = _run_step(
        "seed.tallyhouse.channel_map", "seed", refresh_channel_map, warehouse
    )
    with publisher(warehouse, models) as publish:
        steps_by_model = for_each_model(
            warehouse.spark, models, partial(_build_gated_model, warehouse, publish)
        )
    steps = [step for model_steps in steps_by_model.values() for step in model_steps]
    return [seed_step, *steps] if seed_step.holds_back else steps


def _build_gated_model(
    warehouse: Warehouse,
    publish: Callable[[Model], None],
    model: Model,
    upstream: dict[str, list[StepResult]],
) -> list[StepResult]:
    """Check a model's sources, then publish and check it unless an earlier step blocks it."""
    source_checks = _run_check_steps(warehouse, get_raw_inputs([model]))
    gating_steps = [
        *source_checks,
        *(step for steps in upstream.values() for step in steps),
    ]
    unique_id = f"model.tallyhouse.{model.name}"
    materialization = (
        "view" if model.is_view else "incremental" if model.increment else "table"
    )
    if any(step.holds_back for step in gating_steps):
        step = StepResult(unique_id, materialization, SKIPPED)
    else:
        step = _run_step(unique_id, materialization, publish, model)
    if step.status == SUCCESS and not model.is_view:
        step = replace(step, bytes_read=_get_input_bytes(warehouse, model.inputs))
    return [
        *source_checks,
        step,
        *_run_check_steps(warehouse, [model.name], skip=step.holds_back),
    ]


def _get_input_bytes(warehouse: Warehouse, tables: Collection[str]) -> int:
    """Sum the stored sizes of the distinct tables, resolving views to their input tables."""
    views = {name for name in tables if name in MODELS and MODELS[name].is_view}
    stored_tables = set(tables).union(*(MODELS[view].inputs for view in views)) - views
    return sum(get_stored_bytes(warehouse[name]) for name in stored_tables)


def _run_step(
    unique_id: str, materialization: str, action: Callable[..., object], *args: object
) -> StepResult:
    """Run and time an action, capturing any exception as a result so the run is still logged."""
    start = time.monotonic()
    try:
        action(*args)
    except Exception as error:
        log.exception("%s failed", unique_id)
        return StepResult(
            unique_id, materialization, BROKE, str(error), time.monotonic() - start
        )
    return StepResult(
        unique_id, materialization, SUCCESS, seconds=time.monotonic() - start
    )


def _run_check_steps(
    warehouse: Warehouse, tables: Collection[str], skip: bool = False
) -> list[StepResult]:
    """Run the tables' checks as one job and return a step per check, splitting the cost evenly."""
    checks = get_checks_for_tables(tables, warehouse.settings)
    if skip or not checks:
        return [_make_check_step(check, SKIPPED) for check in checks]
    start = time.monotonic()
    try:
        results = run_checks(warehouse.lean, checks)
    except Exception as error:
        log.exception("the checks on %s could not run", ", ".join(tables))
        return [_make_check_step(check, BROKE, str(error)) for check in checks]
    seconds_per_check = (time.monotonic() - start) / len(checks)
    bytes_per_check, remainder = divmod(
        _get_input_bytes(warehouse, tables), len(checks)
    )
    steps = [
        _make_check_step(
            result.check, _STEP_STATUS[result.status], f"{result.failures} failures"
        )
        for result in results
    ]
    return [
        replace(
            step,
            seconds=seconds_per_check,
            bytes_read=bytes_per_check + (index < remainder),
        )
        for index, step in enumerate(steps)
    ]


def _make_check_step(
    check: Check, status: str, message: str | None = None
) -> StepResult:
    unique_id = f"test.tallyhouse.{check.table}.{check.name}_{check.column}"
    return StepResult(unique_id, "test", status, message)
