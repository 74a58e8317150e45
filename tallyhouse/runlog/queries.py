"""Standalone run log queries over a folder's ``build_runs`` and ``warehouse_jobs`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.runlog.calls import get_latest_calls, get_rejected_calls
from tallyhouse.runlog.steps import (
    BYTE_UNITS,
    STEP_COLUMNS,
    cost_by_model,
    parse_run_steps,
    summarise_runs,
    with_job_costs,
    with_run_context,
)
from tallyhouse.runlog.store import LOGGED_ON, RunLog, validate_calls
from tallyhouse.session import reliable_checkpoint
from tallyhouse.sources.raw import RawTables


def run_log_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the steps from each build's latest valid logging call."""
    calls, _ = validate_calls(RawTables(spark, folder)["build_runs"])
    return parse_run_steps(calls).select(*STEP_COLUMNS)


def run_log_rejected_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return calls with malformed result JSON so that their builds can be logged again."""
    return get_rejected_calls(RawTables(spark, folder)["build_runs"])


def run_log_step_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Log all builds and return the job state and bytes processed for each stored step."""
    byte_cols = [f"bytes_consumed_{unit}" for unit in ("bytes", *BYTE_UNITS)]
    step_cols = ("invocation_id", "step_index", "model_name", "status")
    job_cols = ("job_id", "job_state", "job_result")
    return (
        _build_run_log(spark, folder)
        .steps.read()
        .select(*step_cols, *job_cols, *byte_cols)
    )


def run_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Log all builds and return their stored summaries."""
    return _build_run_log(spark, folder).summaries.read().drop("log_id", LOGGED_ON)


def run_cost_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return bytes processed and execution time per model, month and target.

    If ``folder`` is a warehouse with a run log, use its stored steps instead of the raw tables.
    """
    steps_table = RunLog(spark, Warehouse(spark, folder).operations_folder).steps
    if steps_table.exists():
        return cost_by_model(steps_table.read())
    raw = RawTables(spark, folder)
    calls = reliable_checkpoint(get_latest_calls(raw["build_runs"]))
    steps = with_job_costs(parse_run_steps(calls), raw["warehouse_jobs"])
    return cost_by_model(with_run_context(steps, summarise_runs(calls, steps)))


def _build_run_log(spark: SparkSession, folder: str) -> RunLog:
    raw = RawTables(spark, folder)
    run_log = RunLog(spark)
    run_log.record(raw["build_runs"], raw["warehouse_jobs"])
    return run_log
