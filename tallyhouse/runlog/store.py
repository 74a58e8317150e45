"""Store and reconcile the run log's step and summary tables."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.runlog.calls import (
    CALL_ORDER,
    RunContext,
    read_calls_from_files,
    get_latest_calls,
    build_logging_call,
    get_rejected_calls,
)
from tallyhouse.runlog.steps import (
    BYTE_UNITS,
    parse_run_steps,
    summarise_runs,
    with_job_costs,
    with_run_context,
)
from tallyhouse.session import reliable_checkpoint, new_scratch_dir
from tallyhouse.sources.files import Location
from tallyhouse.sources.tables import Layout, Table

log = logging.getLogger(__name__)

LOGGED_ON = "logged_on"
UNIT_TOLERANCE = 1e-9


class InvalidLogError(RuntimeError):
    """Raised when the run log is missing or empty, or a run is missing or fails reconciliation."""


def validate_calls(calls: DataFrame) -> tuple[DataFrame, int]:
    """Return each build's latest valid call and the rejected count, warning on any rejections."""
    rejected = reliable_checkpoint(get_rejected_calls(calls).select(*CALL_ORDER))
    count, latest_ts = rejected.agg(F.count("*"), F.max("logged_at")).first()
    if count:
        log.warning(
            "rejected %d calls with unreadable results, the last at %s",
            count,
            latest_ts,
        )
    return get_latest_calls(calls, rejected), count


def build_log_rows(
    calls: DataFrame, jobs: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return step and summary rows from ``calls``, which must have one accepted call per build."""
    calls = reliable_checkpoint(calls)
    steps = reliable_checkpoint(with_job_costs(parse_run_steps(calls), jobs))
    summaries = reliable_checkpoint(summarise_runs(calls, steps))
    log_date = utc_date("inserted_at").alias(LOGGED_ON)
    return with_run_context(steps, summaries).select("*", log_date), summaries.select(
        "*", log_date
    )


def reconcile(summaries: DataFrame, steps: DataFrame) -> DataFrame:
    """Check each run's total bytes against the sum of its steps and verify the unit conversions.

    A run without steps fails because there is nothing to reconcile against.
    """
    total_bytes = F.col("total_bytes_consumed_bytes")
    unit_errors = [
        F.abs(F.col(f"total_bytes_consumed_{unit}") - total_bytes / size)
        for unit, size in BYTE_UNITS.items()
    ]
    units_ok = F.forall(F.array(*unit_errors), lambda error: error <= UNIT_TOLERANCE)
    bytes_diff = F.abs(total_bytes - F.col("step_bytes"))
    sort_key = F.struct("inserted_at", "log_id")
    step_bytes = steps.groupBy("invocation_id").agg(
        F.sum("bytes_consumed_bytes").alias("step_bytes")
    )
    return summaries.join(step_bytes, "invocation_id", "left").select(
        "invocation_id",
        "total_steps",
        total_bytes,
        "step_bytes",
        bytes_diff.alias("bytes_diff"),
        units_ok.eqNullSafe(True).alias("units_ok"),
        (units_ok & (bytes_diff == 0)).eqNullSafe(True).alias("passed"),
        (sort_key == summaries.agg(F.max(sort_key)).scalar()).alias("is_latest"),
    )


class RunLog:
    """Step and summary tables, partitioned by log date, in ``root`` or a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        root = root or new_scratch_dir(spark)
        self.steps = Table(
            spark,
            f"{root}/run_steps",
            Layout(LOGGED_ON, ("invocation_id", "status", "model_name")),
        )
        self.summaries = Table(
            spark,
            f"{root}/run_summaries",
            Layout(LOGGED_ON, ("invocation_id", "run_status")),
        )

    def record(
        self, calls: DataFrame, jobs: DataFrame | None = None, force: bool = False
    ) -> int:
        """Upsert calls into the log, creating the tables if needed, and return the rejected count.

        A call replaces all stored rows for its build unless a later call is already stored.
        Summaries are written last, so an interrupted write can be retried with the same calls.

        Args:
            calls: Rows with the ``build_runs`` schema, e.g. from ``read_calls_from_files``.
            jobs: The warehouse's job history, if available.
            force: Overwrite stored calls even if they have a later timestamp, e.g. from clock skew.
        """
        latest, rejected_count = validate_calls(calls)
        steps, summaries = build_log_rows(
            latest if force else self._not_superseded(latest), jobs
        )
        # Take the keys from the summaries so that a retry without steps still deletes stale steps.
        self.steps.merge(steps, ["invocation_id"], replaced_keys=summaries)
        self.summaries.merge(summaries, ["invocation_id"])
        return rejected_count

    def record_files(
        self,
        path: str,
        context: RunContext,
        exit_code: int = 0,
        jobs: DataFrame | None = None,
    ) -> int:
        """Log a result file, or all result files under a directory, and return the rejected count.

        A build that crashed before writing its result file is logged as a run without steps.
        """
        if Location(self.spark, path).exists():
            return self.record(
                read_calls_from_files(self.spark, path, context, exit_code), jobs
            )
        return self.record(
            build_logging_call(self.spark, context, None, datetime.now(UTC), exit_code)
        )

    def reconciliation(self) -> DataFrame:
        """Return the reconciliation result for every stored run."""
        if missing := [
            table.path for table in (self.steps, self.summaries) if not table.exists()
        ]:
            raise InvalidLogError(f"missing log tables: {', '.join(missing)}")
        return reconcile(self.summaries.read(), self.steps.read())

    def validate(self, invocation_id: str | None = None) -> Row:
        """Return a run's summary (default: latest); raise if it is missing or doesn't reconcile."""
        results = self.reconciliation()
        summaries = self.summaries.read()
        if invocation_id is not None:
            summaries = summaries.filter(F.col("invocation_id") == invocation_id)
        run = summaries.orderBy(F.desc("inserted_at"), F.desc("log_id")).first()
        if run is None:
            reason = "is empty" if invocation_id is None else f"lacks {invocation_id}"
            raise InvalidLogError(f"the run log {reason}")
        result = results.filter(F.col("invocation_id") == run["invocation_id"]).first()
        if not result["passed"]:
            raise InvalidLogError(f"the run does not add up: {result.asDict()}")
        return run

    def _not_superseded(self, calls: DataFrame) -> DataFrame:
        if not self.summaries.exists():
            return calls
        self.summaries.recover()
        stored = self.summaries.read().select(
            F.col("invocation_id").alias("stored_id"),
            F.struct(F.col("inserted_at").alias("logged_at"), "log_id").alias(
                "stored_call"
            ),
        )
        is_superseded = (F.col("invocation_id") == F.col("stored_id")) & (
            F.col("stored_call") > F.struct(*CALL_ORDER)
        )
        return calls.join(stored, is_superseded, "left_anti")
