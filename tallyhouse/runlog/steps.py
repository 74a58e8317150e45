"""Transform logging calls into steps, step costs and run summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_month
from tallyhouse.functions.parsing import finite_number, is_number, iso_time
from tallyhouse.operators.joins import lookup, spread_join
from tallyhouse.operators.ranking import rank_descending, with_ranks

SUCCESS, FAILURE = "success", "failure"
SUCCESS_STATUSES = (SUCCESS, "pass")

# Maps each unit's column suffix to its size in bytes.
BYTE_UNITS = {"mb": 1024**2, "gb": 1024**3, "tb": 1024**4}

# Nested fields are kept as JSON strings and parsed separately, so a type mismatch affects only
# that field. For duplicate JSON keys, the last value is used.
STEP_SCHEMA = """
    unique_id STRING, status STRING, message STRING, execution_time VARIANT, config STRING,
    timing STRING, adapter_response STRING
"""
RESPONSE_SCHEMA = """
    job_id VARIANT, jobId VARIANT, state VARIANT, bytes_processed VARIANT, bytesProcessed VARIANT
"""
TIMING_SCHEMA = "started_at STRING, completed_at STRING"

STEP_COLUMNS = (
    "invocation_id",
    "step_index",
    "log_id",
    "model_unique_id",
    "resource_type",
    "model_name",
    "status",
    "materialization",
    "error_message",
    "node_started_at",
    "node_completed_at",
    "execution_time_seconds",
)
CODE_VERSION_COLUMNS = ("ci_run_id", "commit_sha", "git_ref")

_NON_ZERO_INTEGER = r"^\s*[+-]?0*[1-9]\d*\s*$"


def parse_run_steps(calls: DataFrame) -> DataFrame:
    """Explode accepted calls into one row per step, with job metrics from its adapter response."""
    entries = calls.select(
        "invocation_id",
        "log_id",
        "project_id",
        F.posexplode("results").alias("index", "entry"),
    ).select("*", F.inline(F.array(F.from_json("entry", STEP_SCHEMA))))
    phases = F.from_json("timing", "ARRAY<STRING>")
    nested_fields = F.struct(
        F.transform(phases, lambda phase: F.from_json(phase, TIMING_SCHEMA)).alias(
            "phases"
        ),
        F.from_json("adapter_response", RESPONSE_SCHEMA).alias("response"),
    )
    entries = entries.select("*", F.inline(F.array(nested_fields)))

    unique_id = F.coalesce("unique_id", F.lit(""))
    resource_type = F.when(
        unique_id.contains("."), F.substring_index(unique_id, ".", 1)
    )
    model_name = F.when(unique_id != "", F.substring_index(unique_id, ".", -1))
    status = F.coalesce("status", F.lit("unknown"))
    seconds = F.col("execution_time").try_cast("string")
    job_ids = [
        F.nullif(_get_response_field(key, "string"), F.lit(""))
        for key in ("job_id", "jobId")
    ]
    byte_counts = [
        _parse_reported_bytes(key) for key in ("bytes_processed", "bytesProcessed")
    ]
    return entries.select(
        "invocation_id",
        F.col("index").cast("long").alias("step_index"),
        "log_id",
        unique_id.alias("model_unique_id"),
        resource_type.otherwise("unknown").alias("resource_type"),
        model_name.otherwise("unknown").alias("model_name"),
        status.alias("status"),
        F.from_json("config", "materialized STRING")["materialized"].alias(
            "materialization"
        ),
        F.col("message").alias("error_message"),
        F.array_min(F.transform("phases.started_at", iso_time)).alias(
            "node_started_at"
        ),
        F.array_max(F.transform("phases.completed_at", iso_time)).alias(
            "node_completed_at"
        ),
        F.when(is_number(seconds), finite_number(seconds))
        .otherwise(0.0)
        .alias("execution_time_seconds"),
        "project_id",
        F.coalesce(*job_ids, F.lit("")).alias("job_id"),
        _get_response_field("state", "string").alias("job_state"),
        F.when(status.isin(*SUCCESS_STATUSES), SUCCESS)
        .otherwise(status)
        .alias("job_result"),
        F.coalesce(*byte_counts, F.lit(0)).alias("bytes_consumed_bytes"),
    )


def with_job_costs(steps: DataFrame, jobs: DataFrame | None) -> DataFrame:
    """Override step metrics with any matching warehouse job record and add MB/GB/TB columns."""
    if jobs is not None:
        metrics = ("job_state", "job_result", "bytes_consumed_bytes")
        join_key = F.when(
            F.col("job_id") != "", F.to_json(F.array("project_id", "job_id"))
        )
        result = F.when(F.isnull("error_result"), SUCCESS).otherwise(
            F.col("error_result.reason")
        )
        job_record = F.struct(
            F.col("state").alias("job_state"),
            result.alias("job_result"),
            F.coalesce("total_bytes_processed", F.lit(0)).alias("bytes_consumed_bytes"),
        )
        job_records = jobs.select(join_key.alias("_job"), job_record.alias("_record"))
        joined = spread_join(
            steps.withColumn("_job", join_key),
            job_records,
            "_job",
            spread_by="invocation_id",
        )
        merged = F.coalesce("_record", F.struct(*metrics))
        steps = joined.withColumns({name: merged[name] for name in metrics}).drop(
            "_job", "_record"
        )
    return steps.select("*", *_convert_byte_units("bytes_consumed"))


def summarise_runs(calls: DataFrame, steps: DataFrame) -> DataFrame:
    """Return timestamps, status, step counts and bytes for each call, even if it has no steps.

    A run fails if it has a non-zero exit code or any step status outside ``SUCCESS_STATUSES``,
    including a warning.
    """
    is_success = F.col("status").isin(*SUCCESS_STATUSES)
    totals = steps.groupBy("invocation_id").agg(
        F.min("node_started_at").alias("first_start"),
        F.max("node_completed_at").alias("last_end"),
        F.count("*").alias("total_steps"),
        F.count_if(is_success).alias("success_steps"),
        F.count_if(~is_success).alias("failed_steps"),
        F.sum("bytes_consumed_bytes").alias("total_bytes_consumed_bytes"),
    )
    counters = [
        "total_steps",
        "success_steps",
        "failed_steps",
        "total_bytes_consumed_bytes",
    ]
    has_failed = (F.col("failed_steps") > 0) | F.col("exit_code").rlike(
        _NON_ZERO_INTEGER
    )
    runs = calls.join(totals, "invocation_id", "left").fillna(0, counters)
    return runs.select(
        "invocation_id",
        "target_name",
        "project_id",
        F.coalesce(iso_time("run_started_at"), "first_start", "logged_at").alias(
            "run_started_at"
        ),
        F.coalesce(iso_time("run_completed_at"), "last_end", "logged_at").alias(
            "run_completed_at"
        ),
        F.when(has_failed, FAILURE).otherwise(SUCCESS).alias("run_status"),
        *counters,
        *_convert_byte_units("total_bytes_consumed"),
        *CODE_VERSION_COLUMNS,
        F.col("logged_at").alias("inserted_at"),
        "log_id",
    )


def with_run_context(steps: DataFrame, summaries: DataFrame) -> DataFrame:
    """Enrich each step with its run's target, timestamps and code version."""
    time_cols = ("run_started_at", "run_completed_at", "inserted_at")
    context = summaries.select(
        "invocation_id", "target_name", *time_cols, *CODE_VERSION_COLUMNS
    )
    return lookup(steps, context, "invocation_id")


def cost_by_model(steps: DataFrame) -> DataFrame:
    """Aggregate executions, bytes and runtime by model, ranked by bytes per month and target."""
    costs = (
        steps.filter(F.col("resource_type") == "model")
        .groupBy(
            utc_month("run_started_at").alias("run_month"), "target_name", "model_name"
        )
        .agg(
            F.count("*").alias("executions"),
            F.count_if(~F.col("status").isin(*SUCCESS_STATUSES)).alias(
                "failed_executions"
            ),
            F.sum("bytes_consumed_bytes").alias("total_bytes"),
            F.sum("execution_time_seconds").alias("total_seconds"),
            F.max("execution_time_seconds").alias("max_seconds"),
        )
    )
    bytes_rank = rank_descending("total_bytes", within=("run_month", "target_name"))
    return with_ranks(costs, {"bytes_rank": bytes_rank})


def _get_response_field(key: str, data_type: str) -> Column:
    return F.col("response")[key].try_cast(data_type)


def _parse_reported_bytes(key: str) -> Column:
    """Parse the response's byte count at ``key``: null if empty or numeric 0, 0 if unparseable."""
    is_string = F.schema_of_variant(_get_response_field(key, "variant")) == "STRING"
    has_value = F.when(is_string, _get_response_field(key, "string") != "").otherwise(
        _get_response_field(key, "double") != 0
    )
    return F.when(has_value, F.coalesce(_get_response_field(key, "bigint"), F.lit(0)))


def _convert_byte_units(prefix: str) -> list[Column]:
    byte_count = F.col(f"{prefix}_bytes")
    return [
        (byte_count / size).alias(f"{prefix}_{unit}")
        for unit, size in BYTE_UNITS.items()
    ]
