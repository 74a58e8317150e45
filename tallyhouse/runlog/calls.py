"""Read, validate and deduplicate the logging calls that record each build."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.latest import get_latest_per_key
from tallyhouse.sources.schemas import RAW_SCHEMAS

# Keep nested values as JSON strings so that a malformed one does not affect parsing of the rest.
RESULT_FILE_SCHEMA = "metadata STRING, results ARRAY<STRING>"
CALL_ORDER = ("logged_at", "log_id")

# A build with no invocation ID gets one derived from its CI run ID and short commit hash.
FALLBACK_ID_PREFIX = "github"
SHORT_HASH_LENGTH = 8


@dataclass(frozen=True)
class RunContext:
    """The environment and code version of a build."""

    project_id: str = "local"
    target_name: str = "prod"
    ci_run_id: str | None = None
    commit_sha: str | None = None
    git_ref: str | None = None


def build_logging_call(
    spark: SparkSession,
    context: RunContext,
    run_results: str | None,
    started_at: datetime,
    exit_code: int,
) -> DataFrame:
    """Create a single-row logging call for a build that has just finished."""
    now = datetime.now(UTC)
    columns = {
        "log_id": F.unix_micros(F.lit(now)),
        "logged_at": F.lit(now),
        "run_started_at": F.lit(started_at.isoformat()),
        "run_completed_at": F.lit(now.isoformat()),
        "exit_code": F.lit(exit_code),
        "run_results": F.lit(run_results),
    }
    return _to_call_schema(spark.range(1, numPartitions=1), context, columns)


def read_calls_from_files(
    spark: SparkSession,
    path: str,
    context: RunContext = RunContext(),
    exit_code: int = 0,
) -> DataFrame:
    """Read one call per JSON result file at ``path``, searching directories recursively.

    Files are read whole to support multiline JSON. ``logged_at`` is the file modification time.
    """
    files = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    columns = {
        "log_id": F.xxhash64("_metadata.file_path"),
        "logged_at": F.col("_metadata.file_modification_time"),
        "exit_code": F.lit(exit_code),
        "run_results": F.col("value"),
    }
    return _to_call_schema(files, context, columns)


def get_rejected_calls(calls: DataFrame) -> DataFrame:
    """Return calls whose ``run_results`` is not a single valid JSON object, e.g. if truncated."""
    return calls.filter(~_is_parseable())


def get_accepted_calls(
    calls: DataFrame, rejected: DataFrame | None = None
) -> DataFrame:
    """Return the valid calls with their ``invocation_id`` and parsed ``results`` array.

    A call without a result file is accepted and has no steps. Pass precomputed ``rejected`` calls
    to avoid validating the JSON again.
    """
    if rejected is None:
        valid = calls.filter(_is_parseable())
    else:
        valid = calls.join(
            broadcast_if_small(rejected.select("log_id")), "log_id", "left_anti"
        )
    parsed = valid.select(
        "*", F.inline(F.array(F.from_json("run_results", RESULT_FILE_SCHEMA)))
    )

    raw_id = F.nullif(
        F.from_json("metadata", "invocation_id STRING")["invocation_id"], F.lit("")
    )
    id_parts = (F.col("ci_run_id"), F.substring("commit_sha", 1, SHORT_HASH_LENGTH))
    fallback_id = F.concat_ws(
        "-",
        F.lit(FALLBACK_ID_PREFIX),
        *[F.coalesce(part, F.lit("")) for part in id_parts],
    )
    calls_with_id = parsed.withColumn("invocation_id", F.coalesce(raw_id, fallback_id))
    return calls_with_id.drop("run_results", "metadata")


def get_latest_calls(calls: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Return the latest accepted call for each build, so retries supersede earlier calls."""
    return get_latest_per_key(
        get_accepted_calls(calls, rejected), ["invocation_id"], CALL_ORDER
    )


def _is_parseable() -> Column:
    # Spark's parser stops after the first value. Wrap it in an array to detect trailing content.
    text = F.col("run_results")
    wrapped = F.concat(F.lit("["), text, F.lit(",{}]"))
    values = F.from_json(wrapped, "ARRAY<STRUCT<>>", {"allowSingleQuotes": "false"})
    return text.isNull() | (text.rlike(r"^\s*\{") & F.array_size(values).eqNullSafe(2))


def _to_call_schema(
    df: DataFrame, context: RunContext, columns: dict[str, Column]
) -> DataFrame:
    exprs = {name: F.lit(value) for name, value in asdict(context).items()} | columns
    return df.select(
        *[
            exprs.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(RAW_SCHEMAS["build_runs"])
        ]
    )
