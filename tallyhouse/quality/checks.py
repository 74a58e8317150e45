"""Define data quality checks and run them in batches.

All checks on a table share one scan. Each row emits a small record for every check it may violate,
and a single aggregation over those records determines the failures. A second scan is only needed
to confirm duplicates in string columns.
"""

from __future__ import annotations

import logging
from collections import ChainMap, defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.session import reliable_checkpoint, run_concurrently
from tallyhouse.sources import TableProvider
from tallyhouse.sources.literal import create_local_dataframe

log = logging.getLogger(__name__)

PASS, WARN, ERROR = "pass", "warn", "error"
STATUSES_BY_SEVERITY = (PASS, WARN, ERROR)
CHECK_LABELS = ("table_name", "column_name", "check_name", "severity")
_LABEL_SCHEMA = ", ".join(f"{label} STRING" for label in CHECK_LABELS)


@dataclass(frozen=True)
class Check:
    """A data quality expectation on one column of a table.

    Attributes:
        suspect: Predicate on the column that flags candidate violations. Null is treated as false.
        repeats: ``None`` if every candidate row is a failure. Otherwise, each distinct value that
            occurs in at least this many candidate rows counts as one failure.
    """

    table: str
    column: str
    name: str
    severity: str
    suspect: Callable[[Column], Column]
    repeats: int | None = None

    @property
    def labels(self) -> tuple[str, str, str, str]:
        """The values that identify this check in results, in ``CHECK_LABELS`` order."""
        return (self.table, self.column, self.name, self.severity)


def not_null(table: str, column: str, severity: str = ERROR) -> Check:
    """Create a check that fails for each row where the column is null."""
    return Check(table, column, "not_null", severity, F.isnull)


def unique(table: str, column: str, severity: str = ERROR) -> Check:
    """Create a check that fails for each non-null value that occurs more than once."""
    return Check(table, column, "unique", severity, F.isnotnull, repeats=2)


def accepted_values(
    table: str, column: str, values: Sequence[str], severity: str = ERROR
) -> Check:
    """Create a check that fails for each distinct non-null value not in ``values``.

    Matching is case- and whitespace-sensitive.
    """
    return Check(
        table,
        column,
        "accepted_values",
        severity,
        lambda c: ~c.isin(*values),
        repeats=1,
    )


def between(
    table: str,
    column: str,
    low: float,
    high: float = float("inf"),
    severity: str = ERROR,
    where: str = "true",
) -> Check:
    """Create a check that fails for each row matching ``where`` outside the inclusive range."""
    return Check(
        table,
        column,
        "between",
        severity,
        lambda c: F.expr(where) & ~c.between(low, high),
    )


@dataclass(frozen=True)
class CheckResult:
    """A check and its failure count."""

    check: Check
    failures: int

    @property
    def status(self) -> str:
        """The check's severity if there are failures, otherwise ``PASS``."""
        return self.check.severity if self.failures else PASS


@dataclass(frozen=True)
class CheckReport:
    """The result rows of a set of checks and their most severe status."""

    results: DataFrame
    status: str

    def __post_init__(self) -> None:
        if self.status != PASS:
            log.warning("data checks ended with status %s", self.status)

    @classmethod
    def of_results(
        cls, spark: SparkSession, results: Sequence[CheckResult]
    ) -> CheckReport:
        """Build a report with one row per check, including its failure count and status."""
        rows = [
            (*result.check.labels, result.failures, result.status) for result in results
        ]
        df = create_local_dataframe(
            spark, rows, f"{_LABEL_SCHEMA}, failures BIGINT, status STRING"
        )
        return cls(df, worst_status(result.status for result in results))

    @classmethod
    def of_rows(cls, df: DataFrame, status_column: str = "status") -> CheckReport:
        """Build a report from rows with a status column, checkpointing to avoid recomputation."""
        df = reliable_checkpoint(df)
        return cls(df, worst_status(df.agg(F.collect_set(status_column)).first()[0]))


def worst_status(statuses: Iterable[str]) -> str:
    """Return the most severe status, or ``PASS`` if there are none."""
    return max(statuses, key=STATUSES_BY_SEVERITY.index, default=PASS)


def run_checks(tables: TableProvider, checks: Sequence[Check]) -> list[CheckResult]:
    """Run all checks without failing fast, collecting only per-check counts to the driver.

    Each table runs as a separate job. In a shared job, Spark would size tasks by shuffle bytes
    and assign only one or two tasks to a table with many narrow rows.
    """
    if not checks:
        return []
    dfs = {
        name: tables[name] for name in dict.fromkeys(check.table for check in checks)
    }

    def check_table(name: str) -> dict[Check, int]:
        return _count_failures(
            dfs[name], [check for check in checks if check.table == name]
        )

    failures = ChainMap(
        *run_concurrently(dfs[checks[0].table].sparkSession, check_table, dfs)
    )
    return [CheckResult(check, failures[check]) for check in checks]


def build_check_report(
    spark: SparkSession, tables: TableProvider, checks: Sequence[Check]
) -> CheckReport:
    """Run the checks and return a report with one result row per check."""
    return CheckReport.of_results(spark, run_checks(tables, checks))


def find_violations(tables: TableProvider, checks: Sequence[Check]) -> DataFrame:
    """Return the violations of every check, each with its number of affected rows.

    The ``offender`` column holds the duplicate or disallowed value. For row-level checks it holds
    the row ID, taken from the table's first column.
    """
    violations_df = _aggregate_violations(tables, checks, name_rows=True)
    labels_df = create_local_dataframe(
        violations_df.sparkSession,
        [(check_id, *check.labels) for check_id, check in enumerate(checks)],
        f"check_id INT, {_LABEL_SCHEMA}",
    )
    labelled_df = violations_df.join(F.broadcast(labels_df), "check_id")
    return labelled_df.select(*CHECK_LABELS, "offender", "row_count")


def _count_failures(table: DataFrame, checks: Sequence[Check]) -> dict[Check, int]:
    """Count the failures of each check on one table.

    String columns are checked for uniqueness by hash first. Checks that find duplicate hashes are
    rerun on the original strings to rule out collisions, so the result is exact.
    """

    def evaluate(
        table_checks: Sequence[Check], hashed: Collection[Check] = ()
    ) -> dict[Check, int]:
        violations_df = _aggregate_violations(
            {table_checks[0].table: table}, table_checks, name_rows=False, hashed=hashed
        )
        totals_df = violations_df.groupBy("check_id").agg(
            F.count("*"), F.sum("row_count")
        )
        return dict.fromkeys(table_checks, 0) | {
            table_checks[check_id]: (
                value_count if table_checks[check_id].repeats else row_count
            )
            for check_id, value_count, row_count in totals_df.collect()
        }

    string_cols = {name for name, data_type in table.dtypes if data_type == "string"}
    hashed = [
        check
        for check in checks
        if check.column in string_cols and (check.repeats or 0) > 1
    ]
    failures = evaluate(checks, hashed)
    if checks_to_verify := [check for check in hashed if failures[check]]:
        failures |= evaluate(checks_to_verify)
    return failures


def _aggregate_violations(
    tables: TableProvider,
    checks: Sequence[Check],
    name_rows: bool,
    hashed: Collection[Check] = (),
) -> DataFrame:
    """Count violating rows by check and value.

    Row-level checks are grouped by row ID if ``name_rows`` is set, otherwise into a single total.
    """
    checks_by_table = defaultdict(dict)
    for check_id, check in enumerate(checks):
        checks_by_table[check.table][check_id] = check
    candidates_df = union_all(
        _find_candidate_violations(tables[name], table_checks, name_rows, hashed)
        for name, table_checks in checks_by_table.items()
    )
    min_row_counts = F.lit([check.repeats or 1 for check in checks])
    return (
        candidates_df.groupBy("check_id", "number", "text")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") >= F.get(min_row_counts, "check_id"))
        .withColumn("offender", F.coalesce("text", F.col("number").cast("string")))
    )


def _find_candidate_violations(
    table: DataFrame,
    checks: dict[int, Check],
    name_rows: bool,
    hashed: Collection[Check],
) -> DataFrame:
    """Emit a record for each check a row may violate. IDs stay numeric for faster grouping."""
    dtypes = dict(table.dtypes)
    fields = []
    for check_id, check in checks.items():
        key_col = (
            check.column if check.repeats else table.columns[0] if name_rows else None
        )
        numeric_key = F.lit(None).cast("bigint")
        string_key = F.lit(None).cast("string")
        if dtypes.get(key_col) == "bigint":
            numeric_key = F.col(key_col)
        elif check in hashed:
            numeric_key = F.xxhash64(key_col)
        elif key_col:
            string_key = F.col(key_col).cast("string")
        fields += [
            F.when(check.suspect(F.col(check.column)), check_id),
            numeric_key,
            string_key,
        ]
    stack_expr = F.stack(F.lit(len(checks)), *fields).alias(
        "check_id", "number", "text"
    )
    return table.select(stack_expr).filter(F.col("check_id").isNotNull())
