"""Validate raw tables and quarantine invalid rows so they do not block a build."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import cleaned, normalized
from tallyhouse.models.silver import ORDER_STATUSES
from tallyhouse.operators.joins import (
    measured_bytes,
    null_safe_join,
    spread_join,
    union_all,
)
from tallyhouse.operators.running import with_row_number
from tallyhouse.quality.checks import CheckReport, build_check_report
from tallyhouse.quality.suites import MAX_PLAUSIBLE_PRICE, SOURCE_CHECKS
from tallyhouse.session import reliable_checkpoint, new_scratch_dir, run_concurrently
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.tables import Table

ACCEPTED = "accepted"

# Broadcast threshold for a table's duplicate IDs. Broadcasting avoids shuffling the full table.
DUPLICATE_IDS_MAX_BYTES = 64 * 1024**2

# (non-null columns, non-blank string columns) for each screened table.
# Users come first because orders are validated against them.
REQUIRED_COLUMNS = {
    "shop_users": ((), ("email",)),
    "shop_orders": ((), ()),
    "order_items": (("order_id", "user_id", "product_id", "sale_price"), ()),
    "products": ((), ("category",)),
    "inventory_items": (("product_id",), ()),
    "web_events": (("session_id",), ("event_type",)),
    "distribution_centers": (("name",), ()),
}


@dataclass(frozen=True)
class ScreeningResult:
    """The output of a screening run, with source check reports for the raw and accepted data."""

    accepted: RawTables
    quarantine_folder: str
    raw_checks: CheckReport
    accepted_checks: CheckReport

    def quarantined(self, name: str) -> DataFrame:
        """Return a table's quarantined rows, with all original columns and their ``outcome``."""
        return Table(self.accepted.spark, f"{self.quarantine_folder}/{name}").read()

    def outcomes(self) -> DataFrame:
        """Count the stored rows by table, ID and outcome."""

        def get_table_outcomes(name: str) -> DataFrame:
            accepted_df = self.accepted[name].withColumn("outcome", F.lit(ACCEPTED))
            row_id = F.col(accepted_df.columns[0]).alias("row_id")
            combined_df = accepted_df.unionByName(self.quarantined(name))
            return combined_df.select(
                F.lit(name).alias("table_name"), row_id, "outcome"
            )

        outcomes_df = union_all(map(get_table_outcomes, REQUIRED_COLUMNS))
        return outcomes_df.groupBy(*outcomes_df.columns).agg(
            F.count("*").alias("row_count")
        )


def screen_sources(
    spark: SparkSession, source: str, target: str | None = None
) -> ScreeningResult:
    """Split the raw tables into ``accepted`` and ``quarantine`` under ``target``, overwriting both.

    A row is quarantined with the first matching outcome: ``superseded`` (an older version or a
    duplicate), ``missing_value``, ``bad_value``, or ``unknown_user`` (an order with no accepted
    user). All other rows are written unchanged alongside the channel map, so builds can use
    ``accepted`` as their source.
    """
    raw = RawTables(spark, source)
    target = target or new_scratch_dir(spark)
    accepted = RawTables(spark, f"{target}/{ACCEPTED}")
    quarantine_dir = f"{target}/quarantine"

    def screen_table(name: str) -> None:
        classified_df = _with_outcome(name, raw[name], accepted)
        is_accepted = F.col("outcome") == ACCEPTED
        Table(spark, f"{quarantine_dir}/{name}").replace(
            classified_df.filter(~is_accepted)
        )
        Table(spark, f"{accepted.folder}/{name}").replace(
            classified_df.filter(is_accepted).drop("outcome")
        )

    users_table, *other_tables = REQUIRED_COLUMNS
    screen_table(users_table)
    run_concurrently(spark, screen_table, other_tables)
    if "channel_map" in raw:
        Table(spark, f"{accepted.folder}/channel_map").replace(raw["channel_map"])
    raw_report, accepted_report = (
        build_check_report(spark, tables, SOURCE_CHECKS) for tables in (raw, accepted)
    )
    return ScreeningResult(accepted, quarantine_dir, raw_report, accepted_report)


def _with_version(df: DataFrame, limit: int = DUPLICATE_IDS_MAX_BYTES) -> DataFrame:
    """Add ``_version``, a row number per ID, ordered newest first and stable across reads.

    Duplicates are detected from the ID column alone. If the duplicate IDs fit within ``limit``
    bytes, only their rows are shuffled and sorted.
    """
    key_cols = df.columns[:1]
    timestamp_cols = [
        column for column in ("created_at", "arrived_at") if column in df.columns
    ]
    sort_keys = {
        f"_before_{column}": -F.unix_micros(column) for column in timestamp_cols
    }

    def rank_versions(versions_df: DataFrame) -> DataFrame:
        sortable_df = versions_df.withColumns(sort_keys)
        ranked_df = with_row_number(sortable_df, "_version", key_cols, list(sort_keys))
        return reliable_checkpoint(ranked_df.drop(*sort_keys))

    duplicate_ids_df = reliable_checkpoint(
        df.groupBy(*key_cols).count().filter(F.col("count") > 1).select(*key_cols)
    )
    if measured_bytes(duplicate_ids_df) > limit:
        return rank_versions(df)
    unique_df, duplicates_df = (
        null_safe_join(df, F.broadcast(duplicate_ids_df), key_cols, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.withColumn("_version", F.lit(1)).unionByName(
        rank_versions(duplicates_df)
    )


def _with_outcome(name: str, df: DataFrame, accepted: RawTables) -> DataFrame:
    versioned_df = _with_version(df)
    non_null_cols, non_blank_cols = REQUIRED_COLUMNS[name]
    null_conditions = [
        F.isnull(column) for column in (*non_null_cols, *map(cleaned, non_blank_cols))
    ]
    outcome = (
        F.when(F.col("_version") > 1, "superseded")
        .when(reduce(operator.or_, null_conditions, F.lit(False)), "missing_value")
        .when(_has_invalid_value(name), "bad_value")
    )
    if name == "shop_orders":
        users_df = accepted["shop_users"].select("id", "id").toDF("user_id", "_known")
        versioned_df = spread_join(versioned_df, users_df, "user_id")
        outcome = outcome.when(F.isnull("_known"), "unknown_user")
    return versioned_df.select(
        *df.columns, outcome.otherwise(ACCEPTED).alias("outcome")
    )


def _has_invalid_value(name: str) -> Column:
    conditions_by_table = {
        "order_items": ~F.col("sale_price").between(0, MAX_PLAUSIBLE_PRICE),
        "shop_orders": F.isnull("status") | ~normalized("status").isin(*ORDER_STATUSES),
    }
    return conditions_by_table.get(name, F.lit(False))
