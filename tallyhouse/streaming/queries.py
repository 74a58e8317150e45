"""One-shot streaming runs that process all available raw files into scratch tables, then stop."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.audit import AUDIT_COLUMNS
from tallyhouse.settings import Settings
from tallyhouse.sources.raw import RawTables
from tallyhouse.streaming import jobs


def stream_events_ingest(
    spark: SparkSession, raw_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Ingest and deduplicate page events, returning those that arrived within the lookback."""
    events_df = jobs.EventIngest(
        RawTables(spark, raw_dir), settings=settings
    ).catch_up()
    return events_df.drop("arrived_at", *AUDIT_COLUMNS)


def stream_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute session durations, funnel counts and conversion status from the event stream."""
    return jobs.Sessions(RawTables(spark, raw_dir)).catch_up()


def stream_order_items_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Upsert streamed order lines and return the latest version of each."""
    return jobs.LatestOrderLines(RawTables(spark, raw_dir)).catch_up()


def stream_order_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute order totals from the header and line streams."""
    return jobs.OrderTotals(RawTables(spark, raw_dir)).catch_up()


def stream_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute monthly revenue per user from the order stream."""
    return jobs.MonthlyRevenue(RawTables(spark, raw_dir)).catch_up()
