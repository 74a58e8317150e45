"""Entry points for data quality checks on a built warehouse or a directory of raw tables.

These functions return the results as DataFrames. Their counterparts in ``reports`` also return
the most severe status.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.warehouse import open_models
from tallyhouse.quality import reports, suites
from tallyhouse.quality.checks import find_violations
from tallyhouse.quality.contracts import build_contract_report
from tallyhouse.quality.integrity import build_orphan_report
from tallyhouse.quality.quarantine import screen_sources
from tallyhouse.settings import Settings
from tallyhouse.sources.raw import RawTables


def source_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the check suite for the raw tables."""
    return reports.source_checks(spark, folder).results


def source_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs and values that fail each check on the raw tables."""
    return find_violations(RawTables(spark, folder), suites.SOURCE_CHECKS)


def source_freshness(
    spark: SparkSession,
    folder: str,
    checked_at: datetime = reports.PERIOD_FRESHNESS_CHECK,
) -> DataFrame:
    """Check the freshness of each timestamped raw table."""
    return reports.source_freshness(spark, folder, checked_at).results


def source_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Screen the raw tables into a scratch directory and return the outcomes for each ID."""
    return screen_sources(spark, folder).outcomes()


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and orphaned foreign keys in the raw tables."""
    return build_orphan_report(RawTables(spark, folder))


def bronze_checks(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Run the check suite for the bronze tables."""
    return reports.bronze_checks(spark, folder, settings).results


def silver_checks(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Run the check suite for the silver views."""
    return reports.silver_checks(spark, folder, settings).results


def star_checks(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Run the check suite for the dimension and fact tables."""
    return reports.star_checks(spark, folder, settings).results


def report_checks(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Run the check suite for the report models."""
    return reports.report_checks(spark, folder, settings).results


def business_assertions(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the rows that violate a business rule."""
    return reports.business_assertions(spark, folder, settings).results


def model_contract_check(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Validate each column declared in a schema contract against its model."""
    return build_contract_report(open_models(spark, folder, settings).lean)
