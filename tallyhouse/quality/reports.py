"""Entry points that run a check suite and return its results and most severe status.

``folder`` is the path to a built warehouse or a directory of raw tables.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tallyhouse.plans.warehouse import open_models
from tallyhouse.quality import suites
from tallyhouse.quality.business_rules import check_business_rules
from tallyhouse.quality.checks import Check, CheckReport, build_check_report
from tallyhouse.quality.freshness import check_freshness
from tallyhouse.settings import Settings
from tallyhouse.sources.raw import RawTables

# Reference timestamp for source freshness checks on the closed reporting period.
PERIOD_FRESHNESS_CHECK = datetime(2025, 7, 3, 6, tzinfo=UTC)


def source_checks(spark: SparkSession, folder: str) -> CheckReport:
    """Run the check suite for the raw tables."""
    return build_check_report(spark, RawTables(spark, folder), suites.SOURCE_CHECKS)


def source_freshness(
    spark: SparkSession, folder: str, checked_at: datetime = PERIOD_FRESHNESS_CHECK
) -> CheckReport:
    """Check the freshness of each timestamped raw table."""
    return check_freshness(RawTables(spark, folder), checked_at)


def bronze_checks(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> CheckReport:
    """Run the check suite for the bronze tables."""
    return _run_model_checks(spark, folder, settings, suites.BRONZE_CHECKS)


def silver_checks(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> CheckReport:
    """Run the check suite for the silver views."""
    return _run_model_checks(spark, folder, settings, suites.SILVER_CHECKS)


def star_checks(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> CheckReport:
    """Run the check suite for the dimension and fact tables."""
    return _run_model_checks(spark, folder, settings, suites.STAR_CHECKS)


def report_checks(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> CheckReport:
    """Run the check suite for the report models."""
    return _run_model_checks(spark, folder, settings, suites.REPORT_CHECKS)


def business_assertions(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> CheckReport:
    """Report the rows that violate a business rule."""
    models = open_models(spark, folder, settings)
    return check_business_rules(models.lean, models.settings)


def _run_model_checks(
    spark: SparkSession, folder: str, settings: Settings | None, checks: Sequence[Check]
) -> CheckReport:
    return build_check_report(spark, open_models(spark, folder, settings).lean, checks)
