"""Freshness checks for timestamped source tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import functions as F

from tallyhouse.functions.dates import MICROS_PER_HOUR, elapsed_micros
from tallyhouse.operators.joins import union_all
from tallyhouse.quality.checks import ERROR, PASS, WARN, CheckReport
from tallyhouse.sources import TableProvider

# (warn after, error after) thresholds, in hours, for the age of each source's latest record.
FRESHNESS_LIMITS = {
    "web_events": (6, 24),
    "shop_orders": (24, 72),
    "order_items": (24, 72),
    "shop_users": (48, 168),
    "inventory_items": (48, 168),
}


def check_freshness(
    sources: TableProvider,
    checked_at: datetime,
    limits: Mapping[str, tuple[int, int]] = FRESHNESS_LIMITS,
) -> CheckReport:
    """Check the age of each source's latest ``created_at``. Empty sources get ``ERROR`` status."""
    latest_ts = F.max("created_at")
    freshness_df = union_all(
        sources[name].agg(
            F.lit(name).alias("table_name"),
            latest_ts.alias("newest_at"),
            (elapsed_micros(latest_ts, F.lit(checked_at)) / MICROS_PER_HOUR).alias(
                "age_hours"
            ),
            F.lit(warn_after).cast("long").alias("warn_after_hours"),
            F.lit(error_after).cast("long").alias("error_after_hours"),
        )
        for name, (warn_after, error_after) in limits.items()
    )
    status = (
        F.when(F.col("age_hours") <= F.col("warn_after_hours"), PASS)
        .when(F.col("age_hours") <= F.col("error_after_hours"), WARN)
        .otherwise(ERROR)
    )
    return CheckReport.of_rows(freshness_df.withColumn("status", status))
