"""Churn dashboard tables, built from the churn report (a few rows per month at any scale)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    decimal_sums_or_zero,
    cast_decimals_to_double,
    to_percent,
)
from tallyhouse.models.revenue_reports import (
    CHURN_RATES,
    SUBSCRIBER_COUNTS,
    churn_rates,
)

SUMMARY_MRR_COLUMNS = (
    "total_mrr",
    "new_mrr",
    "churned_mrr",
    "retained_mrr",
    "expansion_mrr",
)


def compute_monthly_totals(churn: DataFrame) -> DataFrame:
    """Aggregate all segments by month, with a ``recency`` rank where 1 is the latest month.

    Unlike the report, this page uses the same month's MRR as the denominator for revenue rates.
    """
    count_cols = (
        *SUBSCRIBER_COUNTS,
        "prior_active_subscribers",
        "net_subscriber_change",
    )
    monthly_df = churn.groupBy("cohort_month").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols],
        *decimal_sums_or_zero(*SUMMARY_MRR_COLUMNS, "contraction_mrr"),
    )
    return cast_decimals_to_double(
        monthly_df.withColumns({**churn_rates("total_mrr"), "recency": _recency_rank()})
    )


def get_latest_kpis(churn: DataFrame) -> DataFrame:
    """Return the latest month's churn and retention rates and net subscriber change."""
    latest_df = compute_monthly_totals(churn).filter(F.col("recency") == 1)
    return latest_df.select("cohort_month", *CHURN_RATES, "net_subscriber_change")


def get_recent_revenue(churn: DataFrame, months: int = 6) -> DataFrame:
    """Return total, new, churned, retained and expansion MRR for the most recent months."""
    return (
        compute_monthly_totals(churn)
        .filter(F.col("recency") <= months)
        .select("cohort_month", *SUMMARY_MRR_COLUMNS)
    )


def get_recent_churn_by_segment(churn: DataFrame, months: int = 6) -> DataFrame:
    """Return subscriber churn by segment for the most recent months."""
    recent_df = churn.withColumn("recency", _recency_rank()).filter(
        F.col("recency") <= months
    )
    return recent_df.select(
        "cohort_month",
        "customer_segment",
        "churned_subscribers",
        "prior_active_subscribers",
        to_percent("subscriber_churn_rate").alias("churn_pct"),
    )


def _recency_rank() -> Column:
    return F.dense_rank().over(Window.orderBy(F.desc("cohort_month"))).cast("long")
