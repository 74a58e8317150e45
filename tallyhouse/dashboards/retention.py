"""Cohort retention dashboard tables, built from the cohort retention report.

Rates are unweighted averages across segments. A segment with no buyers in a period is excluded
from that period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_percent

ALL_SEGMENTS = "All"


def rollup(
    retention: DataFrame, segment: str | None = None, last_period: int = 12
) -> DataFrame:
    """Aggregate retention, size and active users by cohort and period, for one or all segments."""
    if segment is not None:
        retention = retention.filter(F.col("customer_segment") == segment)
    return _aggregate_by_period(retention, last_period)


def cohort_sizes(
    rpt_cohort_retention: DataFrame, dim_users: DataFrame, *, segment: str | None = None
) -> DataFrame:
    """Return each cohort's registered user count and the size used in the retention charts.

    ``charted_size`` includes only segments with a purchase in the registration month.
    """
    users_df = (
        dim_users
        if segment is None
        else dim_users.filter(F.col("customer_segment") == segment)
    )
    grouped = users_df.groupBy(F.date_format("cohort_month", "yyyy-MM").alias("cohort"))
    charted_df = rollup(rpt_cohort_retention, segment, last_period=0)
    charted_df = charted_df.select("cohort", F.col("cohort_size").alias("charted_size"))
    sizes_df = grouped.agg(F.count("*").alias("cohort_size")).join(
        charted_df, "cohort", "left"
    )
    return sizes_df.fillna(0, "charted_size")


def build_matrix(
    retention: DataFrame, segment: str | None = None, last_period: int = 12
) -> DataFrame:
    """Pivot retention to a row per cohort and a column per period, null if there are no buyers."""
    period_col = F.col("period_number")
    return (
        rollup(retention, segment, last_period)
        .groupBy("cohort")
        .agg(
            F.max(F.when(period_col == 0, F.col("cohort_size"))).alias("cohort_size"),
            *[
                F.max(F.when(period_col == period, F.col("retention_pct"))).alias(
                    f"m{period}"
                )
                for period in range(last_period + 1)
            ],
        )
    )


def build_curves(
    retention: DataFrame, cohorts: int = 12, last_period: int = 12
) -> DataFrame:
    """Build retention curves for the most recent cohorts, per segment and overall."""
    segment_choices = F.explode(F.array(F.lit(ALL_SEGMENTS), "customer_segment"))
    exploded_df = retention.withColumn("segment_choice", segment_choices)
    curves_df = _aggregate_by_period(exploded_df, last_period, "segment_choice")
    recency_rank = F.dense_rank().over(
        Window.partitionBy("segment_choice").orderBy(F.desc("cohort"))
    )
    return (
        curves_df.withColumn("_age", recency_rank)
        .filter(F.col("_age") <= cohorts)
        .drop("_age")
    )


def _aggregate_by_period(
    retention: DataFrame, last_period: int, *group_cols: str
) -> DataFrame:
    return (
        retention.filter(F.col("period_number") <= last_period)
        .groupBy(
            *group_cols,
            F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
            "period_number",
        )
        .agg(
            to_percent(F.avg("retention_rate")).alias("retention_pct"),
            F.sum("cohort_size").alias("cohort_size"),
            F.sum("active_users").alias("active_users"),
        )
    )
