"""Segment dashboard tables, built from the revenue by segment report.

Every chart accepts optional segment and category filters. As in the report, an order is counted
once for each category and department in which it has line items.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.bands import bucketize
from tallyhouse.functions.money import (
    round_for_display,
    decimal_sums_or_zero,
    cast_decimals_to_double,
    to_percent,
    safe_divide,
)
from tallyhouse.operators.ranking import RankSpec, with_ranks
from tallyhouse.session import reliable_checkpoint

FILTER_COLUMNS = ("customer_segment", "category")
TOP_COUNTRIES = 40

# Exclusive lower bound of each margin band, in percent.
MARGIN_THRESHOLDS = {"high": 40, "medium": 25}


def apply_filters(
    revenue: DataFrame, segment: str | None, category: str | None
) -> DataFrame:
    """Filter the report by segment and category; ``None`` disables a filter."""
    for filter_col, value in zip(FILTER_COLUMNS, (segment, category), strict=True):
        if value is not None:
            revenue = revenue.filter(F.col(filter_col) == value)
    return revenue


def get_filter_options(revenue: DataFrame) -> DataFrame:
    """Return the distinct non-null values for each filter, ranked in code point order."""
    options_df = (
        revenue.unpivot([], list(FILTER_COLUMNS), "filter_name", "option_value")
        .distinct()
        .dropna()
    )
    return with_ranks(
        options_df, {"sort_position": RankSpec(F.col("option_value"), ("filter_name",))}
    )


def compute_revenue_trend(
    revenue: DataFrame, segment: str | None = None, category: str | None = None
) -> DataFrame:
    """Sum monthly revenue by segment and category; a null ``category_filter`` marks the total."""
    category_filter = F.explode(F.array_distinct(F.array("category", F.lit(None))))
    filtered_df = apply_filters(revenue, segment, category).dropna(
        subset="customer_segment"
    )
    grouped = filtered_df.withColumn("category_filter", category_filter).groupBy(
        "billing_month", "customer_segment", "category_filter"
    )
    return cast_decimals_to_double(grouped.agg(*decimal_sums_or_zero("total_revenue")))


def compute_margin_by_category(
    revenue: DataFrame, segment: str | None = None, category: str | None = None
) -> DataFrame:
    """Compute each category's gross margin percentage and bucket it as high, medium or low."""
    totals_df = sum_revenue_by(
        apply_filters(revenue, segment, category), ["category"], "total_gross_margin"
    )
    margin_pct = to_percent(safe_divide("total_gross_margin", "total_revenue"))
    margin_band = bucketize(
        round_for_display(margin_pct, 1), operator.gt, MARGIN_THRESHOLDS, "low"
    )
    return totals_df.withColumns({"margin_pct": margin_pct, "margin_band": margin_band})


def get_top_countries(
    revenue: DataFrame,
    segment: str | None = None,
    category: str | None = None,
    limit: int = TOP_COUNTRIES,
) -> DataFrame:
    """Return the top ``limit`` countries by revenue, breaking ties by country name."""
    sort_keys = (F.desc("total_revenue"), "country")
    countries_df = sum_revenue_by(
        apply_filters(revenue, segment, category), ["country"]
    )
    rank = F.row_number().over(Window.orderBy(*sort_keys)).cast("long")
    return (
        countries_df.orderBy(*sort_keys)
        .limit(limit)
        .select(rank.alias("country_rank"), "*")
    )


def compute_subscriber_order_mix(
    revenue: DataFrame, segment: str | None = None, category: str | None = None
) -> DataFrame:
    """Return monthly orders by subscriber status and unweighted mean subscriber revenue share."""
    return compute_order_mix(apply_filters(revenue, segment, category))


def compute_order_mix(revenue: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate the subscriber order mix metrics by month and the ``within`` columns."""
    return revenue.groupBy(*within, "billing_month").agg(
        F.sum("subscriber_orders").alias("subscriber_orders"),
        F.sum("non_subscriber_orders").alias("non_subscriber_orders"),
        to_percent(F.avg("subscriber_revenue_share")).alias("subscriber_share_pct"),
    )


def build_channel_matrix(
    revenue: DataFrame, segment: str | None = None, category: str | None = None
) -> DataFrame:
    """Return revenue for every channel and month in the filtered data, filling gaps with zero."""
    group_cols = ["acquisition_channel", "billing_month"]
    totals_df = reliable_checkpoint(
        sum_revenue_by(apply_filters(revenue, segment, category), group_cols)
    )
    months = totals_df.agg(F.collect_set("billing_month")).scalar()
    revenue_by_month = F.map_from_entries(
        F.collect_list(F.struct("billing_month", "total_revenue"))
    )
    amount = F.coalesce(F.try_element_at("series", "billing_month"), F.lit(0.0))
    return (
        totals_df.groupBy("acquisition_channel")
        .agg(revenue_by_month.alias("series"))
        .withColumn("billing_month", F.explode(months))
        .select(*group_cols, amount.alias("total_revenue"))
    )


def sum_revenue_by(
    revenue: DataFrame,
    group_cols: list[str],
    *extra_amount_cols: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Sum revenue per group using exact decimal arithmetic.

    Rows with a null in any of ``group_cols`` are dropped because they cannot be charted.
    """
    grouped = revenue.dropna(subset=group_cols).groupBy(*within, *group_cols)
    return cast_decimals_to_double(
        grouped.agg(*decimal_sums_or_zero("total_revenue", *extra_amount_cols))
    )
