"""Revenue analyses whose totals reconcile. The standard reports use looser conventions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_months_between, explode_months
from tallyhouse.functions.money import (
    decimal_sum_or_zero,
    cast_decimals_to_double,
    safe_divide,
)
from tallyhouse.models.revenue_reports import monthly_revenue
from tallyhouse.models.silver import COMPLETE
from tallyhouse.operators.joins import lookup, spread_join


def mrr_bridge(fct_orders: DataFrame) -> DataFrame:
    """Compute opening MRR, the five MRR movements and closing MRR for each calendar month.

    Each user's revenue is compared with the previous calendar month, and returning after a gap
    counts as a reactivation, so the movements sum to the net change. Net revenue retention uses
    the standard definition.
    """
    revenue = F.col("monthly_revenue")
    month = F.col("revenue_month")
    user_window = Window.partitionBy("user_id").orderBy(month)
    user_months = monthly_revenue(fct_orders).withColumns(
        {
            "gap": calendar_months_between(F.lag(month).over(user_window), month),
            "before": F.lag(revenue).over(user_window),
        }
    )
    gap = F.col("gap")
    change = revenue - F.col("before")
    movements = {
        "new_mrr": F.when(gap.isNull(), revenue),
        "reactivation_mrr": F.when(gap > 1, revenue),
        "expansion_mrr": F.when((gap == 1) & (change > 0), change),
        "contraction_mrr": F.when((gap == 1) & (change < 0), change),
    }
    amounts = {
        **movements,
        "carried_over": F.when(gap == 1, F.col("before")),
        "closing_mrr": revenue,
    }
    monthly_totals = user_months.groupBy(month).agg(
        *[decimal_sum_or_zero(amount).alias(name) for name, amount in amounts.items()]
    )

    # The data is now one row per month. Expand each row to fill the inactive months after it.
    month_window = Window.orderBy(month)
    fill_until = F.coalesce(F.add_months(F.lead(month).over(month_window), -1), month)
    all_months = _fill_inactive_months(
        monthly_totals.withColumn("until", fill_until), list(amounts)
    )

    opening_mrr = F.col("opening_mrr")
    retained_mrr = (
        F.col("carried_over") + F.col("expansion_mrr") + F.col("contraction_mrr")
    )
    bridge = all_months.withColumn(
        "opening_mrr", F.lag("closing_mrr", 1, 0).over(month_window)
    ).select(
        month,
        opening_mrr,
        *movements,
        (F.col("carried_over") - opening_mrr).alias("churned_mrr"),
        "closing_mrr",
        safe_divide(retained_mrr, opening_mrr).alias("net_revenue_retention"),
    )
    return cast_decimals_to_double(bridge)


def first_order_cohort_retention(fct_orders: DataFrame) -> DataFrame:
    """Compute monthly retention by first-completed-order cohort, through the latest month."""
    month = F.col("revenue_month")
    cohort_activity = (
        monthly_revenue(fct_orders)
        .withColumn("cohort_month", F.min(month).over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", month)
        .agg(
            F.count("*").alias("active_users"),
            decimal_sum_or_zero("monthly_revenue").alias("revenue"),
        )
    )

    # The data is now one row per cohort month and revenue month.
    cohort_window = Window.partitionBy("cohort_month").orderBy(month)
    latest_month = F.max(month).over(Window.partitionBy())
    fill_until = F.coalesce(
        F.add_months(F.lead(month).over(cohort_window), -1), latest_month
    )
    all_months = _fill_inactive_months(
        cohort_activity.withColumn("until", fill_until), ["active_users", "revenue"]
    )

    cohort_size = F.first("active_users").over(cohort_window)
    report = all_months.select(
        "cohort_month",
        calendar_months_between("cohort_month", month).alias("period_number"),
        cohort_size.alias("cohort_size"),
        "active_users",
        safe_divide("active_users", cohort_size).alias("retention_rate"),
        "revenue",
        safe_divide(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "cumulative_revenue_per_user"
        ),
    )
    return cast_decimals_to_double(report)


def category_revenue_allocated(
    fct_order_items: DataFrame, fct_orders: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Sum revenue and margin by month, segment and cleaned category, counting each item once."""
    order_cols = ("billing_month", "customer_segment")
    product_cols = ("category", "department")
    order_items = fct_order_items.filter(F.col("status") == COMPLETE).select(
        "order_id", "product_id", "sale_price", "gross_margin"
    )
    orders = fct_orders.filter("is_completed").select("order_id", *order_cols)
    order_items = lookup(
        order_items,
        dim_products.select("product_id", *product_cols),
        "product_id",
        "order_id",
    )
    totals = (
        spread_join(order_items, orders, "order_id", "inner")
        .groupBy(*order_cols, *product_cols)
        .agg(
            F.count("*").alias("units"),
            F.count_distinct("order_id").alias("total_orders"),
            decimal_sum_or_zero("sale_price").alias("revenue"),
            decimal_sum_or_zero("gross_margin").alias("gross_margin"),
        )
    )
    month_total = F.sum("revenue").over(Window.partitionBy("billing_month"))
    return cast_decimals_to_double(
        totals.withColumn("revenue_share", safe_divide("revenue", month_total))
    )


def _fill_inactive_months(df: DataFrame, measures: list[str]) -> DataFrame:
    """Expand each row to one row per month through ``until``, zeroing measures in added rows."""
    exploded = df.withColumn("_month", explode_months("revenue_month", "until"))
    is_original = F.col("_month") == F.col("revenue_month")
    filled_measures = {
        name: F.when(is_original, F.col(name)).otherwise(0) for name in measures
    }
    filled = exploded.withColumns({**filled_measures, "revenue_month": F.col("_month")})
    return filled.drop("_month", "until")
