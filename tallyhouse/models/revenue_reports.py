"""Gold reports on monthly recurring revenue (MRR): movements, churn and overall health.

The shop has no subscription billing, so a user's MRR is their monthly revenue from completed
orders. A user churns in a month with no completed order if they had one in the previous month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index, month_start
from tallyhouse.functions.money import (
    decimal_sum_or_zero,
    decimal_sums_or_zero,
    cast_decimals_to_double,
    safe_divide,
)

CHURNED = "churned"
MOVEMENTS = ("new", "expansion", "contraction", CHURNED, "retained")
MOVEMENT_COLUMNS = tuple(f"{movement}_mrr" for movement in MOVEMENTS)
SUBSCRIBER_COUNTS = ("active_subscribers", "new_subscribers", "churned_subscribers")
CHURN_RATES = (
    "subscriber_churn_rate",
    "revenue_churn_rate",
    "net_revenue_retention_rate",
)


def monthly_revenue(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Compute decimal revenue and count of completed orders by month, user and ``group_cols``."""
    return (
        orders.filter("is_completed")
        .groupBy(F.col("billing_month").alias("revenue_month"), "user_id", *group_cols)
        .agg(
            decimal_sum_or_zero("order_revenue").alias("monthly_revenue"),
            F.count("*").alias("orders_in_month"),
        )
    )


def rpt_mrr(fct_orders: DataFrame) -> DataFrame:
    """Classify each user's monthly MRR movement against their previous month with revenue.

    If the next calendar month has no completed order, it gets a churned row. Orders are aggregated
    first, so a user's window partition holds one row per month regardless of order volume.
    After incremental runs, a month can have one row for each segment the user has been in.
    """
    user_cols = ("customer_segment", "cohort_month")
    revenue = F.col("monthly_revenue")
    prior_revenue = F.col("prior_month_revenue")
    user_window = Window.partitionBy("user_id")
    monthly = monthly_revenue(fct_orders, *user_cols)
    monthly = monthly.withColumn("_index", month_index("revenue_month")).withColumns(
        {
            "prior_month_revenue": F.lag(revenue).over(
                user_window.orderBy("_index", *user_cols)
            ),
            "_lapses": F.count("*").over(
                user_window.orderBy("_index").rangeBetween(1, 1)
            )
            == 0,
        }
    )

    # Emit the last active month before churn twice; the second copy becomes the churned row.
    is_churn = F.col("_months_later") == 1
    movements = monthly.withColumn(
        "_months_later", F.explode(F.sequence(F.lit(0), F.col("_lapses").cast("int")))
    ).select(
        F.add_months("revenue_month", "_months_later").alias("revenue_month"),
        "user_id",
        *user_cols,
        F.when(is_churn, 0).otherwise(revenue).alias("monthly_revenue"),
        F.when(is_churn, 0)
        .otherwise(F.col("orders_in_month"))
        .alias("orders_in_month"),
        F.when(is_churn, revenue).otherwise(prior_revenue).alias("prior_month_revenue"),
        F.when(is_churn, CHURNED)
        .when(prior_revenue.isNull(), "new")
        .when(revenue > prior_revenue, "expansion")
        .when(revenue < prior_revenue, "contraction")
        .otherwise("retained")
        .alias("mrr_movement_type"),
    )

    delta = revenue - F.coalesce(prior_revenue, F.lit(0))
    components = [
        F.when(is_movement(movement), revenue if movement == "retained" else delta)
        .otherwise(0)
        .alias(f"{movement}_mrr")
        for movement in MOVEMENTS
    ]
    return cast_decimals_to_double(
        movements.select("*", delta.alias("mrr_delta"), *components)
    )


def is_movement(movement: str) -> Column:
    """Return a predicate matching MRR report rows of the given movement type."""
    return F.col("mrr_movement_type") == movement


def churn_rates(base_mrr: str) -> dict[str, Column]:
    """Return monthly churn and retention rates, with ``base_mrr`` as the revenue denominator.

    Retention here includes only retained and expansion MRR. See ``analytics.revenue.mrr_bridge``
    for the conventional definition.
    """
    rates = (
        safe_divide("churned_subscribers", "prior_active_subscribers"),
        safe_divide(F.abs("churned_mrr"), base_mrr),
        safe_divide(F.col("retained_mrr") + F.col("expansion_mrr"), base_mrr),
    )
    return dict(zip(CHURN_RATES, rates, strict=True))


def rpt_churn(rpt_mrr: DataFrame) -> DataFrame:
    """Compute subscriber churn, revenue churn and revenue retention by month and segment."""
    report = _aggregate_monthly_totals(rpt_mrr, "customer_segment").select(
        F.col("revenue_month").alias("cohort_month"),
        "customer_segment",
        *SUBSCRIBER_COUNTS,
        "prior_active_subscribers",
        "total_mrr",
        "new_mrr",
        "churned_mrr",
        "retained_mrr",
        "expansion_mrr",
        "contraction_mrr",
        *CHURN_RATES,
        (F.col("new_subscribers") - F.col("churned_subscribers")).alias(
            "net_subscriber_change"
        ),
    )
    return cast_decimals_to_double(report)


def rpt_subscription_health(
    rpt_mrr: DataFrame, fct_user_sessions: DataFrame
) -> DataFrame:
    """Compute monthly executive KPIs: revenue, growth, subscribers, churn and conversion."""
    traffic = fct_user_sessions.groupBy(
        month_start("session_date").alias("revenue_month")
    ).agg(
        F.count_distinct("session_id").alias("total_sessions"),
        F.count_distinct("user_id").alias("unique_visitors"),
        F.count_if("converted").alias("converting_sessions"),
    )
    traffic = traffic.withColumn(
        "session_conversion_rate", safe_divide("converting_sessions", "total_sessions")
    )
    funnel_cols = traffic.columns[1:]
    monthly = (
        _aggregate_monthly_totals(rpt_mrr)
        .join(traffic, "revenue_month", "left")
        .fillna(0, funnel_cols)
    )

    def compute_delta(name: str) -> Column:
        return F.col(name) - F.coalesce(f"prior_{name}", F.lit(0))

    report = monthly.select(
        "revenue_month",
        "total_mrr",
        (F.col("total_mrr") * 12).alias("arr"),
        *MOVEMENT_COLUMNS,
        compute_delta("total_mrr").alias("net_new_mrr"),
        *SUBSCRIBER_COUNTS,
        compute_delta("active_subscribers").alias("net_subscriber_change"),
        *CHURN_RATES,
        safe_divide("total_mrr", "active_subscribers").alias("arpu"),
        *funnel_cols,
        safe_divide(compute_delta("total_mrr"), "prior_total_mrr").alias(
            "mrr_growth_rate"
        ),
    )
    return cast_decimals_to_double(report)


def _aggregate_monthly_totals(mrr: DataFrame, *group_cols: str) -> DataFrame:
    """Compute totals by month and group, with rates relative to the group's previous row."""
    totals = mrr.groupBy("revenue_month", *group_cols).agg(
        F.count_if(~is_movement(CHURNED)).alias("active_subscribers"),
        F.count_if(is_movement("new")).alias("new_subscribers"),
        F.count_if(is_movement(CHURNED)).alias("churned_subscribers"),
        decimal_sum_or_zero("monthly_revenue").alias("total_mrr"),
        *decimal_sums_or_zero(*MOVEMENT_COLUMNS),
    )
    # Each window partition has one row per month, so it stays small at any data volume.
    window = Window.partitionBy(*group_cols).orderBy("revenue_month")
    lag_cols = ("active_subscribers", "total_mrr")
    totals = totals.withColumns(
        {f"prior_{name}": F.lag(name).over(window) for name in lag_cols}
    )
    return totals.withColumns(churn_rates("prior_total_mrr"))
