"""Gold customer reports: cohort retention, lifetime value (LTV) and acquisition payback."""

import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.bands import bucketize
from tallyhouse.functions.dates import calendar_days_between, calendar_months_between
from tallyhouse.functions.money import decimal_sum, safe_divide
from tallyhouse.models.revenue_reports import CHURNED, is_movement

# Recency, frequency and monetary (RFM) thresholds for scores 5 to 2; all other values score 1.
RECENCY_MAX_DAYS = {5: 30, 4: 60, 3: 90, 2: 180}
FREQUENCY_MIN_ORDERS = {5: 10, 4: 6, 3: 4, 2: 2}
MONETARY_MIN_REVENUE = {5: 1000, 4: 500, 3: 250, 2: 100}

# Weight of each component in the composite RFM score.
RFM_WEIGHTS = {"recency": 0.30, "frequency": 0.35, "monetary": 0.35}
RFM_SCORES = tuple(f"rfm_{metric}_score" for metric in RFM_WEIGHTS)


def rpt_cohort_retention(dim_users: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Compute monthly purchase retention by registration cohort and customer segment.

    Each user contributes one row per month with a completed order, plus one with a null month,
    so a single aggregation yields both the active user count and the cohort size.
    """
    cohort_cols = ("cohort_month", "customer_segment")
    month = F.col("activity_month")
    activity = (
        fct_orders.filter("is_completed")
        .groupBy("user_id")
        .agg(
            F.array_append(F.collect_set("billing_month"), F.lit(None)).alias("months")
        )
    )
    counts = (
        dim_users.join(activity, "user_id", "left")
        .select(*cohort_cols, F.explode_outer("months").alias("activity_month"))
        .groupBy(*cohort_cols, month)
        .agg(F.count("*").alias("active_users"))
    )
    cohort_size = F.max(F.when(month.isNull(), F.col("active_users"))).over(
        Window.partitionBy(*cohort_cols)
    )
    return (
        counts.withColumn("cohort_size", cohort_size)
        .filter(month >= F.col("cohort_month"))
        .select(
            *cohort_cols,
            "cohort_size",
            calendar_months_between("cohort_month", month).alias("period_number"),
            "active_users",
            safe_divide("active_users", "cohort_size").alias("retention_rate"),
            month,
        )
    )


def rpt_customer_ltv(
    dim_users: DataFrame, rpt_mrr: DataFrame, fct_orders: DataFrame
) -> DataFrame:
    """Compute observed LTV, projected 12-month LTV, order cadence and RFM scores per user."""
    revenue_months = _aggregate_revenue_months(rpt_mrr)
    users = (
        dim_users.join(revenue_months, "user_id", "left")
        .join(_compute_order_cadence(fct_orders), "user_id", "left")
        .fillna(0, [*revenue_months.columns[1:], "avg_days_between_orders"])
    )

    tenure = calendar_months_between("first_order_month", "last_order_month")
    avg_order_value = safe_divide("lifetime_revenue", "completed_orders")
    orders_per_month = safe_divide(
        "completed_orders", F.when(tenure < 1, 1).otherwise(tenure)
    )
    scores = (
        bucketize("days_since_last_order", operator.le, RECENCY_MAX_DAYS, 1),
        bucketize("completed_orders", operator.ge, FREQUENCY_MIN_ORDERS, 1),
        bucketize("lifetime_revenue", operator.ge, MONETARY_MIN_REVENUE, 1),
    )
    return users.select(
        "user_id",
        "user_sk",
        "cohort_month",
        "customer_segment",
        "acquisition_channel",
        "is_subscriber",
        "subscriber_status",
        "registered_at",
        "total_orders",
        "completed_orders",
        "first_order_at",
        "last_order_at",
        "first_order_month",
        "last_order_month",
        "days_since_last_order",
        F.col("lifetime_revenue").alias("observed_ltv"),
        F.col("lifetime_gross_margin").alias("observed_ltv_gross_margin"),
        "avg_order_item_price",
        tenure.alias("tenure_months"),
        avg_order_value.alias("avg_order_value"),
        orders_per_month.alias("orders_per_month"),
        (avg_order_value * orders_per_month * 12).alias("predicted_12m_ltv"),
        *revenue_months.columns[1:],
        *[
            score.cast("long").alias(name)
            for name, score in zip(RFM_SCORES, scores, strict=True)
        ],
        "avg_days_between_orders",
    )


def filter_buyers(customer_ltv: DataFrame) -> DataFrame:
    """Filter the LTV report to users with at least one completed order."""
    return customer_ltv.filter(F.col("completed_orders") > 0)


def rpt_cac_and_payback(rpt_customer_ltv: DataFrame) -> DataFrame:
    """Compute customer quality and payback period by first-order month, channel and segment.

    Without spend data, average order value is used as a proxy for customer acquisition cost (CAC).
    ``analytics.marketing.compute_cac_from_spend`` uses actual spend instead.
    """
    cohorts = (
        rpt_customer_ltv.filter(F.col("first_order_month").isNotNull())
        .groupBy("first_order_month", "acquisition_channel", "customer_segment")
        .agg(
            F.count("*").alias("new_subscribers"),
            F.avg("avg_order_value").alias("avg_first_order_value"),
            F.avg("predicted_12m_ltv").alias("avg_predicted_12m_ltv"),
            F.avg("observed_ltv").alias("avg_observed_ltv"),
            F.avg("avg_monthly_revenue").alias("avg_monthly_revenue_per_user"),
            F.avg("tenure_months").alias("avg_tenure_months"),
            *[
                F.avg(f"rfm_{metric}_score").alias(f"avg_rfm_{metric}")
                for metric in RFM_WEIGHTS
            ],
        )
    )
    cac_proxy_col = "avg_first_order_value"
    composite = sum(
        F.col(f"avg_rfm_{metric}") * weight for metric, weight in RFM_WEIGHTS.items()
    )
    return cohorts.withColumnRenamed("first_order_month", "cohort_month").withColumns(
        {
            "ltv_to_first_order_ratio": safe_divide(
                "avg_predicted_12m_ltv", cac_proxy_col
            ),
            "estimated_payback_months": safe_divide(
                cac_proxy_col, "avg_monthly_revenue_per_user"
            ),
            "rfm_composite_score": composite,
        }
    )


def _aggregate_revenue_months(mrr: DataFrame) -> DataFrame:
    """Compute each user's active month count and their average and peak monthly revenue."""
    by_user = mrr.filter(~is_movement(CHURNED)).groupBy("user_id")
    return by_user.agg(
        F.count("*").alias("active_revenue_months"),
        safe_divide(decimal_sum("monthly_revenue"), F.count("*")).alias(
            "avg_monthly_revenue"
        ),
        F.max("monthly_revenue").alias("peak_monthly_revenue"),
    )


def _compute_order_cadence(orders: DataFrame) -> DataFrame:
    """Compute the average number of days between completed orders per user.

    Consecutive gaps sum to the span from the first order to the last, so no window is needed.
    """
    span_days = calendar_days_between(F.min("order_date"), F.max("order_date"))
    by_user = orders.filter("is_completed").groupBy("user_id")
    return by_user.agg(
        safe_divide(span_days, F.count("*") - 1).alias("avg_days_between_orders")
    )
