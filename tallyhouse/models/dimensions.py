"""Gold dimensions: users, products, distribution centers and dates."""

import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.bands import bucketize
from tallyhouse.functions.dates import calendar_days_between, utc_date, utc_month
from tallyhouse.functions.keys import named_surrogate_key, surrogate_key
from tallyhouse.functions.money import decimal_sum, cast_decimals_to_double
from tallyhouse.models.silver import COMPLETE
from tallyhouse.models.snapshots import PRODUCT_TRACKING
from tallyhouse.operators.history import VERSION_COLUMNS, get_current_versions
from tallyhouse.settings import Settings

SEGMENTS = ("high_value", "standard", "low_value")
SUBSCRIBER_STATUSES = ("active", "churned", "never_ordered")

# Sentinel value of days_since_last_order for users with no orders.
NEVER_ORDERED_DAYS = 9999

SUNDAY, SATURDAY = 1, 7


def activity_status(inactivity_days: Column | int) -> Column:
    """Classify a user's status by an inactivity threshold in days. Orders of any status count."""
    return (
        F.when(F.col("total_orders") == 0, "never_ordered")
        .when(F.col("days_since_last_order") <= inactivity_days, "active")
        .otherwise("churned")
    )


def dim_users(
    snap_users: DataFrame,
    slv_orders: DataFrame,
    slv_order_items: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Enrich current users with lifetime orders, revenue, subscriber status and value segment."""
    count_cols = ["total_orders", "completed_orders"]
    amount_cols = ["lifetime_revenue", "lifetime_gross_margin", "avg_order_item_price"]
    users = (
        get_current_versions(snap_users)
        .join(_aggregate_user_orders(slv_orders), "user_id", "left")
        .join(_aggregate_user_spend(slv_order_items), "user_id", "left")
        .fillna(0, count_cols + amount_cols)
    )

    recency_days = calendar_days_between(
        utc_date("last_order_at"), F.lit(settings.today)
    )
    users = users.withColumn(
        "days_since_last_order", F.coalesce(recency_days, F.lit(NEVER_ORDERED_DAYS))
    )
    thresholds = {
        "high_value": settings.high_value_revenue,
        "standard": settings.standard_revenue,
    }
    return users.select(
        named_surrogate_key("user_sk"),
        "user_id",
        "email",
        "first_name",
        "last_name",
        "city",
        "state",
        "country",
        "acquisition_channel",
        "age_band",
        "cohort_month",
        F.col("created_at").alias("registered_at"),
        *count_cols,
        "first_order_at",
        "last_order_at",
        utc_month("first_order_at").alias("first_order_month"),
        utc_month("last_order_at").alias("last_order_month"),
        "days_since_last_order",
        *amount_cols,
        (F.col("total_orders") >= settings.subscriber_min_orders).alias(
            "is_subscriber"
        ),
        activity_status(settings.inactivity_days).alias("subscriber_status"),
        bucketize("lifetime_revenue", operator.ge, thresholds, "low_value").alias(
            "customer_segment"
        ),
        *VERSION_COLUMNS,
    )


def sales_measures() -> dict[str, Column]:
    """Return aggregate expressions for sales, margin and returns over order lines."""
    return {
        "total_orders": F.count_distinct("order_id"),
        "total_units_sold": F.count("*"),
        "total_revenue": decimal_sum("sale_price").cast("double"),
        "avg_sale_price": F.avg("sale_price"),
        "total_gross_margin": decimal_sum("gross_margin").cast("double"),
        "avg_gross_margin_pct": F.avg("gross_margin_pct"),
        "total_returns": F.count_if("is_returned"),
        "return_rate": F.count_if("is_returned") / F.count("*"),
    }


def dim_products(snap_products: DataFrame, slv_order_items: DataFrame) -> DataFrame:
    """Enrich current products with lifetime sales over lines of any status (zero if unsold)."""
    measures = sales_measures()
    sales = slv_order_items.groupBy("product_id").agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    products = get_current_versions(snap_products).join(sales, "product_id", "left")
    return products.fillna(0, list(measures)).select(
        named_surrogate_key("product_sk"),
        "product_id",
        *PRODUCT_TRACKING.attributes,
        *measures,
        *VERSION_COLUMNS,
    )


def dim_distribution_centers(brz_distribution_centers: DataFrame) -> DataFrame:
    """Build the distribution center dimension with a surrogate key."""
    key = surrogate_key("distribution_center_id").alias("distribution_center_sk")
    return brz_distribution_centers.select(key, "*").drop("_source_model")


def dim_date(spark: SparkSession, settings: Settings) -> DataFrame:
    """Build one row per day of the configured range, with Sunday as day 1 and ISO week numbers."""
    offsets = spark.range(
        (settings.calendar_end - settings.calendar_start).days, numPartitions=1
    )
    day = F.date_add(F.lit(settings.calendar_start), F.col("id").cast("int"))
    is_weekend = F.dayofweek(day).isin(SUNDAY, SATURDAY)
    return offsets.select(
        day.alias("date_id"),
        day.alias("date_day"),
        F.dayofweek(day).cast("long").alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_of_week_name"),
        F.date_format(day, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(day).cast("long").alias("day_of_month"),
        F.dayofyear(day).cast("long").alias("day_of_year"),
        F.weekofyear(day).cast("long").alias("week_of_year"),
        F.month(day).cast("long").alias("month_of_year"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.date_format(day, "MMM").alias("month_name_short"),
        F.quarter(day).cast("long").alias("quarter_of_year"),
        F.year(day).cast("long").alias("year_number"),
        *[
            F.trunc(day, unit).alias(f"{unit}_start")
            for unit in ("month", "quarter", "year")
        ],
        is_weekend.alias("is_weekend"),
        (~is_weekend).alias("is_weekday"),
    )


def _aggregate_user_orders(orders: DataFrame) -> DataFrame:
    """Compute order counts and first and last order timestamps per user, across all statuses."""
    return orders.groupBy("user_id").agg(
        F.count("*").alias("total_orders"),
        F.count_if("is_completed").alias("completed_orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )


def _aggregate_user_spend(order_lines: DataFrame) -> DataFrame:
    """Aggregate spend per user over completed order lines, regardless of the order's status."""
    by_user = order_lines.filter(F.col("status") == COMPLETE).groupBy("user_id")
    user_spend = by_user.agg(
        decimal_sum("sale_price").alias("lifetime_revenue"),
        decimal_sum("gross_margin").alias("lifetime_gross_margin"),
        F.avg("sale_price").alias("avg_order_item_price"),
    )
    return cast_decimals_to_double(user_spend)
