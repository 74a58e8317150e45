"""Operations analytics: inventory, fulfilment and daily order volume."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    decimal_sum_or_zero,
    cast_decimals_to_double,
    safe_divide,
)
from tallyhouse.models.dimensions import dim_date
from tallyhouse.models.silver import with_center_name
from tallyhouse.operators.joins import lookup
from tallyhouse.session import reliable_checkpoint
from tallyhouse.settings import Settings

FULFILMENT_PERCENTILES = {"median_hours": 50, "p95_hours": 95}


def inventory_aging(
    slv_inventory_items: DataFrame, brz_distribution_centers: DataFrame
) -> DataFrame:
    """Compute inventory metrics per distribution center and category.

    Includes sell-through rate, days to sell, and the age and cost of unsold stock.
    """
    is_sold = F.col("is_sold")
    days = F.col("days_in_inventory")
    center_id = F.col("product_distribution_center_id").alias("distribution_center_id")
    stock_metrics = slv_inventory_items.groupBy(center_id, "product_category").agg(
        F.count("*").alias("units"),
        F.count_if(is_sold).alias("units_sold"),
        (F.count_if(is_sold) / F.count("*")).alias("sell_through_rate"),
        F.avg(F.when(is_sold, days)).alias("avg_days_to_sell"),
        F.avg(F.when(~is_sold, days)).alias("avg_days_in_stock"),
        F.max(F.when(~is_sold, days)).alias("max_days_in_stock"),
        decimal_sum_or_zero(F.when(~is_sold, F.col("cost")))
        .cast("double")
        .alias("stock_cost"),
    )
    return with_center_name(stock_metrics, brz_distribution_centers).select(
        "distribution_center_id", "distribution_center_name", *stock_metrics.columns[1:]
    )


def fulfilment_times(slv_orders: DataFrame, slv_users: DataFrame) -> DataFrame:
    """Compute hours to ship and deliver per month and buyer country, with exact percentiles.

    Percentiles are computed from a histogram of orders per whole hour, whose size does not depend
    on the number of orders. Negative durations are counted separately as data errors.
    """
    group_cols = ("order_month", "country", "stage")
    hours = F.col("hours")
    order_count = F.col("count")
    stage_cols = [
        F.col(f"hours_to_{stage}").alias(stage) for stage in ("ship", "deliver")
    ]
    histogram = (
        lookup(slv_orders, slv_users.select("user_id", "country"), "user_id")
        .unpivot(["order_month", "country"], stage_cols, "stage", "hours")
        .groupBy(*group_cols, hours)
        .count()
    )

    valid_count = F.when(hours >= 0, order_count).otherwise(0)
    group_window = Window.partitionBy(*group_cols)
    histogram = histogram.withColumns(
        {
            "up_to": F.sum(valid_count).over(group_window.orderBy(hours)),
            "in_all": F.sum(valid_count).over(group_window),
        }
    )

    def percentile(level: int) -> Column:
        reaches_percentile = F.col("up_to") * 100 >= F.col("in_all") * level
        return F.min(F.when((hours >= 0) & reaches_percentile, hours))

    return histogram.groupBy(*group_cols).agg(
        F.sum(order_count).alias("total_orders"),
        F.sum(valid_count).alias("measured_orders"),
        F.sum(F.when(hours < 0, order_count).otherwise(0)).alias("negative_orders"),
        safe_divide(F.sum(valid_count * hours), F.sum(valid_count)).alias("avg_hours"),
        *[
            percentile(level).alias(name)
            for name, level in FULFILMENT_PERCENTILES.items()
        ],
    )


def daily_order_calendar(fct_orders: DataFrame, settings: Settings) -> DataFrame:
    """Return order counts and completed revenue per day, zero-filling days with no orders.

    Uses the date dimension's range, extended to cover any orders outside it.
    """
    is_completed = F.col("is_completed")
    daily_totals = fct_orders.groupBy(F.col("order_date").alias("date_id")).agg(
        F.count("*").alias("total_orders"),
        F.count_if(is_completed).alias("completed_orders"),
        decimal_sum_or_zero(F.when(is_completed, F.col("order_revenue"))).alias(
            "completed_revenue"
        ),
    )
    daily_totals = reliable_checkpoint(cast_decimals_to_double(daily_totals))
    min_date, max_date = daily_totals.agg(F.min("date_id"), F.max("date_id")).first()
    if min_date:
        settings = replace(
            settings,
            calendar_start=min(settings.calendar_start, min_date),
            calendar_end=max(settings.calendar_end, max_date + timedelta(days=1)),
        )
    calendar = dim_date(daily_totals.sparkSession, settings)
    return calendar.join(daily_totals, "date_id", "left").fillna(
        0, daily_totals.columns[1:]
    )
