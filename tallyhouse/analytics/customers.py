"""Customer analytics: churn status by segment, point-in-time attributes and linked accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import decimal_sum_or_zero
from tallyhouse.models.dimensions import activity_status
from tallyhouse.operators.components import (
    connected_components,
    find_nodes_with_shared_values,
    build_edges_by_shared_value,
)
from tallyhouse.operators.history import point_in_time_join
from tallyhouse.operators.joins import broadcast_if_small, lookup, spread_join
from tallyhouse.session import reliable_checkpoint


def classify_churn_by_segment(
    dim_users: DataFrame, churn_thresholds: DataFrame
) -> DataFrame:
    """Classify each user against their segment's inactivity threshold and LTV target."""
    thresholds = broadcast_if_small(churn_thresholds).withColumnRenamed(
        "segment", "customer_segment"
    )
    status = activity_status(F.col("churn_days"))
    return lookup(dim_users, thresholds, "customer_segment").select(
        "user_id",
        "customer_segment",
        "days_since_last_order",
        "subscriber_status",
        "churn_days",
        "ltv_target_usd",
        status.alias("segment_status"),
        (status != F.col("subscriber_status")).alias("status_changed"),
        (F.col("lifetime_revenue") >= F.col("ltv_target_usd")).alias(
            "meets_ltv_target"
        ),
    )


def attributes_at_purchase(
    fct_order_items: DataFrame, snap_products: DataFrame, snap_users: DataFrame
) -> DataFrame:
    """Join each order item to its product and user attributes as of the purchase time."""
    order_items = fct_order_items.select(
        "order_item_id", "user_id", "product_id", "created_at", "sale_price"
    )
    product_cols = {name: name for name in ("category", "retail_price", "cost")}
    order_items = point_in_time_join(
        order_items,
        snap_products,
        "product_id",
        "created_at",
        {"valid_from": "product_valid_from", **product_cols},
    ).withColumn("discount", F.col("retail_price") - F.col("sale_price"))
    user_cols = {name: name for name in ("country", "city", "acquisition_channel")}
    return point_in_time_join(
        order_items,
        snap_users,
        "user_id",
        "created_at",
        {"valid_from": "user_valid_from", **user_cols},
    )


def linked_accounts(dim_users: DataFrame, slv_events: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared emails and sessions.

    Returns each user with their group's id (its smallest user id), size and lifetime revenue.
    Closed and unknown accounts create no edges.
    """
    user_sessions = find_nodes_with_shared_values(slv_events, "user_id", "session_id")
    user_sessions = reliable_checkpoint(
        spread_join(user_sessions, dim_users.select("user_id"), "user_id", "inner")
    )
    min_user_ids = user_sessions.groupBy("session_id").agg(
        F.min("user_id").alias("first")
    )
    session_edges = spread_join(
        user_sessions, min_user_ids, "session_id", "inner"
    ).select("user_id", "first")
    edges = build_edges_by_shared_value(dim_users, "user_id", "email").union(
        session_edges
    )
    components = connected_components(edges).toDF("user_id", "group_id")

    members = reliable_checkpoint(
        dim_users.join(components, "user_id", "left").select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            "lifetime_revenue",
        )
    )
    group_totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        decimal_sum_or_zero("lifetime_revenue").cast("double").alias("group_revenue"),
    )
    return spread_join(members.drop("lifetime_revenue"), group_totals, "group_id")
