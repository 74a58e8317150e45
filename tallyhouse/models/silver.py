"""Silver models: cleaned and enriched views with one row per bronze row."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.audit import AUDIT_COLUMNS
from tallyhouse.functions.bands import bucketize
from tallyhouse.functions.dates import (
    calendar_days_between,
    month_start,
    utc_date,
    utc_month,
    elapsed_hours,
)
from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.text import clean_columns, normalized
from tallyhouse.models.channels import with_channel
from tallyhouse.operators.joins import lookup, spread_join
from tallyhouse.operators.running import with_row_number
from tallyhouse.settings import Settings
from tallyhouse.sources.files import broadcast_if_small_files

COMPLETE = "complete"
REFUNDED_STATUSES = ("returned", "cancelled")
ORDER_STATUSES = (COMPLETE, *REFUNDED_STATUSES, "shipped", "processing")

# Exclusive upper bound of each age band. All other ages, including null, go to OLDEST_AGE_BAND.
AGE_LIMITS = {"gen_z": 25, "millennial": 40, "gen_x": 55}
OLDEST_AGE_BAND = "boomer_plus"


def slv_users(brz_users: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Clean user profiles and add acquisition channel, age band and registration cohort."""
    users = brz_users.withColumnRenamed("traffic_source", "raw_traffic_source")
    return with_channel(users, channel_map).select(
        "user_id",
        *clean_columns("first_name", "last_name", "email"),
        "age",
        *clean_columns("gender", "state", "city", "country"),
        "postal_code",
        "latitude",
        "longitude",
        "raw_traffic_source",
        "created_at",
        "acquisition_channel",
        "is_paid_acquisition",
        bucketize("age", operator.lt, AGE_LIMITS, OLDEST_AGE_BAND).alias("age_band"),
        utc_month("created_at").alias("cohort_month"),
        *AUDIT_COLUMNS,
    )


def slv_orders(brz_orders: DataFrame) -> DataFrame:
    """Normalise order status and add completion flags, fulfilment hours and order month."""
    status = F.col("status")
    return brz_orders.withColumn("status", normalized("status")).select(
        "order_id",
        "user_id",
        "num_of_item",
        "created_at",
        "shipped_at",
        "delivered_at",
        "returned_at",
        "created_date",
        "status",
        status.eqNullSafe(COMPLETE).alias("is_completed"),
        (status.isNotNull() & status.isin(*REFUNDED_STATUSES)).alias("is_refunded"),
        elapsed_hours("created_at", "shipped_at").alias("hours_to_ship"),
        elapsed_hours("shipped_at", "delivered_at").alias("hours_to_deliver"),
        month_start("created_date").alias("order_month"),
        *AUDIT_COLUMNS,
    )


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Normalise order line status and add ``is_returned``, based only on ``returned_at``."""
    return lines.withColumns(
        {
            "status": normalized("status"),
            "is_returned": F.col("returned_at").isNotNull(),
        }
    )


def slv_order_items(
    brz_order_items: DataFrame, brz_products: DataFrame, brz_inventory_items: DataFrame
) -> DataFrame:
    """Enrich order lines with uncleaned product attributes, unit cost and margin.

    Unit cost comes from the matching inventory item and falls back to the catalog cost.
    """
    return _join_line_costs(
        brz_order_items, brz_products, brz_inventory_items, spread_join
    )


def prunable_order_items(
    brz_order_items: DataFrame, brz_products: DataFrame, brz_inventory_items: DataFrame
) -> DataFrame:
    """Build ``slv_order_items`` with cost and product joins that Catalyst can prune if unused."""
    return _join_line_costs(brz_order_items, brz_products, brz_inventory_items, lookup)


def line_margins(unit_cost: Column) -> list[Column]:
    """Return an order line's gross margin as an amount and as a fraction of its sale price."""
    margin = F.col("sale_price") - unit_cost
    return [
        margin.alias("gross_margin"),
        safe_divide(margin, "sale_price").alias("gross_margin_pct"),
    ]


def _join_line_costs(
    brz_order_items: DataFrame,
    brz_products: DataFrame,
    brz_inventory_items: DataFrame,
    join_fn: Callable[..., DataFrame],
) -> DataFrame:
    product_columns = (
        "product_name",
        "category",
        "brand",
        "department",
        "retail_price",
    )
    products = brz_products.select(
        "product_id", *product_columns, F.col("cost").alias("list_cost")
    )
    inventory_costs = brz_inventory_items.select(
        "inventory_item_id", F.col("cost").alias("paid_cost")
    )

    lines = clean_order_lines(brz_order_items)
    # Inventory is as large as the order lines, so join it before product columns widen the rows.
    lines = join_fn(
        lines, inventory_costs, "inventory_item_id", spread_by="order_item_id"
    )
    lines = join_fn(lines, products, "product_id", spread_by="order_item_id")

    unit_cost = F.coalesce("paid_cost", "list_cost")
    return lines.select(
        *brz_order_items.drop(*AUDIT_COLUMNS).columns,
        *product_columns,
        unit_cost.alias("unit_cost"),
        *line_margins(unit_cost),
        "is_returned",
        *AUDIT_COLUMNS,
    )


def with_center_name(df: DataFrame, centers: DataFrame) -> DataFrame:
    """Add ``distribution_center_name`` by looking up ``distribution_center_id``."""
    center_names = centers.select("distribution_center_id", "distribution_center_name")
    return lookup(df, broadcast_if_small_files(center_names), "distribution_center_id")


def slv_products(
    brz_products: DataFrame, brz_distribution_centers: DataFrame
) -> DataFrame:
    """Clean products and add the distribution center name and the margin at retail price."""
    margin = F.col("retail_price") - F.col("cost")
    return with_center_name(brz_products, brz_distribution_centers).select(
        "product_id",
        *clean_columns("product_name", "category", "brand", "department"),
        "sku",
        "cost",
        "retail_price",
        margin.alias("standard_margin"),
        safe_divide(margin, "retail_price").alias("standard_margin_pct"),
        "distribution_center_id",
        "distribution_center_name",
        *AUDIT_COLUMNS,
    )


def slv_events(brz_events: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Clean each page event's type and add its acquisition channel and rank within the session."""
    rank_column = "session_event_rank"
    ranked = with_row_number(
        brz_events, rank_column, ["session_id"], ["sequence_number", "event_id"]
    )
    return unranked_events(ranked, channel_map, more=(rank_column,))


def unranked_events(
    brz_events: DataFrame, channel_map: DataFrame, *, more: tuple[str, ...] = ()
) -> DataFrame:
    """Build ``slv_events`` without the session rank, which avoids a shuffle."""
    events = brz_events.withColumnRenamed("traffic_source", "raw_traffic_source")
    return with_channel(events, channel_map).select(
        "event_id",
        "user_id",
        "session_id",
        "sequence_number",
        *clean_columns("event_type"),
        "browser",
        "raw_traffic_source",
        "acquisition_channel",
        "ip_address",
        "city",
        "state",
        "postal_code",
        "uri",
        "created_at",
        "event_date",
        *more,
        *AUDIT_COLUMNS,
    )


def slv_inventory_items(
    brz_inventory_items: DataFrame, settings: Settings
) -> DataFrame:
    """Clean inventory items and add days in inventory, up to the sale date or today if unsold."""
    end_date = F.coalesce(utc_date("sold_at"), F.lit(settings.today))
    return brz_inventory_items.select(
        "inventory_item_id",
        "product_id",
        *clean_columns(
            "product_category", "product_name", "product_brand", "product_department"
        ),
        "product_sku",
        "product_retail_price",
        "product_distribution_center_id",
        "cost",
        "created_at",
        "sold_at",
        "created_date",
        F.col("sold_at").isNotNull().alias("is_sold"),
        calendar_days_between("created_date", end_date).alias("days_in_inventory"),
        *AUDIT_COLUMNS,
    )
