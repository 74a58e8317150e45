"""Bronze layer: all raw rows, unchanged, with standardized column names and audit columns."""

from pyspark.sql import DataFrame

from tallyhouse.functions.audit import build_audit_columns
from tallyhouse.functions.dates import utc_date
from tallyhouse.settings import Settings


def brz_users(shop_users: DataFrame, settings: Settings) -> DataFrame:
    """Ingest user accounts."""
    users = shop_users.withColumnRenamed("id", "user_id")
    return users.withColumns(build_audit_columns("brz_users", settings))


def brz_orders(shop_orders: DataFrame, settings: Settings) -> DataFrame:
    """Ingest order headers and add the UTC order date."""
    orders = shop_orders.withColumn("created_date", utc_date("created_at"))
    return orders.withColumns(build_audit_columns("brz_orders", settings))


def brz_order_items(order_items: DataFrame, settings: Settings) -> DataFrame:
    """Ingest every received version of each order line and add the UTC order date."""
    order_lines = order_items.withColumnRenamed("id", "order_item_id")
    order_lines = order_lines.withColumn("created_date", utc_date("created_at"))
    return order_lines.withColumns(build_audit_columns("brz_order_items", settings))


def brz_events(web_events: DataFrame, settings: Settings) -> DataFrame:
    """Ingest web events and add the UTC event date."""
    events = web_events.withColumnRenamed("id", "event_id")
    events = events.withColumn("event_date", utc_date("created_at"))
    return events.withColumns(build_audit_columns("brz_events", settings))


def brz_products(products: DataFrame, settings: Settings) -> DataFrame:
    """Ingest the product catalog."""
    catalog = products.withColumnsRenamed({"id": "product_id", "name": "product_name"})
    return catalog.withColumns(build_audit_columns("brz_products", settings))


def brz_inventory_items(inventory_items: DataFrame, settings: Settings) -> DataFrame:
    """Ingest inventory items and add the UTC date each was stocked."""
    inventory = inventory_items.withColumnRenamed("id", "inventory_item_id")
    inventory = inventory.withColumn("created_date", utc_date("created_at"))
    return inventory.withColumns(build_audit_columns("brz_inventory_items", settings))


def brz_distribution_centers(
    distribution_centers: DataFrame, settings: Settings
) -> DataFrame:
    """Ingest distribution centers."""
    centers = distribution_centers.withColumnsRenamed(
        {"id": "distribution_center_id", "name": "distribution_center_name"}
    )
    return centers.withColumns(
        build_audit_columns("brz_distribution_centers", settings)
    )
