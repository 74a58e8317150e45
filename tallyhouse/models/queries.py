"""Entry points that build a single model directly from a directory of raw tables.

Each publishes only its own model, as a view or table in a temporary warehouse, and returns the
published rows without the audit columns. For a persistent warehouse, see ``plans.build``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.audit import AUDIT_COLUMNS
from tallyhouse.models.snapshots import CLOSED_ON
from tallyhouse.plans.backfill import backfill_history
from tallyhouse.plans.catalog import MODELS
from tallyhouse.plans.warehouse import LiveModels, Warehouse
from tallyhouse.settings import Settings


def brz_users(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Load user accounts into bronze."""
    return _publish_model("brz_users", LiveModels(spark, folder, settings))


def brz_orders(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Load order headers into bronze, partitioned by date."""
    return _publish_model("brz_orders", LiveModels(spark, folder, settings))


def brz_order_items(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Load order lines into bronze, partitioned by date."""
    return _publish_model("brz_order_items", LiveModels(spark, folder, settings))


def brz_events(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Load web events into bronze, partitioned by date."""
    return _publish_model("brz_events", LiveModels(spark, folder, settings))


def brz_products(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Load the product catalog into bronze."""
    return _publish_model("brz_products", LiveModels(spark, folder, settings))


def brz_inventory_items(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Load inventory items into bronze, partitioned by date."""
    return _publish_model("brz_inventory_items", LiveModels(spark, folder, settings))


def slv_users(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Publish cleaned user profiles with channel, age band and cohort."""
    return _publish_model("slv_users", LiveModels(spark, folder, settings))


def slv_orders(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Publish orders with status flags, fulfilment hours and order month."""
    return _publish_model("slv_orders", LiveModels(spark, folder, settings))


def slv_order_items(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Publish order lines with product attributes, unit cost and margin."""
    return _publish_model("slv_order_items", LiveModels(spark, folder, settings))


def slv_products(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Publish the cleaned product catalog with distribution center and list margin."""
    return _publish_model("slv_products", LiveModels(spark, folder, settings))


def slv_events(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Publish cleaned web events with channel and position in the session."""
    return _publish_model("slv_events", LiveModels(spark, folder, settings))


def slv_inventory_items(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Publish cleaned inventory items with days in stock."""
    return _publish_model("slv_inventory_items", LiveModels(spark, folder, settings))


def dim_users(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Build the user dimension with status and value segment."""
    return _publish_model("dim_users", LiveModels(spark, folder, settings))


def dim_products(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Build the product dimension with lifetime sales."""
    return _publish_model("dim_products", LiveModels(spark, folder, settings))


def dim_distribution_centers(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Build the distribution center dimension."""
    return _publish_model(
        "dim_distribution_centers", LiveModels(spark, folder, settings)
    )


def fct_orders(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Build the full order fact table."""
    return _publish_model("fct_orders", LiveModels(spark, folder, settings))


def fct_order_items(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Build the full order line fact table."""
    return _publish_model("fct_order_items", LiveModels(spark, folder, settings))


def fct_user_sessions(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Build the full session fact table."""
    return _publish_model("fct_user_sessions", LiveModels(spark, folder, settings))


def rpt_mrr(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Report monthly recurring revenue (MRR) movements per user."""
    return _publish_model("rpt_mrr", LiveModels(spark, folder, settings))


def rpt_churn(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Report monthly churn and revenue retention per segment."""
    return _publish_model("rpt_churn", LiveModels(spark, folder, settings))


def rpt_cohort_retention(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Report monthly purchase retention by registration cohort."""
    return _publish_model("rpt_cohort_retention", LiveModels(spark, folder, settings))


def rpt_customer_ltv(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Report each user's lifetime value, order cadence and RFM scores."""
    return _publish_model("rpt_customer_ltv", LiveModels(spark, folder, settings))


def rpt_cac_and_payback(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Report the acquisition cost proxy and payback period per cohort, channel and segment."""
    return _publish_model("rpt_cac_and_payback", LiveModels(spark, folder, settings))


def rpt_subscription_health(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Report monthly executive KPIs."""
    return _publish_model(
        "rpt_subscription_health", LiveModels(spark, folder, settings)
    )


def rpt_product_analytics(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Report and rank each product's completed sales."""
    return _publish_model("rpt_product_analytics", LiveModels(spark, folder, settings))


def rpt_revenue_by_segment(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Report monthly revenue and margin by customer and product segment."""
    return _publish_model("rpt_revenue_by_segment", LiveModels(spark, folder, settings))


def snap_users(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Backfill the user history from earlier extracts, then bring it up to date."""
    warehouse = Warehouse(spark, source=folder, settings=settings)
    return backfill_history(warehouse, "snap_users").drop(CLOSED_ON)


def snap_products(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Backfill the product history from earlier extracts, then bring it up to date."""
    warehouse = Warehouse(spark, source=folder, settings=settings)
    return backfill_history(warehouse, "snap_products").drop(CLOSED_ON)


def _publish_model(name: str, live_models: LiveModels) -> DataFrame:
    warehouse = Warehouse(live_models.spark, settings=live_models.settings)
    if MODELS[name].is_view:
        return warehouse.publish(name, upstream=live_models).drop(*AUDIT_COLUMNS)
    return warehouse.store(name, live_models[name]).drop(*AUDIT_COLUMNS)
