"""Entry points for running analyses on a built warehouse or a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import customers, marketing, operations, revenue
from tallyhouse.models.snapshots import product_history, user_history
from tallyhouse.operators.latest import get_latest_per_key
from tallyhouse.plans.warehouse import Warehouse, open_models
from tallyhouse.settings import Settings
from tallyhouse.sources.lookups import read_lookup_csv


def mrr_bridge(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Reconcile each month's opening and closing recurring revenue."""
    return open_models(spark, folder, settings).compute(revenue.mrr_bridge)


def first_order_cohort_retention(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Compute monthly retention for first-purchase cohorts."""
    return open_models(spark, folder, settings).compute(
        revenue.first_order_cohort_retention
    )


def category_revenue_allocated(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Allocate revenue and margin to categories at the order item level."""
    return open_models(spark, folder, settings).compute(
        revenue.category_revenue_allocated
    )


def churn_by_segment_threshold(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    thresholds_csv: str | None = None,
) -> DataFrame:
    """Reclassify each user using their segment's inactivity threshold.

    Thresholds come from the CSV file if given, otherwise the warehouse lookup, then the defaults.
    """
    models = open_models(spark, folder, settings)
    lookup_name = "churn_thresholds"
    thresholds = (
        read_lookup_csv(spark, lookup_name, thresholds_csv)
        if thresholds_csv
        else models[lookup_name]
    )
    return customers.classify_churn_by_segment(models.lean["dim_users"], thresholds)


def linked_accounts(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Group accounts linked by shared emails and sessions."""
    return open_models(spark, folder, settings).compute(customers.linked_accounts)


def touch_attribution(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Attribute completed orders to their first-touch and last-touch channels."""
    return open_models(spark, folder, settings).compute(marketing.touch_attribution)


def session_funnel(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Count sessions at each stage of the purchase funnel."""
    return open_models(spark, folder, settings).compute(marketing.session_funnel)


def approx_monthly_visitors(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate distinct sessions and visitors by month and channel, with subtotals."""
    return open_models(spark, folder, settings).compute(marketing.approximate_visitors)


def inventory_aging(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Report sell-through and the age and cost of unsold stock."""
    return open_models(spark, folder, settings).compute(operations.inventory_aging)


def fulfilment_times(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Report shipping and delivery times by month and country."""
    return open_models(spark, folder, settings).compute(operations.fulfilment_times)


def daily_order_calendar(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Join daily order volume to the date dimension."""
    return open_models(spark, folder, settings).compute(operations.daily_order_calendar)


def attributes_at_purchase(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Join each order item to its product and user attributes as of the purchase time.

    A warehouse stores both history tables. For raw tables, they are rebuilt from the extracts.
    """
    models = open_models(spark, folder, settings)
    if isinstance(models, Warehouse):
        return models.compute(customers.attributes_at_purchase)
    return customers.attributes_at_purchase(
        models.lean["fct_order_items"],
        models.compute(product_history, present=models["products"]),
        models.compute(user_history, present=models["shop_users"]),
    )


def latest_events(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the latest page event per user and raw event type."""
    key_cols = ["user_id", "event_type"]
    events = open_models(spark, folder, settings)["brz_events"].select(
        *key_cols, "event_id", "session_id", "traffic_source", "uri", "created_at"
    )
    return get_latest_per_key(events, key_cols, ["created_at", "event_id"])
