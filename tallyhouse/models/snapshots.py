"""Snapshot models: SCD Type 2 histories of user profiles and products."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.audit import LOADED_AT
from tallyhouse.functions.dates import utc_date
from tallyhouse.models.bronze import brz_products, brz_users
from tallyhouse.models.silver import slv_products, slv_users
from tallyhouse.operators.history import (
    ScdConfig,
    build_initial_versions,
    build_history_from_snapshots,
)
from tallyhouse.settings import Settings

_USER_TRACKED_COLUMNS = (
    "email",
    "first_name",
    "last_name",
    "state",
    "city",
    "country",
    "raw_traffic_source",
)
USER_TRACKING = ScdConfig(
    key="user_id",
    attributes=(
        *_USER_TRACKED_COLUMNS,
        "acquisition_channel",
        "cohort_month",
        "age_band",
        "created_at",
    ),
    checked=_USER_TRACKED_COLUMNS,
)

PRODUCT_TRACKING = ScdConfig(
    key="product_id",
    attributes=(
        "product_name",
        "category",
        "brand",
        "department",
        "sku",
        "cost",
        "retail_price",
        "standard_margin",
        "standard_margin_pct",
        "distribution_center_id",
        "distribution_center_name",
    ),
    checked=("product_name", "category", "brand", "retail_price", "cost"),
)

# Histories are partitioned by closing date, so a run never rewrites versions closed on past days.
CLOSED_ON = "closed_on"


def with_closing_day(history: DataFrame) -> DataFrame:
    """Add the ``closed_on`` partition column, which is null for open versions."""
    return history.withColumn(CLOSED_ON, utc_date("valid_to"))


def snap_users(slv_users: DataFrame, settings: Settings) -> DataFrame:
    """Build the initial load of the user history."""
    return with_closing_day(
        build_initial_versions(slv_users, USER_TRACKING, settings.run_time)
    )


def snap_products(slv_products: DataFrame, settings: Settings) -> DataFrame:
    """Build the initial load of the product history."""
    return with_closing_day(
        build_initial_versions(slv_products, PRODUCT_TRACKING, settings.run_time)
    )


def user_history(
    user_extracts: DataFrame,
    channel_map: DataFrame,
    settings: Settings,
    *,
    present: DataFrame | None = None,
) -> DataFrame:
    """Backfill user history from past extracts and, if given, the current data in ``present``."""
    snapshots = _extracts_to_bronze(brz_users, user_extracts, present, settings)
    last_run = None if present is None else settings.run_time
    return build_history_from_snapshots(
        slv_users(snapshots, channel_map), USER_TRACKING, LOADED_AT, last_run
    )


def product_history(
    product_extracts: DataFrame,
    brz_distribution_centers: DataFrame,
    settings: Settings,
    *,
    present: DataFrame | None = None,
) -> DataFrame:
    """Backfill product history in the same way as ``user_history``."""
    snapshots = _extracts_to_bronze(brz_products, product_extracts, present, settings)
    last_run = None if present is None else settings.run_time
    silver_snapshots = slv_products(snapshots, brz_distribution_centers)
    return build_history_from_snapshots(
        silver_snapshots, PRODUCT_TRACKING, LOADED_AT, last_run
    )


def _extracts_to_bronze(
    to_bronze: Callable[[DataFrame, Settings], DataFrame],
    extracts: DataFrame,
    present: DataFrame | None,
    settings: Settings,
) -> DataFrame:
    """Convert raw snapshots to the bronze schema, using each extraction time as the load time."""
    past_extracts = to_bronze(
        extracts.filter(F.col("extracted_at") < settings.run_time), settings
    )
    snapshots = past_extracts.withColumn(LOADED_AT, F.col("extracted_at")).drop(
        "extracted_at"
    )
    return (
        snapshots
        if present is None
        else snapshots.unionByName(to_bronze(present, settings))
    )
