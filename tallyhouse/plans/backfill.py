"""Backfills for dates the daily run missed and for SCD history that predates the first run."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.snapshots import product_history, user_history, with_closing_day
from tallyhouse.plans.build import BuildResult, build_warehouse
from tallyhouse.plans.catalog import DAILY_BRONZE
from tallyhouse.plans.warehouse import LiveModels, Source, Warehouse
from tallyhouse.settings import Settings

HISTORIES = {"snap_users": user_history, "snap_products": product_history}


def backfill_days(
    spark: SparkSession,
    source: Source,
    target: str,
    start_date: date,
    end_date: date,
    settings: Settings,
) -> BuildResult:
    """Reload ``start_date`` through ``end_date``, including all late-arriving rows.

    Upserts the facts for those dates, rebuilds dimensions and reports, and runs their data quality
    checks. Bronze partitions outside the range are untouched, and reruns create no duplicates.
    """
    selectors = [*(model.name for model in DAILY_BRONZE), "dimensions"]
    backfill_settings = replace(settings, reload_days=(start_date, end_date))
    return build_warehouse(
        spark, source, target, backfill_settings, selectors, downstream=True
    )


def backfill_history(warehouse: Warehouse, name: str) -> DataFrame:
    """Initialize an SCD table from historical extracts, then merge in the current source data.

    Safe to rerun: if the table already exists, its history is kept and only the merge runs.
    """
    live_models = LiveModels(warehouse.spark, warehouse.source, warehouse.settings)
    if not warehouse.has(name):
        warehouse.store(name, with_closing_day(live_models.compute(HISTORIES[name])))
    return warehouse.publish(name, upstream=live_models)
