"""Entry points that build a temporary warehouse from a raw data directory and summarize it."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.audit import profile_bronze_tables, model_sizes
from tallyhouse.plans.build import build_warehouse, publish_models
from tallyhouse.plans.catalog import BRONZE, MODELS, select_models
from tallyhouse.plans.deploy import deploy
from tallyhouse.plans.trial import run_trial_build
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.quarantine import screen_sources
from tallyhouse.runlog.calls import RunContext
from tallyhouse.runlog.store import RunLog
from tallyhouse.settings import Settings


def bronze_full_load(
    spark: SparkSession, source_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Load the seven bronze tables and profile them by day."""
    warehouse = Warehouse(spark, source=source_dir, settings=settings)
    models = select_models([BRONZE])
    publish_models(warehouse, models)
    return profile_bronze_tables(warehouse, models)


def warehouse_full_build(
    spark: SparkSession, source_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Build and check all thirty models, and return the size of each."""
    build = build_warehouse(spark, source_dir, None, settings)
    return model_sizes(build.warehouse, build.models)


def deploy_with_run_log(
    spark: SparkSession,
    source_dir: str,
    settings: Settings | None = None,
    context: RunContext = RunContext(),
) -> DataFrame:
    """Deploy with checks gating downstream models, and return the logged model steps."""
    return (
        deploy(spark, source_dir, None, context, settings)
        .model_steps()
        .drop("bytes_consumed_bytes")
    )


def deploy_cost_accounting(
    spark: SparkSession, source_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Deploy from validated sources, log the run with earlier builds, and return per-step costs."""
    warehouse = Warehouse(spark, source=source_dir)
    run_log = RunLog(spark, warehouse.operations_folder)
    run_log.record(warehouse["build_runs"], warehouse["warehouse_jobs"])
    valid_sources = screen_sources(spark, source_dir).accepted
    deployment = deploy(spark, valid_sources, warehouse.root, RunContext(), settings)

    steps_df = deployment.model_steps()
    built_models = [
        MODELS[step.model_name]
        for step in steps_df.filter("status = 'success'").collect()
    ]
    sizes_df = model_sizes(deployment.warehouse, built_models).withColumnRenamed(
        "model", "model_name"
    )
    return steps_df.join(sizes_df, "model_name", "left").select(
        "invocation_id",
        "model_name",
        "status",
        "row_count",
        "bytes_consumed_bytes",
        F.lit(deployment.bytes_read).cast("long").alias("run_bytes"),
        "run_status",
        F.lit(run_log.summaries.read().count()).cast("long").alias("logged_runs"),
    )


def ci_trial_build(
    spark: SparkSession,
    source_dir: str,
    settings: Settings | None = None,
    subscriber_min_orders: int = 3,
    high_value_revenue: float = 1000,
) -> DataFrame:
    """Build the warehouse and diff it against a trial build with new ``dim_users`` thresholds."""
    production = Warehouse(spark, source=source_dir, settings=settings)
    publish_models(production, select_models())
    trial_settings = replace(
        production.settings,
        subscriber_min_orders=subscriber_min_orders,
        high_value_revenue=high_value_revenue,
    )
    return run_trial_build(
        spark, source_dir, ["dim_users"], production.root, None, trial_settings
    ).differences()
