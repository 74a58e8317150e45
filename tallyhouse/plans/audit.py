"""Audit queries that profile the data stored in a warehouse."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.audit import LOADED_AT
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.running import running_sum, with_running_aggregates
from tallyhouse.plans.catalog import Model
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import reliable_checkpoint
from tallyhouse.sources.tables import Table


def model_sizes(warehouse: Warehouse, models: Iterable[Model]) -> DataFrame:
    """Count each model's rows and columns. Raise ``MissingTableError`` if a model is missing."""
    return union_all(
        warehouse.lean[model.name].agg(
            F.lit(model.layer).alias("layer"),
            F.lit(model.name).alias("model"),
            F.count("*").alias("row_count"),
            F.lit(len(warehouse[model.name].columns))
            .cast("long")
            .alias("column_count"),
        )
        for model in models
    )


def profile_bronze_tables(warehouse: Warehouse, models: Iterable[Model]) -> DataFrame:
    """Return the row count, distinct id count and ``created_at`` range per bronze table and day."""
    return union_all(_profile_by_day(warehouse[model.name], model) for model in models)


def missed_rows(warehouse: Warehouse, models: Iterable[Model]) -> DataFrame:
    """Count the late-arriving source rows missing from each daily bronze partition.

    A longer lookback or a full refresh would backfill the partitions with missed rows.
    """
    return union_all(_count_daily_missed_rows(warehouse, model) for model in models)


def measure_file_skipping(table: Table, column: str) -> DataFrame:
    """Count each daily partition's files and how many of them filters on ``column`` must read.

    ``files_probed`` sums, over the partition's distinct values, the number of files whose min/max
    range contains the value. It is close to ``distinct_values`` for a well-clustered partition.
    """
    partition_column = table.layout.partition_by
    value = F.col(column)
    file_value_counts = table.read().groupBy(
        partition_column, F.col("_metadata.file_name").alias("file"), column
    )
    file_value_counts = reliable_checkpoint(file_value_counts.count())
    file_stats = file_value_counts.groupBy(partition_column, "file").agg(
        F.sum("count").alias("rows"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    )
    # Sweep line over each partition's values: a file's range opens at its min, closes at its max.
    file_ranges = file_stats.dropna(subset="low")
    sweep_events = union_all(
        df.select(
            partition_column,
            F.col(position_column).alias(column),
            F.lit(event_type).alias("closes"),
        )
        for df, position_column, event_type in (
            (file_ranges, "low", -1),
            (
                file_value_counts.filter(value.isNotNull())
                .select(partition_column, column)
                .distinct(),
                column,
                0,
            ),
            (file_ranges, "high", 1),
        )
    )
    aggregates = {"open_files": running_sum(-F.col("closes"))}
    probes = with_running_aggregates(
        sweep_events, [partition_column], [column, "closes"], aggregates
    ).filter("closes = 0")
    return (
        file_stats.unionByName(probes, allowMissingColumns=True)
        .groupBy(partition_column)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("open_files").alias("distinct_values"),
            F.count("file").alias("file_count"),
            F.max("rows").alias("largest_file_rows"),
            F.coalesce(F.sum("open_files"), F.lit(0)).alias("files_probed"),
        )
    )


def _count_daily_missed_rows(warehouse: Warehouse, model: Model) -> DataFrame:
    row_date = F.col(model.layout.partition_by).alias("row_date")
    stored_df = warehouse[model.name].select(row_date, LOADED_AT)
    source_df = warehouse.compute(model.function).select(
        row_date, F.lit(True).alias("in_source")
    )
    return (
        stored_df.unionByName(source_df, allowMissingColumns=True)
        .groupBy(F.lit(model.name).alias("model"), "row_date")
        .agg(
            F.count(LOADED_AT).alias("row_count"),
            (F.count("in_source") - F.count(LOADED_AT)).alias("missed_rows"),
            F.max(LOADED_AT).alias("loaded_at"),
        )
    )


def _profile_by_day(df: DataFrame, model: Model) -> DataFrame:
    partition_column = model.layout.partition_by
    row_date = F.col(partition_column) if partition_column else F.lit(None).cast("date")
    created_at = (
        F.col("created_at")
        if "created_at" in df.columns
        else F.lit(None).cast("timestamp")
    )
    return df.groupBy(F.lit(model.name).alias("model"), row_date.alias("row_date")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(df.columns[0]).alias("distinct_ids"),
        F.min(created_at).alias("first_created_at"),
        F.max(created_at).alias("last_created_at"),
    )
