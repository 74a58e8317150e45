"""Streaming ingestion of orders, order lines, inventory and page events into the warehouse.

Unlike the daily batch run, there is no lookback window: rows reach bronze however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.build import publish_models
from tallyhouse.plans.catalog import DAILY_BRONZE, MODELS, Model
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.settings import Settings
from tallyhouse.sources.files import Location
from tallyhouse.sources.literal import create_local_dataframe
from tallyhouse.sources.raw import RawTables


class StreamingWarehouse(Warehouse):
    """A warehouse whose fact tables are rebuilt from bronze after each load, never merged."""

    expects_merges = False


def refresh_warehouse(
    source: RawTables,
    target: str | None,
    settings: Settings | None = None,
    files_per_batch: int | None = None,
) -> Warehouse:
    """Ingest files that arrived since the last call into bronze, then refresh all other models.

    Fact tables are fully rebuilt from bronze. A late-arriving cost or a user's segment change can
    affect facts of any age, so a merge would rewrite nearly every date partition anyway.

    Streaming and daily batch loads cannot be mixed: the first call rejects a non-empty warehouse.
    """
    warehouse = StreamingWarehouse(source.spark, target, source, settings)
    queries = []
    try:
        for model in DAILY_BRONZE:
            queries.append(
                _start_bronze_stream(warehouse, source, model, files_per_batch)
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    remaining_models = [model for model in MODELS.values() if model not in DAILY_BRONZE]
    publish_models(warehouse, remaining_models, full_refresh=True, refresh_lookups=True)
    return warehouse


def _start_bronze_stream(
    warehouse: Warehouse, source: RawTables, model: Model, files_per_batch: int | None
) -> StreamingQuery:
    (raw_table,) = model.inputs
    stream_df = source.stream(raw_table, files_per_batch)
    table = warehouse.table(model.name)
    checkpoint_dir = Location(
        warehouse.spark, f"{warehouse.operations_folder}/feed/{model.name}"
    )
    if not table.exists():
        empty_df = create_local_dataframe(warehouse.spark, [], stream_df.schema)
        table.replace(model.function(empty_df, warehouse.settings))
    elif not checkpoint_dir.exists() and not table.read().isEmpty():
        raise FileExistsError(
            f"{table.path} was loaded by a build; a feed would double its rows"
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(model.function(batch_df, warehouse.settings), f"batch-{batch_id}")

    writer = stream_df.writeStream.foreachBatch(append_batch).option(
        "checkpointLocation", str(checkpoint_dir)
    )
    return writer.trigger(availableNow=True).start()
