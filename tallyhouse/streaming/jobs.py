"""Streaming jobs. Each stores its tables and checkpoint under one root directory."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import calendar_days_between, utc_date, utc_month
from tallyhouse.functions.money import (
    to_decimal,
    decimal_sum_or_zero,
    cast_decimals_to_double,
)
from tallyhouse.functions.text import cleaned, normalized
from tallyhouse.models.bronze import brz_events
from tallyhouse.models.facts import (
    FUNNEL_COUNTERS,
    LINE_VERSION_ORDER,
    SESSION_KEY,
    combined_session_measures,
    session_measures,
    with_session_outcome,
)
from tallyhouse.models.silver import COMPLETE, clean_order_lines
from tallyhouse.operators.joins import filter_by_keys
from tallyhouse.operators.latest import get_latest_per_key
from tallyhouse.plans.catalog import MODELS
from tallyhouse.session import new_scratch_dir
from tallyhouse.settings import Settings
from tallyhouse.sources.literal import create_local_dataframe
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.tables import Layout, Table
from tallyhouse.streaming.deltas import DeltaStore


class StreamingJob(ABC):
    """Base class for streaming raw data into a table under ``root`` or a new scratch directory."""

    name: str

    def __init__(
        self,
        source: RawTables,
        root: str | None = None,
        settings: Settings | None = None,
    ) -> None:
        self.source = source
        self.settings = settings or Settings()
        self.root = root or new_scratch_dir(source.spark)

    @abstractmethod
    def changes(self, files_per_batch: int | None) -> DataFrame:
        """Return the job's input stream."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Retrying the same batch must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result, which is empty before the first batch."""

    def start(
        self, trigger_interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint under ``root`` if there is one.

        With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise
        it processes all available data and terminates.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.changes(files_per_batch)
            .writeStream.foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.root}/progress/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available data and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.read()

    def _no_changes(self) -> DataFrame:
        return create_local_dataframe(self.source.spark, [], self.changes(None).schema)


class EventIngest(StreamingJob):
    """Ingests deduplicated bronze page events, routing those past the lookback to a side table."""

    name = "brz_events"

    @property
    def table(self) -> Table:
        """The table of events that arrived within the lookback window."""
        return Table(
            self.source.spark, f"{self.root}/{self.name}", MODELS[self.name].layout
        )

    @property
    def late_table(self) -> Table:
        """The side table of late-arriving events, partitioned by arrival date."""
        return Table(
            self.source.spark, f"{self.root}/late_events", Layout("arrival_date")
        )

    def changes(self, files_per_batch: int | None) -> DataFrame:
        return self.source.stream("web_events", files_per_batch)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Duplicate events match in every column, so they always land in the same partition.
        events_df = brz_events(
            batch_df, replace(self.settings, run_time=datetime.now(UTC))
        )
        is_late = (
            calendar_days_between("event_date", utc_date("arrived_at"))
            > self.settings.lookback_days
        )
        late_df = events_df.filter(is_late).withColumn(
            "arrival_date", utc_date("arrived_at")
        )
        for table, df in (
            (self.late_table, late_df),
            (self.table, events_df.filter(~is_late)),
        ):
            table.append_missing(get_latest_per_key(df, ["event_id"]), ["event_id"])

    def read(self) -> DataFrame:
        if self.table.exists():
            return self.table.read()
        return brz_events(self._no_changes(), self.settings)


class KeyedJob(StreamingJob):
    """Maintains one row per key by reducing each batch and storing it as a separate delta."""

    key: tuple[str, ...]

    @property
    def deltas(self) -> DeltaStore:
        """The store of this job's per-batch deltas."""
        return DeltaStore(
            self.source.spark, f"{self.root}/{self.name}", self.key, self.reduce
        )

    @abstractmethod
    def reduce(self, df: DataFrame) -> DataFrame:
        """Merge delta rows into one row per key."""

    def delta_of(self, batch_df: DataFrame) -> DataFrame:
        """Compute the delta to store for a batch, with one row per key."""
        return self.reduce(batch_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.deltas.add(self.delta_of(batch_df), batch_id)

    def read(self) -> DataFrame:
        state_df = self.deltas.read()
        return cast_decimals_to_double(
            self.delta_of(self._no_changes()) if state_df is None else state_df
        )


class LatestOrderLines(KeyedJob):
    """Maintains the latest version of each order line, even when updates arrive out of order."""

    name = "order_lines"
    key = ("order_item_id",)

    def changes(self, files_per_batch: int | None) -> DataFrame:
        return clean_order_lines(
            self.source.stream("order_items", files_per_batch)
        ).select(
            F.col("id").alias("order_item_id"),
            "order_id",
            "user_id",
            "product_id",
            "status",
            "is_returned",
            "sale_price",
            *LINE_VERSION_ORDER,
            utc_date("created_at").alias("order_date"),
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.key, LINE_VERSION_ORDER)


class Sessions(KeyedJob):
    """Maintains duration, funnel counts and conversion status per session and user."""

    name = "sessions"
    key = SESSION_KEY

    def changes(self, files_per_batch: int | None) -> DataFrame:
        events_df = self.source.stream("web_events", files_per_batch).dropna(
            subset="session_id"
        )
        return events_df.select(
            *self.key, "created_at", cleaned("event_type").alias("event_type")
        )

    def delta_of(self, batch_df: DataFrame) -> DataFrame:
        return self._sessions(batch_df, session_measures())

    def reduce(self, df: DataFrame) -> DataFrame:
        return self._sessions(df, combined_session_measures())

    def _sessions(self, df: DataFrame, measures: list[Column]) -> DataFrame:
        time_cols = (
            "session_start",
            "session_end",
            "session_date",
            "session_duration_sec",
        )
        sessions_df = with_session_outcome(df.groupBy(*self.key).agg(*measures))
        return sessions_df.select(
            *self.key, *time_cols, "num_events", *FUNNEL_COUNTERS, "converted"
        )


class OrderTotals(KeyedJob):
    """Maintains order totals from the header and line streams, regardless of arrival order.

    Lines that arrive before their header are aggregated into a row with a null ``order_date``,
    which is excluded from the result until the header arrives.
    """

    name = "order_totals"
    key = ("order_id",)

    def changes(self, files_per_batch: int | None) -> DataFrame:
        headers_df = self.source.stream("shop_orders", files_per_batch).select(
            "order_id",
            "user_id",
            utc_date("created_at").alias("order_date"),
            normalized("status").alias("status"),
        )
        lines_df = self.source.stream("order_items", files_per_batch).select(
            "order_id",
            to_decimal("sale_price").alias("order_revenue"),
            F.lit(1).alias("num_line_items"),
            F.col("returned_at").isNotNull().cast("int").alias("num_returned_items"),
        )
        return headers_df.unionByName(lines_df, allowMissingColumns=True).dropna(
            subset="order_id"
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        header_aggs = [
            F.max(name).alias(name) for name in ("user_id", "order_date", "status")
        ]
        line_aggs = _build_sum_columns(
            "order_revenue", "num_line_items", "num_returned_items"
        )
        return df.groupBy(*self.key).agg(*header_aggs, *line_aggs)

    def read(self) -> DataFrame:
        return super().read().filter(F.col("order_date").isNotNull())


class MonthlyRevenue(KeyedJob):
    """Maintains monthly revenue per user by joining the order stream to the static line table."""

    name = "monthly_revenue"
    key = ("revenue_month", "user_id")

    def changes(self, files_per_batch: int | None) -> DataFrame:
        orders_df = self.source.stream("shop_orders", files_per_batch)
        return orders_df.filter(normalized("status") == COMPLETE).select(
            "order_id", "user_id", utc_month("created_at").alias("revenue_month")
        )

    def delta_of(self, batch_df: DataFrame) -> DataFrame:
        lines_df = filter_by_keys(self.source["order_items"], batch_df, "order_id")
        revenue_df = lines_df.groupBy("order_id").agg(
            decimal_sum_or_zero("sale_price").alias("monthly_revenue")
        )
        orders_df = batch_df.join(revenue_df, "order_id", "left")
        return self.reduce(orders_df.withColumn("orders_in_month", F.lit(1)))

    def reduce(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            *_build_sum_columns("orders_in_month", "monthly_revenue")
        )


def _build_sum_columns(*names: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]


JOBS = {
    job.name: job
    for job in (EventIngest, LatestOrderLines, Sessions, OrderTotals, MonthlyRevenue)
}
