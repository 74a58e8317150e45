"""Incremental load strategies that let a daily run update a table without rebuilding it."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, time
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models import facts
from tallyhouse.models.snapshots import CLOSED_ON, with_closing_day
from tallyhouse.operators.history import ScdConfig, detect_changed_versions
from tallyhouse.settings import Settings
from tallyhouse.sources.tables import Layout, Table

if TYPE_CHECKING:
    from tallyhouse.plans.warehouse import Models

ModelFunction = Callable[..., DataFrame]


class RunOrderError(ValueError):
    """Raised when a run is older than the latest run recorded in an SCD table."""


class Increment(ABC):
    """Base class for strategies that update a model's existing table."""

    # Whether a full refresh may discard the stored rows and recompute them.
    can_be_rebuilt = True

    def all_rows(self, table: Table, inputs: Models, model: ModelFunction) -> DataFrame:
        """Return the rows for a full load."""
        return inputs.compute_whole(model)

    def batch(self, table: Table, inputs: Models, model: ModelFunction) -> DataFrame:
        """Return the batch to pass to ``apply``. Defaults to the model's full output."""
        return inputs.compute_whole(model)

    @abstractmethod
    def apply(self, table: Table, batch_df: DataFrame, settings: Settings) -> None:
        """Write the new or changed rows in ``batch_df`` to the table."""


class ReloadRecentDays(Increment):
    """Overwrite the date partitions in the load window. Late rows outside it are not loaded."""

    def apply(self, table: Table, batch_df: DataFrame, settings: Settings) -> None:
        # Filter on the timestamp rather than the derived date to get Parquet predicate pushdown.
        start_date, end_date = settings.window
        batch_df = batch_df.filter(
            F.col("created_at") >= datetime.combine(start_date, time.min, UTC)
        )
        if settings.reload_days:
            batch_df = batch_df.filter(
                F.col("created_at") <= datetime.combine(end_date, time.max, UTC)
            )
        table.replace_partitions(batch_df)


@dataclass(frozen=True)
class MergeRecent(Increment):
    """Upsert the rows computed by ``recent``, matching on ``key``. Rows are never deleted."""

    recent: ModelFunction
    key: tuple[str, ...]

    def batch(self, table: Table, inputs: Models, model: ModelFunction) -> DataFrame:
        return inputs.compute_whole(self.recent)

    def apply(self, table: Table, batch_df: DataFrame, settings: Settings) -> None:
        table.merge(batch_df, self.key)


class MergeSessions(Increment):
    """Upsert the sessions active in the load window without re-aggregating their event history.

    An auxiliary table stores partial aggregates per session and day. Events are append-only, so a
    day is re-aggregated only if it falls in the window or its event count has changed.
    """

    def all_rows(self, table: Table, inputs: Models, model: ModelFunction) -> DataFrame:
        daily_table = self.parts_of(table)
        daily_table.replace(inputs.compute(facts.session_parts))
        return facts.sessions_of_parts(daily_table.read(), inputs.lean["dim_users"])

    def batch(self, table: Table, inputs: Models, model: ModelFunction) -> DataFrame:
        daily_table = self.parts_of(table)
        events_df = inputs.lean["slv_events"]
        stale_partitions = set()
        if daily_table.exists():
            daily_table.recover()
            negated_counts_df = daily_table.read().select(
                "event_date", (-F.col("num_events")).alias("gain")
            )
            deltas_by_date = negated_counts_df.union(
                events_df.select("event_date", F.lit(1))
            ).groupBy("event_date")
            is_stale = (F.col("gain") != 0) | F.col("event_date").between(
                *inputs.settings.window
            )
            stale_partitions = daily_table.partitions_of(
                deltas_by_date.agg(F.sum("gain").alias("gain")).filter(is_stale)
            )
            events_df = events_df.filter(
                F.col("event_date").cast("string").isin(sorted(stale_partitions))
            )
        daily_table.replace_partitions(
            facts.session_parts(events_df), emptied=stale_partitions
        )
        return facts.recent_sessions(
            daily_table.read(), inputs.lean["dim_users"], inputs.settings
        )

    def apply(self, table: Table, batch_df: DataFrame, settings: Settings) -> None:
        table.merge(batch_df, facts.SESSION_KEY)

    @staticmethod
    def parts_of(table: Table) -> Table:
        """Return the table of daily partial aggregates for a session fact table."""
        return Table(
            table.spark, f"{table.path}_by_day", Layout("event_date", facts.SESSION_KEY)
        )


@dataclass(frozen=True)
class MergeScdHistory(Increment):
    """Apply an SCD Type 2 merge: close outdated versions and insert new ones."""

    tracking: ScdConfig
    can_be_rebuilt = False

    def apply(self, table: Table, batch_df: DataFrame, settings: Settings) -> None:
        table.recover()
        closed_on = F.col(CLOSED_ON)
        history_df = table.read().filter(
            closed_on.isNull() | (closed_on >= settings.today)
        )
        is_after_run_time = (F.col("valid_from") > settings.run_time) | (
            F.col("valid_to") > settings.run_time
        )
        if not history_df.filter(is_after_run_time).isEmpty():
            raise RunOrderError(
                f"{table.path} already holds a run later than {settings.run_time}"
            )
        changes_df = detect_changed_versions(
            history_df, batch_df, self.tracking, settings.run_time
        )
        table.merge(with_closing_day(changes_df), [self.tracking.key, "valid_from"])
