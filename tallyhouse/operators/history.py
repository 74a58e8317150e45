"""SCD Type 2 history: one row per version of an entity, with its validity period.

Each run compares a full snapshot of a table with the open versions. A new or reappearing key opens
a version, a change in a tracked column closes one and opens the next, and a missing key closes its
version. Changes in untracked columns are ignored: a version keeps its initial values.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.operators.joins import broadcast_if_small, spread_join
from tallyhouse.session import reliable_checkpoint

VERSION_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


@dataclass(frozen=True)
class ScdConfig:
    """Column configuration for an SCD Type 2 table.

    Attributes:
        key: The business key column. It is never null.
        attributes: The columns stored with each version.
        checked: The tracked attributes; a change in any of them opens a new version.
    """

    key: str
    attributes: tuple[str, ...]
    checked: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns of the history table, in order."""
        return (self.key, *self.attributes, *VERSION_COLUMNS)


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the open versions, whose ``valid_to`` is null."""
    return history.filter(F.col("valid_to").isNull())


def build_initial_versions(
    snapshot: DataFrame, config: ScdConfig, run_time: datetime
) -> DataFrame:
    """Build the initial history from ``snapshot``, which must have one row per key."""
    return _to_scd_rows(
        snapshot, config, F.lit(run_time), F.lit(None).cast("timestamp")
    )


def detect_changed_versions(
    history: DataFrame, snapshot: DataFrame, config: ScdConfig, run_time: datetime
) -> DataFrame:
    """Return the versions that a run closes or opens, to be upserted on the key and ``valid_from``.

    Runs are idempotent: a rerun on unchanged data returns no rows. If the data has changed, the
    versions opened by the first attempt are corrected in place.
    """
    version = F.struct(*config.columns)
    stored_df = get_current_versions(history).select(
        config.key, version.alias("stored")
    )
    incoming_df = build_initial_versions(snapshot, config, run_time).select(
        config.key, version.alias("seen")
    )
    stored, incoming = F.col("stored"), F.col("seen")

    def get_tracked_fields(record: Column) -> Column:
        return F.struct(
            *[record[name].alias(name) for name in (config.key, *config.checked)]
        )

    is_correction = (stored["valid_from"] == run_time) & incoming.isNotNull()
    closed = F.when(~is_correction, stored.withField("valid_to", F.lit(run_time)))
    return (
        stored_df.join(incoming_df, config.key, "full")
        .filter(get_tracked_fields(stored) != get_tracked_fields(incoming))
        .select(F.inline(F.array_compact(F.array(closed, incoming))))
    )


def build_history_from_snapshots(
    snapshots: DataFrame,
    config: ScdConfig,
    time_column: str,
    last_run: datetime | None = None,
) -> DataFrame:
    """Build in a single pass the history that one run per full snapshot would produce.

    ``time_column`` identifies a row's snapshot. Each snapshot is deduplicated by key, so a key's
    window holds at most one row per snapshot however often the key occurs. ``last_run`` counts as
    a run even if its snapshot is empty.
    """
    run_time = F.col(time_column)
    next_run = F.col("_next_run")
    runs = snapshots.select(time_column)
    if last_run:
        runs = runs.union(
            snapshots.sparkSession.range(1, numPartitions=1).select(F.lit(last_run))
        )
    next_run_expr = F.lead(run_time).over(Window.orderBy(run_time))
    runs = reliable_checkpoint(runs.distinct().withColumn("_next_run", next_run_expr))
    deduplicated = (
        snapshots.select(config.key, *config.attributes, time_column)
        .dropDuplicates([config.key, time_column])
        .join(broadcast_if_small(runs), time_column)
    )

    key_window = Window.partitionBy(config.key).orderBy(run_time)
    # A version stays open if its key appears in the next run with the same tracked values.
    observed_state = F.struct(run_time.alias("_run"), *config.checked)
    expected_next_state = F.struct(next_run.alias("_run"), *config.checked)
    boundaries = deduplicated.withColumns(
        {
            "_opens": ~F.lag(expected_next_state)
            .over(key_window)
            .eqNullSafe(observed_state),
            "_closes": ~F.lead(observed_state)
            .over(key_window)
            .eqNullSafe(expected_next_state),
        }
    ).filter(F.col("_opens") | F.col("_closes"))

    closed_at = F.when(F.col("_closes"), next_run).otherwise(
        F.lead(next_run).over(key_window)
    )
    versions = boundaries.withColumn("_closed_at", closed_at).filter("_opens")
    return _to_scd_rows(versions, config, run_time, F.col("_closed_at"))


def point_in_time_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time_column: str,
    column_aliases: Mapping[str, str],
) -> DataFrame:
    """Add columns from the version valid at each row's timestamp, or nulls if there is none.

    ``column_aliases`` maps history columns to output names. Versions never overlap, so the join
    cannot duplicate rows, and each row is compared only with the versions of its own key.
    """
    versions = history.select(
        key,
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        *[F.col(name).alias(alias) for name, alias in column_aliases.items()],
    )
    in_validity_period = (F.col("_from") <= F.col(time_column)) & (
        F.col("_to").isNull() | (F.col(time_column) < F.col("_to"))
    )
    joined = spread_join(
        df, versions, key, spread_by=time_column, condition=in_validity_period
    )
    return joined.drop("_from", "_to")


def _to_scd_rows(
    df: DataFrame, config: ScdConfig, valid_from: Column, valid_to: Column
) -> DataFrame:
    return df.select(
        config.key,
        *config.attributes,
        surrogate_key(config.key, F.unix_micros(valid_from)).alias("scd_id"),
        valid_from.alias("updated_at"),
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
    )
