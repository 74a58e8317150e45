"""Joins that tolerate skew from hot keys and null keys."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import reliable_checkpoint

BROADCAST_BYTES = 32 * 1024**2

# Hash table overhead per row, in addition to the row's fields.
_ROW_OVERHEAD_BYTES = 32
_COALESCE_MAX_PARTITIONS = 10_000_000


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    # Each union reanalyses the accumulated plan, so a balanced tree is cheaper than a linear chain.
    frames = list(frames)
    if len(frames) <= 2:
        return reduce(DataFrame.unionByName, frames)
    mid = len(frames) // 2
    return union_all(frames[:mid]).unionByName(union_all(frames[mid:]))


def measured_bytes(rows: DataFrame) -> int:
    """Estimate the size of ``rows`` in a hash table, measuring nested values as JSON.

    This triggers one Spark job.
    """
    variable_width_columns = [
        F.to_json(name) if "<" in data_type else name
        for name, data_type in rows.dtypes
        if data_type in ("string", "binary") or "<" in data_type
    ]
    lengths = [
        F.coalesce(F.octet_length(column), F.lit(0))
        for column in variable_width_columns
    ]
    row_bytes = sum(lengths, F.lit(_ROW_OVERHEAD_BYTES + 8 * len(rows.columns)))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if ``rows`` measures at most ``limit`` bytes; larger inputs shuffle."""
    return F.broadcast(rows) if measured_bytes(rows) <= limit else rows


def spread_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "left",
    spread_by: str | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``key`` without sending all rows of a skewed key to a single task.

    Adaptive query execution (AQE) splits hot keys, but only if both sides are shuffled for the
    join. A side that was just grouped by ``key`` would normally skip that shuffle.

    ``spread_by`` names a column used to salt null keys. It also prevents a downstream aggregation
    on ``key`` from reusing the join's partitioning, which would put a hot key in a single task.
    """
    left_key = F.col(key)
    right_key = F.col("_other_key")
    join_condition = left_key == right_key
    if spread_by:
        salt = F.hash(spread_by).cast(rows.schema[key].dataType)
        join_condition = (
            F.coalesce(left_key, salt) == right_key
        ) & left_key.isNotNull()
    if condition is not None:
        join_condition &= condition
    # This coalesce merges no partitions. It only hides the existing partitioning from the planner.
    right_df = other.withColumnRenamed(key, "_other_key").coalesce(
        _COALESCE_MAX_PARTITIONS
    )
    return rows.join(right_df, join_condition, how).drop("_other_key")


def lookup(
    rows: DataFrame, dimension: DataFrame, key: str, spread_by: str | None = None
) -> DataFrame:
    """Left join the dimension's attributes on ``key``, leaving nulls for unmatched rows.

    Grouping the dimension by its key guarantees that the join cannot duplicate rows, so Catalyst
    can prune both the join and the dimension scan when none of the added columns are used.
    This costs an extra shuffle of the dimension, unless it was just grouped by that key. If the
    added columns are always used and the key is unique, ``spread_join`` is cheaper.
    """
    attributes = [
        F.any_value(name).alias(name) for name in dimension.columns if name != key
    ]
    return spread_join(
        rows, dimension.groupBy(key).agg(*attributes), key, "left", spread_by
    )


def null_safe_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on the ``key`` columns using null-safe equality."""
    right_keys = {name: f"_other_{name}" for name in key}
    join_condition = reduce(
        operator.and_, (F.col(name).eqNullSafe(F.col(right_keys[name])) for name in key)
    )
    return rows.join(other.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def filter_by_range(rows: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is null or within that column's min/max range in ``other``.

    The predicate is pushed down to the Parquet scan. If ids increase over time, filtering by a
    recent batch skips all older files based on their statistics.
    """
    min_value, max_value = other.agg(F.min(column), F.max(column)).first()
    return rows.filter(F.col(column).between(min_value, max_value) | F.isnull(column))


def filter_by_keys(
    rows: DataFrame, other: DataFrame, *key: str, limit: int = BROADCAST_BYTES
) -> DataFrame:
    """Keep only the rows whose key appears in ``other``, using a null-safe semi join.

    The keys are broadcast if they measure at most ``limit`` bytes; otherwise the join shuffles.
    In both cases a range filter on the first key column is pushed down to the scan.
    """
    keys = reliable_checkpoint(other.select(*key).distinct())
    in_range = filter_by_range(rows, keys, key[0])
    return null_safe_join(in_range, broadcast_if_small(keys, limit), key, "left_semi")
