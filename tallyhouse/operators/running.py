"""Running aggregates over groups of any size.

A window function processes a whole group in one task. To avoid that, large groups are
range-partitioned into slices by sort key. The window runs per slice, and the aggregate of all
preceding slices is joined in from a small lookup table. Most groups are too small to need slicing.

Slice boundaries (cut points) are sampled by hashing row values. The sample is roughly uniform over
each group, so slice size is independent of table size. Boundaries affect only how balanced the
slices are, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small, null_safe_join
from tallyhouse.session import reliable_checkpoint

ROWS_PER_SLICE = 250_000
# Approximate number of boundaries searched at each level of the coarse-to-fine slice lookup.
CUTS_PER_SEARCH = 4096

# Sampled boundaries are unevenly spaced. With 5x oversampling, under 1% of slices are oversized.
_BOUNDARIES_PER_SLICE = 5
_SLICE_KEY = ["_group", "_slice"]


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value``, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum that includes the current row and ignores nulls."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum that includes the current row and ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum that includes the current row and ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add running aggregates within each group, in ascending order with nulls first.

    Null is treated as a regular group value, and an empty ``group_by`` means one global group.
    Rows that tie on ``order_by`` share a slice, so end it with a tiebreaker column. This eagerly
    scans a few columns of ``rows`` to find large groups; checkpoint it first if that is costly.
    """
    sort_key = F.struct(*order_by)
    # A literal would be constant-folded, leaving the downstream joins without a join key.
    group_key = F.struct(*group_by) if group_by else F.pmod(F.hash(sort_key), F.lit(1))
    keyed = rows.withColumns({"_group": group_key, "_place": sort_key})
    return _compute_running_aggregates(
        keyed, aggregates, rows_per_slice, seed=0
    ).select(*rows.columns, *aggregates)


def with_row_number(
    rows: DataFrame,
    name: str,
    group_by: Sequence[str],
    order_by: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add a 1-based row number within each group. Tied rows get consecutive numbers."""
    salted = rows.withColumn("_copy", row_position_salt(rows))
    aggregates = {name: running_sum(F.lit(1))}
    numbered = with_running_aggregates(
        salted, group_by, [*order_by, "_copy"], aggregates, rows_per_slice
    )
    return numbered.drop("_copy")


def row_position_salt(rows: DataFrame) -> Column:
    """Return a deterministic salt for duplicate rows from Parquet metadata, or 0 if unavailable."""
    try:
        metadata = rows.metadataColumn("_metadata")
        salt = F.xxhash64(metadata["file_size"], metadata["row_index"])
        rows.select(salt)
    except AnalysisException:
        return F.lit(0).cast("long")
    return salt


def _compute_running_aggregates(
    rows: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    rows_per_slice: int,
    seed: int,
) -> DataFrame:
    """Add running aggregates partitioned by ``_group`` and ordered by ``_place``."""
    sample_interval = max(rows_per_slice // _BOUNDARIES_PER_SLICE, 2)
    is_boundary = (
        F.pmod(F.xxhash64(F.lit(seed), "_group", "_place"), F.lit(sample_interval)) == 0
    )
    boundaries = reliable_checkpoint(
        rows.select("_group", "_place").filter(is_boundary).distinct()
    )
    # A group with only one or two boundaries rarely exceeds the target slice size.
    large_groups = boundaries.groupBy("_group").count().filter(F.col("count") > 2)
    most_cuts = large_groups.agg(F.max("count")).first()[0]
    if not most_cuts:
        return rows.withColumns(_build_window_aggregates(aggregates, "_group"))

    large_groups = broadcast_if_small(large_groups.select("_group"))
    sliced = _assign_slices(
        rows,
        null_safe_join(boundaries, large_groups, ["_group"], "left_semi"),
        most_cuts,
    )

    # A slice's last sort key is the next slice's id, so its running totals join to that slice.
    partial_aggs = [
        spec.aggregate(spec.value).alias(f"_own_{name}")
        for name, spec in aggregates.items()
    ]
    per_slice = null_safe_join(sliced, large_groups, ["_group"], "left_semi").groupBy(
        *_SLICE_KEY
    )
    per_slice = reliable_checkpoint(
        per_slice.agg(F.max("_place").alias("_place"), *partial_aggs).drop("_slice")
    )
    slice_specs = {
        name: replace(spec, value=F.col(f"_own_{name}"))
        for name, spec in aggregates.items()
    }
    prefix_totals = _compute_running_aggregates(
        per_slice, slice_specs, max(rows_per_slice, 100), seed + 1
    ).select(
        "_group",
        F.col("_place").alias("_slice"),
        F.struct(*aggregates).alias("_earlier"),
    )
    joined = null_safe_join(
        sliced,
        broadcast_if_small(reliable_checkpoint(prefix_totals)),
        _SLICE_KEY,
        "left",
    )
    window_aggs = _build_window_aggregates(aggregates, *_SLICE_KEY)
    return joined.withColumns(
        {
            name: spec.combine(F.col("_earlier")[name], window_aggs[name])
            for name, spec in aggregates.items()
        }
    )


def _build_window_aggregates(
    aggregates: Mapping[str, RunningAggregate], *partition_by: str
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_by).orderBy("_place")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        name: spec.aggregate(spec.value).over(window)
        for name, spec in aggregates.items()
    }


def _assign_slices(rows: DataFrame, boundaries: DataFrame, most_cuts: int) -> DataFrame:
    """Add ``_slice``: the last boundary in the group that sorts before the row, or null.

    Groups with many boundaries are searched hierarchically: first in a coarse sample, then only
    between two adjacent sampled boundaries. This keeps boundary arrays from growing with the table.
    """
    null_slice = F.lit(None).cast(rows.schema["_place"].dataType)
    rows, boundaries = (
        df.withColumn("_slice", null_slice) for df in (rows, boundaries)
    )
    for level in reversed(range(math.ceil(math.log(most_cuts, CUTS_PER_SEARCH)))):
        sampled = boundaries.filter(
            F.pmod(F.hash("_place"), F.lit(CUTS_PER_SEARCH**level)) == 0
        )
        boundary_arrays = sampled.groupBy(*_SLICE_KEY).agg(
            F.sort_array(F.collect_list("_place")).alias("_cuts")
        )
        boundary_arrays = broadcast_if_small(reliable_checkpoint(boundary_arrays))
        rows, boundaries = (
            _binary_search_slice(
                null_safe_join(df, boundary_arrays, _SLICE_KEY, "left")
            )
            for df in (rows, boundaries)
        )
    return rows


def _binary_search_slice(rows: DataFrame) -> DataFrame:
    """Advance ``_slice`` to the last boundary in ``_cuts`` before the row, using binary search."""

    def advance_index(index: Column, stride: Column) -> Column:
        precedes_row = F.get("_cuts", index + stride) < F.col("_place")
        return F.when(precedes_row, index + stride).otherwise(index)

    strides = F.lit([2**power for power in reversed(range(20))])
    last_boundary = F.when(
        F.isnotnull("_cuts"),
        F.get("_cuts", F.aggregate(strides, F.lit(-1), advance_index)),
    )
    return rows.withColumn("_slice", F.coalesce(last_boundary, "_slice")).drop("_cuts")
