"""Ranks and exact quantiles that never sort a large input in one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.running import (
    ROWS_PER_SLICE,
    running_sum,
    with_running_aggregates,
)
from tallyhouse.session import reliable_checkpoint


@dataclass(frozen=True)
class RankSpec:
    """A ranking by ascending ``sort_key``, partitioned by the ``within`` columns."""

    sort_key: Column
    within: tuple[str, ...] = ()


def rank_descending(measure: str, within: tuple[str, ...] = ()) -> RankSpec:
    """Return a spec that ranks a numeric column in descending order, with nulls last."""
    value = F.col(measure)
    return RankSpec(
        F.struct(value.isNull().alias("is_null"), (-value).alias("negated")), within
    )


def with_ranks(
    df: DataFrame,
    rank_specs: Mapping[str, RankSpec],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add rank columns with SQL ``RANK`` semantics: ties share a rank and leave a gap (1, 1, 3).

    Rows are first aggregated to a count per distinct value, so ties add no cost. The running sum
    of those counts is then computed in slices.
    """
    df = reliable_checkpoint(df)
    ranked = df
    for name, spec in rank_specs.items():
        join_keys = [*spec.within, "_sort_key"]
        value_counts = df.groupBy(
            *spec.within, spec.sort_key.alias("_sort_key")
        ).count()
        value_ranks = _with_preceding_row_count(
            value_counts, spec.within, rows_per_slice
        ).select(*join_keys, (F.col("_before") + 1).alias(name))
        ranked = ranked.withColumn("_sort_key", spec.sort_key)
        ranked = null_safe_join(ranked, value_ranks, join_keys, "left").drop(
            "_sort_key"
        )
    return ranked


def exact_quantile(
    df: DataFrame, column: str, probability: float, rows_per_slice: int = ROWS_PER_SLICE
) -> float | None:
    """Return the exact quantile of a column's non-null values, or ``None`` if there are none.

    The result is linearly interpolated at position ``probability * (n - 1)`` of the sorted values.
    Spark's built-in ``percentile`` collects every distinct value in one task; this function finds
    the two neighbouring values with a running count computed in slices.
    """
    value = F.col(column).cast("double").alias("_sort_key")
    value_counts = reliable_checkpoint(
        df.filter(F.col(column).isNotNull()).groupBy(value).count()
    )
    row_count = value_counts.agg(F.sum("count")).first()[0]
    if not row_count:
        return None

    position = probability * (row_count - 1)
    lower_index = math.floor(position)
    upper_index = math.ceil(position)
    neighbours = _with_preceding_row_count(value_counts, (), rows_per_slice).filter(
        (F.col("_before") <= upper_index)
        & (F.col("_before") + F.col("count") > lower_index)
    )
    lower_value, upper_value = neighbours.agg(
        F.min("_sort_key"), F.max("_sort_key")
    ).first()
    return lower_value + (position - lower_index) * (upper_value - lower_value)


def _with_preceding_row_count(
    value_counts: DataFrame, within: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Add ``_before``, the number of rows in the group that sort before each ``_sort_key``."""
    aggregates = {"_through": running_sum(F.col("count"))}
    cumulative_counts = with_running_aggregates(
        value_counts, within, ["_sort_key"], aggregates, rows_per_slice
    )
    return cumulative_counts.withColumn("_before", F.col("_through") - F.col("count"))
