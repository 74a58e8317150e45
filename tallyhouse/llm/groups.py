"""Group aggregates joined back to every row, salted so that no group has to fit in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import null_safe_join

# One salt bucket for each bit of a long bitmask.
SALT_BUCKETS = 64


def with_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregations: Mapping[str, Column],
    spread_by: Sequence[str],
    having: Column | None = None,
    across_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add group aggregates to each row, keeping only groups that satisfy ``having``.

    This is equivalent to a window partitioned by ``group_cols``, with null as an ordinary key
    value. Groups are pre-aggregated and joined back with a salt derived from a hash of
    ``spread_by``. Each group tracks its salt buckets in a bitmask and its aggregates are replicated
    only to those, so small groups add no overhead. Adaptive query execution splits any bucket that
    is still too large.

    ``across_groups`` may add further columns to the aggregated DataFrame. ``df`` is read twice.
    """
    salted_rows = df.withColumn(
        "_lane", F.pmod(F.xxhash64(*spread_by), F.lit(SALT_BUCKETS)).cast("int")
    )
    groups = salted_rows.groupBy(*group_cols).agg(
        *[agg_expr.alias(name) for name, agg_expr in aggregations.items()],
        F.bit_or(F.expr("shiftleft(1L, _lane)")).alias("_lanes"),
    )
    if having is not None:
        groups = groups.filter(having)
    if across_groups:
        groups = across_groups(groups)
    salted_groups = (
        groups.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
        )
        .filter(F.bit_get("_lanes", "_lane") == 1)
        .drop("_lanes")
    )
    return null_safe_join(
        salted_rows, salted_groups, [*group_cols, "_lane"], "inner"
    ).drop("_lane")
