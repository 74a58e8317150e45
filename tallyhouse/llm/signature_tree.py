"""Set similarity search using signature trees and dual-tree traversal.

Each node stores the bitwise OR of its sets' shingle bitmaps, the minimum set size and the maximum
number of shared shingles per set. These give an upper bound on the overlap between two nodes. A
node pair is pruned if that bound cannot meet the threshold for their smallest sets.

The upper levels are DataFrames traversed with joins, ending in blocks of bounded size. Each task
continues the traversal from a pair of blocks down to individual sets, using one bit per distinct
shingle so that the leaf-level bound is the exact intersection size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.groups import with_group_totals
from tallyhouse.operators.running import running_sum, with_running_aggregates
from tallyhouse.session import reliable_checkpoint

BLOCK_SHINGLES = 65_536
# Each set counts as at least this many shingles, which also bounds the number of sets per block.
MIN_WEIGHT = 512
FAN_OUT = 8
SIGNATURE_BITS = 2**15

_TASK_FAN_OUT = 4
_STEP_WORDS = 2**20
_EDGE_SCHEMA = "one long, other long, similarity double"


def assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Partition the ``members`` of each ``tree`` into ``node`` blocks of about ``block_shingles``.

    Members with the same ``label`` are hash-distributed over a contiguous range of blocks, and the
    ranges are ordered by minimum set size. Only labels are sorted, so even a very large group of
    near duplicates contributes a single row to the sort.
    """
    weight = F.least(F.greatest("n_shared", F.lit(MIN_WEIGHT)), F.lit(block_shingles))

    def add_cumulative_weight(labels: DataFrame) -> DataFrame:
        aggregates = {"through": running_sum(F.col("weight"))}
        return with_running_aggregates(
            labels, ["tree"], ["smallest", "label"], aggregates
        )

    totals = {"weight": F.sum(weight), "smallest": F.min("n_shingles")}
    with_totals = with_group_totals(
        members,
        ["tree", "label"],
        totals,
        ["set_id"],
        across_groups=add_cumulative_weight,
    )
    node = F.floor((F.col("through") - 1 - F.pmod("set_id", "weight")) / block_shingles)
    return with_totals.select(*members.columns, node.alias("node"))


def assemble_blocks(assignments: DataFrame, sets: DataFrame) -> DataFrame:
    """Collect the ``sets`` of each ``tree`` and ``node``, with their ``label`` if it is uniform."""
    members = assignments.select("tree", "node", "label", "set_id").join(sets, "set_id")
    member = F.struct("n_shingles", "set_id", "shingles")
    return members.groupBy("tree", "node").agg(
        _common_label().alias("label"),
        F.sort_array(F.collect_list(member)).alias("sets"),
    )


def find_edges_in_blocks(
    blocks: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Return the similar pairs within each block as ``one``, ``other`` and ``similarity``.

    With ``spanning``, link each set to the smallest set id in its connected component instead. This
    preserves the components with at most one row per set, and ``similarity`` is NaN.
    """
    self_pairs = blocks.select("sets", F.slice("sets", 1, 0).alias("other_sets"))
    return self_pairs.mapInArrow(
        partial(_compare_blocks, threshold=threshold, spanning=spanning), _EDGE_SCHEMA
    )


def find_edges_in_trees(
    blocks: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Like ``find_edges_in_blocks``, but over whole trees. Skips node pairs with the same label."""
    blocks = reliable_checkpoint(blocks)
    max_node = blocks.agg(F.max("node")).first()[0] or 0
    levels = [reliable_checkpoint(_compute_block_signatures(blocks))]
    while max_node >= FAN_OUT ** len(levels):
        levels.append(reliable_checkpoint(_build_parent_level(levels[-1])))

    root = F.lit(0).cast("long")
    pairs = (
        levels[-1]
        .select("tree", root.alias("node"), root.alias("other_node"))
        .distinct()
    )
    for level in reversed(levels):
        pairs = _find_candidate_child_pairs(pairs, level, threshold)

    left_blocks = blocks.select("tree", "node", "sets")
    right_blocks = left_blocks.toDF("tree", "other_node", "other_sets")
    is_cross_block = F.col("node") != F.col("other_node")
    other_sets = F.when(is_cross_block, F.col("other_sets")).otherwise(
        F.slice("sets", 1, 0)
    )
    return (
        pairs.join(left_blocks, ["tree", "node"])
        .join(right_blocks, ["tree", "other_node"])
        .select("sets", other_sets.alias("other_sets"))
        .mapInArrow(
            partial(_compare_blocks, threshold=threshold, spanning=spanning),
            _EDGE_SCHEMA,
        )
    )


def _common_label() -> Column:
    is_uniform = (F.min("label") == F.max("label")) & (F.count("label") == F.count("*"))
    return F.when(is_uniform, F.min("label"))


def _compute_block_signatures(blocks: DataFrame) -> DataFrame:
    """Compute each block's size bounds, hashed bitmap and maximum collisions per set (``lost``)."""

    @F.arrow_udf("bitmap array<long>, lost long")
    def compute_signatures(shingles_by_block: pa.Array) -> pa.Array:
        signatures = []
        for block in shingles_by_block:
            bitmap = np.zeros(SIGNATURE_BITS, bool)
            max_collisions = 0
            for shingles in block.values:
                bits = np.unique(shingles.values.to_numpy() % SIGNATURE_BITS)
                bitmap[bits] = True
                max_collisions = max(max_collisions, len(shingles) - len(bits))
            signatures.append((np.packbits(bitmap).view(np.int64), max_collisions))
        return pa.array(
            signatures, pa.struct({"bitmap": pa.list_(pa.int64()), "lost": pa.int64()})
        )

    return blocks.withColumn("signature", compute_signatures("sets.shingles")).select(
        "tree",
        "node",
        "label",
        F.array_min("sets.n_shingles").alias("smallest"),
        F.array_max(
            F.transform("sets.shingles", lambda shingles: F.size(shingles))
        ).alias("most_shared"),
        "signature.*",
    )


def _build_parent_level(level: DataFrame) -> DataFrame:
    empty_bitmap = F.array_repeat(F.lit(0).cast("long"), SIGNATURE_BITS // 64)
    bitmap = F.aggregate(
        F.collect_list("bitmap"),
        empty_bitmap,
        lambda acc, child: F.zip_with(acc, child, lambda a, b: a.bitwiseOR(b)),
    )
    return level.groupBy("tree", F.expr(f"node div {FAN_OUT}").alias("node")).agg(
        _common_label().alias("label"),
        F.min("smallest").alias("smallest"),
        F.max("most_shared").alias("most_shared"),
        bitmap.alias("bitmap"),
        F.max("lost").alias("lost"),
    )


def _find_candidate_child_pairs(
    pairs: DataFrame, level: DataFrame, threshold: Fraction
) -> DataFrame:
    """Expand node pairs into their child pairs in ``level``, keeping those that may add an edge."""
    for node_col in ("node", "other_node"):
        first_child = F.col(node_col) * FAN_OUT
        pairs = pairs.withColumn(
            node_col, F.explode(F.sequence(first_child, first_child + FAN_OUT - 1))
        )
        nodes = level.select(
            "tree", F.col("node").alias(node_col), F.struct("*").alias(f"at_{node_col}")
        )
        pairs = pairs.join(nodes, ["tree", node_col])

    left = F.col("at_node")
    right = F.col("at_other_node")
    popcounts = F.zip_with(
        left["bitmap"], right["bitmap"], lambda a, b: F.bit_count(a.bitwiseAND(b))
    )
    overlap = F.aggregate(
        popcounts, F.least(left["lost"], right["lost"]), lambda acc, n: acc + n
    )
    overlap = F.least(overlap, left["most_shared"], right["most_shared"])
    has_same_label = F.coalesce(left["label"] == right["label"], F.lit(False))
    return pairs.filter(
        (F.col("node") <= F.col("other_node"))
        & ~has_same_label
        & _meets_jaccard_threshold(
            overlap, left["smallest"] + right["smallest"], threshold
        )
    ).select("tree", "node", "other_node")


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


class _TreeLevel(NamedTuple):
    """One level of a task-local signature tree."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    most_shared: np.ndarray

    def parents(self) -> _TreeLevel:
        group_starts = np.arange(0, len(self.smallest), _TASK_FAN_OUT)
        return _TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.most_shared, group_starts),
        )


def _compare_blocks(
    batches: Iterable[pa.RecordBatch], threshold: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Yield edges between ``sets`` and ``other_sets``, or within ``sets`` if there are no others."""
    for batch in batches:
        edges = []
        for left_sets, right_sets in zip(
            batch["sets"], batch["other_sets"], strict=True
        ):
            sets = pa.concat_arrays([left_sets.values, right_sets.values])
            left_idx, right_idx, similarity = _find_similar_pairs(
                _build_leaf_level(sets), len(left_sets), threshold
            )
            set_ids = sets.field("set_id").to_numpy()
            if spanning:
                roots = _find_component_roots(set_ids, left_idx, right_idx)
                is_non_root = roots != set_ids
                edges.append(
                    (
                        set_ids[is_non_root],
                        roots[is_non_root],
                        np.full(is_non_root.sum(), np.nan),
                    )
                )
            else:
                edges.append((set_ids[left_idx], set_ids[right_idx], similarity))
        if edges:
            columns = [np.concatenate(chunks) for chunks in zip(*edges, strict=True)]
            yield pa.record_batch(columns, names=["one", "other", "similarity"])


def _build_leaf_level(sets: pa.StructArray) -> _TreeLevel:
    """Build one leaf per set, with a bit for each shingle found in at least two of these sets."""
    shingles = sets.field("shingles")
    codes = shingles.flatten().dictionary_encode().indices.to_numpy()
    set_idx = np.repeat(np.arange(len(sets)), shingles.value_lengths().to_numpy())
    is_shared = np.bincount(codes) > 1
    mask = is_shared[codes]
    bits = (np.cumsum(is_shared) - 1)[codes[mask]]
    set_idx = set_idx[mask]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_idx, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    sizes = sets.field("n_shingles").to_numpy()
    return _TreeLevel(bitmaps, sizes, np.bincount(set_idx, minlength=len(sets)))


def _find_similar_pairs(
    leaves: _TreeLevel, split: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find similar pairs across ``split``, or self-join the leaves if the right side is empty."""
    is_self_join = split == len(leaves.smallest)
    right_offset = 0 if is_self_join else split
    levels = [
        (
            _TreeLevel(*(field[:split] for field in leaves)),
            _TreeLevel(*(field[right_offset:] for field in leaves)),
        )
    ]
    while max(len(side.smallest) for side in levels[-1]) > _TASK_FAN_OUT:
        levels.append(tuple(side.parents() for side in levels[-1]))

    left_idx = right_idx = np.zeros(1, np.int64)
    left_child, right_child = np.divmod(np.arange(_TASK_FAN_OUT**2), _TASK_FAN_OUT)
    for left, right in reversed(levels):
        left_idx = (left_idx[:, None] * _TASK_FAN_OUT + left_child).ravel()
        right_idx = (right_idx[:, None] * _TASK_FAN_OUT + right_child).ravel()
        is_valid = (left_idx < len(left.smallest)) & (right_idx < len(right.smallest))
        is_valid &= (left_idx <= right_idx) | (not is_self_join)
        left_idx, right_idx = left_idx[is_valid], right_idx[is_valid]
        overlap, size_sum = (
            _overlap_upper_bound(left, right, left_idx, right_idx),
            left.smallest[left_idx],
        )
        size_sum = size_sum + right.smallest[right_idx]
        is_candidate = _meets_jaccard_threshold(overlap, size_sum, threshold)
        left_idx, right_idx, overlap, size_sum = (
            values[is_candidate] for values in (left_idx, right_idx, overlap, size_sum)
        )
    is_distinct = left_idx != right_idx + right_offset
    return (
        left_idx[is_distinct],
        right_idx[is_distinct] + right_offset,
        (overlap / (size_sum - overlap))[is_distinct],
    )


def _overlap_upper_bound(
    left: _TreeLevel, right: _TreeLevel, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    overlap = np.minimum(left.most_shared[left_idx], right.most_shared[right_idx])
    chunk_size = max(_STEP_WORDS // left.bitmaps.shape[1], 1)
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        popcounts = np.bitwise_count(
            left.bitmaps[left_idx[chunk]] & right.bitmaps[right_idx[chunk]]
        )
        overlap[chunk] = np.minimum(
            overlap[chunk], popcounts.sum(axis=1, dtype=np.int64)
        )
    return overlap


def _find_component_roots(
    set_ids: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    roots = set_ids.copy()
    while (roots[left_idx] != roots[right_idx]).any():
        np.minimum.at(roots, left_idx, roots[right_idx])
        np.minimum.at(roots, right_idx, roots[left_idx])
    return roots
