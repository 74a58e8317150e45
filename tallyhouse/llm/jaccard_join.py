"""Exact n-gram Jaccard similarity self-join using a forest of signature trees.

A single tree over the whole corpus would have saturated signatures near its root and prune nothing.
The corpus is therefore partitioned first, without losing any similar pair:

1. Identical shingle sets are deduplicated, and sets with too few shared shingles are filtered out.
2. Similar sets have one of their rarest shared shingles in common (prefix filtering). Sets
   connected through such shingles are assigned to the same tree.
3. Each tree is traversed against itself.

Large near-duplicate clusters are never expanded into all pairs to find their connected component.
Adjacent blocks are compared first, and the traversal then skips nodes known to be connected.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import signature_tree
from tallyhouse.llm.corpus import ROW_KEY, pack_rows_with_key
from tallyhouse.llm.groups import with_group_totals
from tallyhouse.llm.shingles import describe_sets, find_shared_shingles
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import broadcast_if_small, spread_join
from tallyhouse.session import reliable_checkpoint


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents match if their shingle sets have a Jaccard similarity of at least ``threshold``.
    A set contains the distinct n-grams of ``width`` words, with ASCII letters lowercased. A shorter
    text is a single shingle. A null text, or one with no words, has an empty set and never matches.

    ``block_shingles`` sets the size of the blocks that a task compares and does not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    block_shingles: int = signature_tree.BLOCK_SHINGLES

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)


def find_near_duplicate_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``doc_id`` and ``text`` to a connected component of near-duplicates.

    Every row counts as a document, including duplicate rows and rows with a null or duplicate id.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``. The component id is
        the smallest ``doc_id`` in the component, and is null only if all of its ids are null.
    """
    return _assign_components(docs, config).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per component, choosing one with the smallest ``doc_id``."""
    duplicates = _assign_components(docs, config).filter(F.col("component_size") > 1)
    is_canonical = F.struct(*ROW_KEY) == F.col("keeper")
    key_counts = reliable_checkpoint(
        duplicates.groupBy(*ROW_KEY, is_canonical.alias("stays")).count()
    )
    is_unique_canonical = F.col("stays") & (F.col("count") == 1)
    excluded_keys = key_counts.filter(~is_unique_canonical).select(*ROW_KEY)
    repeated_canonical_keys = key_counts.filter(
        F.col("stays") & ~is_unique_canonical
    ).select(*ROW_KEY)

    rows = pack_rows_with_key(docs)
    unique_rows = rows.join(broadcast_if_small(excluded_keys), ROW_KEY, "left_anti")
    repeated_rows = rows.join(
        broadcast_if_small(repeated_canonical_keys), ROW_KEY, "left_semi"
    )
    return unique_rows.unionByName(repeated_rows.dropDuplicates(ROW_KEY)).select(
        "row.*"
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    Unlike the component output, the number of pairs is quadratic in a near-duplicate cluster's size.

    Returns:
        Two DataFrames. The first has one row per pair, with ``set_id``, ``other_set_id`` and
        ``similarity``. The second has one row per input row, with ``doc_id``, ``n_shingles`` and
        ``set_id``, which is null for an empty set.
    """
    doc_sets, shingle_sets, members = _build_forest(docs, config)
    singletons = members.withColumn("label", F.col("set_id"))
    block_assignments = signature_tree.assign_blocks(singletons, config.block_shingles)
    blocks = signature_tree.assemble_blocks(block_assignments, shingle_sets)
    edges = signature_tree.find_edges_in_trees(blocks, config.fraction, spanning=False)
    set_id = F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")
    return (
        edges.toDF("set_id", "other_set_id", "similarity"),
        doc_sets.select("doc_id", "n_shingles", set_id),
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's component id, component size and canonical row key (``keeper``)."""
    doc_sets, shingle_sets, members = _build_forest(docs, config)
    roots = _find_component_roots(shingle_sets, members, config).toDF("set_id", "root")
    rows = spread_join(doc_sets.drop("probes"), broadcast_if_small(roots), "set_id")
    rows = rows.withColumns(
        {"root": F.coalesce("root", "set_id"), "key": F.struct(*ROW_KEY)}
    )

    has_shingles = F.col("n_shingles") > 0
    aggregations = {
        "component_id": F.min("doc_id"),
        "component_size": F.count("*"),
        "keeper": F.min(F.struct(F.isnull("doc_id"), "doc_id", "key"))["key"],
    }
    singleton_columns = {
        "component_id": F.col("doc_id"),
        "component_size": F.lit(1),
        "keeper": F.col("key"),
    }
    non_empty_rows = with_group_totals(
        rows.filter(has_shingles), ["root"], aggregations, ROW_KEY
    )
    return non_empty_rows.unionByName(
        rows.filter(~has_shingles).withColumns(singleton_columns)
    )


def _build_forest(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row set metadata, the candidate sets' shingles, and each candidate's ``tree``."""
    threshold = config.fraction
    doc_sets = reliable_checkpoint(describe_sets(docs, config.width))
    shingle_sets = reliable_checkpoint(
        find_shared_shingles(docs, doc_sets, config.width, threshold)
    )

    # Prefix filter: a match shares at least this many shingles, so one must be in the prefix.
    min_overlap = F.expr(
        f"({threshold.numerator} * n_shingles - 1) div {threshold.denominator} + 1"
    )
    prefix = F.slice("shingles", 1, (F.size("shingles") - min_overlap + 1).cast("int"))
    postings = shingle_sets.select("set_id", F.explode(prefix).alias("shingle"))
    prefix_edges = with_group_totals(
        postings, ["shingle"], {"first": F.min("set_id")}, ["set_id"]
    )
    trees = connected_components(prefix_edges.select("set_id", "first")).toDF(
        "set_id", "tree"
    )
    trees = trees.union(trees.select("tree", "tree").distinct())

    sizes = shingle_sets.select(
        "set_id", "n_shingles", F.size("shingles").alias("n_shared")
    )
    return doc_sets, shingle_sets, reliable_checkpoint(sizes.join(trees, "set_id"))


def _find_component_roots(
    shingle_sets: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each matched set (``node``) to the smallest set id in its component (``root``)."""
    threshold = config.fraction
    block_shingles = config.block_shingles
    tree_labelled = members.withColumn("label", F.col("tree"))
    block_assignments = reliable_checkpoint(
        signature_tree.assign_blocks(tree_labelled, block_shingles)
    )

    # Compare each block together with the next, which fully resolves trees of up to two blocks.
    previous_and_current = F.sequence(F.greatest(F.col("node") - 1, F.lit(0)), "node")
    overlapping = block_assignments.withColumn("node", F.explode(previous_and_current))
    blocks = signature_tree.assemble_blocks(overlapping, shingle_sets)
    local_edges = signature_tree.find_edges_in_blocks(blocks, threshold, spanning=True)
    local_components = connected_components(local_edges.select("one", "other"))

    labelled = block_assignments.join(
        local_components.toDF("set_id", "root"), "set_id", "left"
    )
    labelled = labelled.withColumn("label", F.coalesce("root", "set_id"))
    is_unresolved = (F.max("node") > 1) & (F.min("label") < F.max("label"))
    unresolved = with_group_totals(
        labelled,
        ["tree"],
        {"is_open": is_unresolved},
        ["set_id"],
        having=F.col("is_open"),
    )
    unresolved = reliable_checkpoint(unresolved.select(*tree_labelled.columns))
    if unresolved.isEmpty():
        return local_components

    block_assignments = signature_tree.assign_blocks(unresolved, block_shingles)
    blocks = signature_tree.assemble_blocks(block_assignments, shingle_sets)
    remaining_edges = signature_tree.find_edges_in_trees(
        blocks, threshold, spanning=True
    )
    return connected_components(
        local_components.union(remaining_edges.select("one", "other"))
    )
