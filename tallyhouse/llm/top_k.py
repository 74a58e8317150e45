"""Exact top-k inner-product search on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

A block of vectors is stored as one bitmap per dimension and bit position, with one bit per row.
A query's scores are the weighted sum of the dimensions, computed with AND, OR and XOR on whole
bitmaps. The top rows are then selected by scanning the sum's slices from most to least
significant. Any remaining candidates are exact ties, which are broken by ascending id.

Query blocks are joined to index blocks, so neither side is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import get_shuffle_partitions
from tallyhouse.session import reliable_checkpoint

SCALE = 1024
BLOCK_ROWS = 4096
BLOCK_QUERIES = 1024

# Sums are precomputed for every subset of this many dimensions, so each group needs one addition.
_DIMS_PER_GROUP = 4
# Maximum bitmap words per slice for a batch of queries, sized to fit in the CPU cache.
_BATCH_WORDS = 2**15

_INDEX_SCHEMA = (
    "block long, vec_ids array<long>, lowest long, digits int, slices binary"
)
_SEARCH_RESULT_SCHEMA = (
    "query_id long, query_hash long, vec_id long, score long, overflow double"
)


def quantise_embeddings(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``embedding`` component x to floor(scale * x).

    Rows are dropped if their id or vector is null, or if any component is null, non-finite, or too
    large for 62 bits after scaling.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Also rejects null and NaN: a null component yields null, and Spark sorts NaN above all numbers.
    is_in_range = F.forall(scaled, lambda x: F.abs(x) < 2.0**62)
    valid_df = embeddings.filter(F.isnotnull("vec_id") & is_in_range)
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Build a bit-sliced index from the output of ``quantise_embeddings``.

    The index has one row per block, requires no shuffle to build, and can be persisted.
    """
    input_df = vectors.select("vec_id", "vector")
    # Checkpoint because a retried task may read rows in another order and build different blocks.
    return reliable_checkpoint(
        input_df.mapInArrow(
            partial(_build_bit_sliced_blocks, block_rows=block_rows), _INDEX_SCHEMA
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` indexed rows by inner product, excluding rows with its own id.

    Shorter vectors are zero-padded. Duplicate index rows are ranked separately. Identical queries
    are deduplicated, while different queries that share an id are evaluated independently.

    Args:
        index: Output of ``build_index``.
        queries: Query vectors from ``quantise_embeddings``.
        k: Maximum number of rows to return per query.
        block_queries: Approximate number of queries a task processes at a time.

    Returns:
        ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``. Ties are broken by ascending
        id. A score that overflows a long is clamped, but still ranked by its unclamped value.
    """
    queries = reliable_checkpoint(
        queries.select(
            "vec_id", "vector", F.xxhash64("vec_id", "vector").alias("hash")
        ).distinct()
    )
    n_batches = max(math.ceil(queries.count() / block_queries), 1)
    # Replicate each query batch across enough index buckets to keep the cluster fully utilised.
    n_buckets = math.ceil(4 * get_shuffle_partitions(index.sparkSession) / n_batches)
    query_batches = (
        queries.groupBy(F.pmod("hash", F.lit(n_batches)).alias("batch"))
        .agg(F.collect_list(F.struct("vec_id", "hash", "vector")).alias("queries"))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))))
    )
    index_blocks = index.withColumn(
        "lane", F.pmod("block", F.lit(n_buckets))
    ).withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(n_batches - 1))))
    candidates = index_blocks.join(query_batches, ["lane", "batch"]).mapInArrow(
        partial(_search, k=k), _SEARCH_RESULT_SCHEMA
    )

    query_window = Window.partitionBy("query_id", "query_hash")
    rank_window = query_window.orderBy(F.desc("score"), F.desc("overflow"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, padding)).view("<u8")


def _unpack_bits(bitmaps: np.ndarray, count: int) -> np.ndarray:
    return np.unpackbits(
        bitmaps.view(np.uint8), axis=-1, count=count, bitorder="little"
    )


def _build_bit_sliced_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with rows sorted by id. Values are offset by the block minimum to be unsigned."""
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            block = batch.slice(start, block_rows).sort_by("vec_id")
            max_dims = max(block["vector"].value_lengths().to_numpy().max(), 1)
            values = _to_matrix(
                block["vector"], max_dims + -max_dims % _DIMS_PER_GROUP
            ).T
            min_value = int(values.min())
            values = values - min_value
            n_bits = max(int(values.max()).bit_length(), 1)
            slices = [
                _pack_bits((values >> bit_idx & 1).astype(bool))
                for bit_idx in range(n_bits)
            ]
            vec_ids = block["vec_id"].to_numpy()
            yield pa.record_batch(
                {
                    "block": [hash(tuple(vec_ids.tolist()))],
                    "vec_ids": [vec_ids],
                    "lowest": [min_value],
                    "digits": pa.array([n_bits], pa.int32()),
                    "slices": [np.stack(slices).tobytes()],
                }
            )


def _search(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            vec_ids = batch["vec_ids"][row_idx].values.to_numpy()
            shape = (batch["digits"][row_idx].as_py(), -1, math.ceil(len(vec_ids) / 64))
            slices = np.frombuffer(batch["slices"][row_idx].as_py(), "<u8").reshape(
                shape
            )
            min_value = batch["lowest"][row_idx].as_py()
            queries = batch["queries"][row_idx].values
            yield from _search_block(vec_ids, slices, min_value, queries, k)


def _search_block(
    vec_ids: np.ndarray,
    slices: np.ndarray,
    min_value: int,
    queries: pa.StructArray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    subset_sums = _compute_subset_sums(slices)
    batch_size = max(_BATCH_WORDS * _DIMS_PER_GROUP // slices[0].size, 1)
    for start in range(0, len(queries), batch_size):
        query_batch = queries.slice(start, batch_size)
        query_ids = query_batch.field("vec_id").to_numpy()
        weights = _to_matrix(query_batch.field("vector"), slices.shape[1])
        score_slices, bias = _compute_weighted_sum(subset_sums, weights)
        query_idx, row_idx = _select_top_k(
            score_slices, query_ids[:, None] != vec_ids, k
        )

        score_bits = (
            score_slices[:, query_idx, row_idx // 64]
            >> (row_idx % 64).astype(np.uint64)
            & 1
        )
        packed = np.packbits(score_bits.T.astype(bool), axis=1, bitorder="little")
        biased_scores = np.array(
            [int.from_bytes(score_bytes.tobytes(), "little") for score_bytes in packed],
            object,
        )
        scores = (
            biased_scores
            - bias
            + min_value * weights.sum(axis=1, dtype=object)[query_idx]
        )
        clamped_scores = scores.clip(-(2**63), 2**63 - 1)
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx],
                "query_hash": query_batch.field("hash").take(query_idx),
                "vec_id": vec_ids[row_idx],
                "score": clamped_scores.astype(np.int64),
                "overflow": (scores - clamped_scores).astype(float),
            }
        )


def _ripple_carry_add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced integers. The first axis holds the slices, least significant first."""
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    total = np.zeros((len(longer) + 1, *longer.shape[1:]), np.uint64)
    carry = total[-1]
    for bit_idx, bits in enumerate(longer):
        partial_sum = bits ^ shorter[bit_idx] if bit_idx < len(shorter) else bits
        np.bitwise_xor(partial_sum, carry, out=total[bit_idx])
        carry &= partial_sum
        if bit_idx < len(shorter):
            carry |= bits & shorter[bit_idx]
    return total if carry.any() else total[:-1]


def _zero_extend(slices: np.ndarray, n_bits: int) -> np.ndarray:
    return np.pad(slices, [(0, n_bits - len(slices))] + [(0, 0)] * (slices.ndim - 1))


def _compute_subset_sums(slices: np.ndarray) -> np.ndarray:
    """Return bit-sliced sums for every subset of each dimension group, indexed by subset bitmask."""
    grouped = slices.reshape(len(slices), -1, _DIMS_PER_GROUP, slices.shape[-1])
    sums = np.zeros_like(grouped[:, :, :1])
    for dim in range(_DIMS_PER_GROUP):
        sums_with_dim = _ripple_carry_add(sums, grouped[:, :, dim : dim + 1])
        sums = np.concatenate(
            [_zero_extend(sums, len(sums_with_dim)), sums_with_dim], axis=2
        )
    return sums


def _compute_weighted_sum(
    subset_sums: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the bit-sliced scores for each query and the constant bias to subtract from them.

    Uses shift-and-add over the two's complement weights, starting at the most significant bit.
    The sign bit has negative weight, so its sum is bitwise inverted, which introduces the bias.
    """
    total, bias = None, 0
    group_idx = np.arange(subset_sums.shape[1])[:, None]
    for bit_idx in reversed(range(int(np.abs(weights).max()).bit_length() + 1)):
        weight_bits = (weights >> bit_idx & 1).reshape(
            len(weights), -1, _DIMS_PER_GROUP
        )
        terms = np.ascontiguousarray(
            subset_sums[
                :, group_idx, (weight_bits @ (1 << np.arange(_DIMS_PER_GROUP))).T
            ]
        )
        while terms.shape[1] > 1:
            if terms.shape[1] % 2:
                terms = np.concatenate([terms, np.zeros_like(terms[:, :1])], axis=1)
            terms = _ripple_carry_add(*np.split(terms, 2, axis=1))
        if total is None:
            total = ~terms[:, 0]
            bias = (2 ** len(terms) - 1) << bit_idx
        else:
            total = _ripple_carry_add(
                np.concatenate([np.zeros_like(total[:1]), total]), terms[:, 0]
            )
    return total, bias


def _select_top_k(
    score_slices: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, row) indices of each query's top ``k`` eligible rows. Earlier rows win ties."""
    tied = _pack_bits(eligible)
    selected = np.zeros_like(tied)
    for bits in score_slices[::-1]:
        candidates = selected | (tied & bits)
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied &= np.where(exceeds_k, bits, ~bits)
    selected = _unpack_bits(selected, eligible.shape[1])
    tied = _unpack_bits(tied, eligible.shape[1])
    is_within_k = tied.cumsum(axis=1) + selected.sum(axis=1, keepdims=True) <= k
    return np.nonzero(selected | (tied & is_within_k))
