"""Build shingle sets and find the shingles each set shares with the rest of the corpus.

A shingle that occurs in only one set cannot contribute to an intersection. Computing document
frequencies (the number of distinct sets per shingle) therefore prunes most documents. The rest
keep only their shared shingles, in a global order of ascending frequency.

Shingles and sets are identified by 64-bit fingerprints and shuffled as arrays, one per bucket and
batch of texts. The bucket count scales with the corpus, and a task processes one bucket at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.corpus import build_row_key, get_shuffle_partitions
from tallyhouse.llm.words import (
    TokenizedTexts,
    combine,
    hash_ngrams,
    find_run_boundaries,
    split_batches,
)

SHINGLES_PER_BUCKET = 2_000_000
# Sample one in this many (set, shingle) postings to detect high-frequency shingles.
PROBE_RATE = 256
MIN_PROBES = 6
MAX_COMMON_SHINGLES = 1_000_000

_POSTING_BATCH_BYTES = 4 * 1024**2


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's key, ``doc_id``, ``set_id``, ``n_shingles`` and sampled ``probes``."""
    texts = docs.select(*build_row_key(), "doc_id", "text")
    summary_fields = StructType.fromDDL(
        "set_id long, n_shingles long, probes array<long>"
    )
    schema = StructType([*texts.drop("text").schema, *summary_fields])
    return texts.mapInArrow(partial(_describe_batches, width=width), schema)


def find_shared_shingles(
    docs: DataFrame, set_summaries: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the distinct sets with enough shared shingles to be near-duplicate candidates.

    Args:
        docs: Rows with ``text``.
        set_summaries: The checkpointed result of ``describe_sets`` for the same rows.
        width: The number of words per shingle.
        threshold: The Jaccard threshold, which is also the minimum fraction of shared shingles.

    Returns:
        ``set_id``, ``n_shingles`` and the shared ``shingles``, rarest first.
    """
    spark = docs.sparkSession
    total_shingles, total_probes = set_summaries.agg(
        F.sum("n_shingles"), F.sum(F.size("probes"))
    ).first()
    n_partitions = get_shuffle_partitions(spark)
    buckets = max(math.ceil((total_shingles or 0) / SHINGLES_PER_BUCKET), n_partitions)
    common = spark.sparkContext.broadcast(
        _find_common_shingles(set_summaries, total_probes or 0)
    )

    def partition_and_group(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_partitions, "bucket").groupBy("bucket")

    postings = docs.select("text").mapInArrow(
        partial(_emit_postings, width=width, buckets=buckets, common=common),
        "bucket int, shingle array<long>, set_id array<long>",
    )
    shared_postings = partition_and_group(postings).applyInArrow(
        lambda bucket_postings: _count_doc_frequencies(
            bucket_postings, buckets, common.value
        ),
        "bucket int, shingle array<long>, set_id array<long>, holders array<int>",
    )
    bucket = F.pmod("set_id", F.lit(buckets)).cast("int").alias("bucket")
    sizes = set_summaries.select(bucket, "set_id", "n_shingles").distinct()
    cogrouped = partition_and_group(shared_postings).cogroup(partition_and_group(sizes))
    return cogrouped.applyInArrow(
        lambda bucket_postings, bucket_set_sizes: _assemble_sets(
            bucket_postings, bucket_set_sizes, threshold
        ),
        "set_id long, n_shingles long, shingles array<long>",
    )


def _find_common_shingles(set_summaries: DataFrame, total_probes: int) -> pa.Table:
    """Return the shingles that would skew their bucket, with estimated document frequencies.

    The minimum count scales with the sample size, capping the result at ``MAX_COMMON_SHINGLES``.
    These shingles affect only load balancing, never which matches are found.
    """
    min_count = max(MIN_PROBES, math.ceil(total_probes / MAX_COMMON_SHINGLES))
    probes = set_summaries.select(
        "set_id", F.explode("probes").alias("shingle")
    ).distinct()
    frequent = probes.groupBy("shingle").count().filter(F.col("count") >= min_count)
    doc_freq = F.least(F.col("count") * PROBE_RATE, F.lit(2**31 - 1)).cast("int")
    return (
        frequent.select("shingle", doc_freq.alias("holders")).toArrow().combine_chunks()
    )


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each text's set id and sorted shingles. Texts under ``width`` words form one shingle."""
    words = TokenizedTexts.of(texts, lower=True)
    hashes = words.hashes()
    ngrams = hash_ngrams(hashes, width).view(np.int64)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            shingles = np.sort(ngrams[start : end - width + 1])
            shingles = shingles[find_run_boundaries(shingles)[:-1]]
        else:
            shingles = hash_ngrams(hashes[start:end], end - start).view(np.int64)
        yield xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63, shingles


def _flatten_sets(
    sets: list[tuple[int, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set ids, set sizes and concatenated shingles."""
    set_ids, shingle_sets = zip(*sets, strict=True)
    return (
        np.array(set_ids),
        np.array([len(shingles) for shingles in shingle_sets]),
        np.concatenate(shingle_sets),
    )


def _describe_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        set_ids, sizes, shingles = _flatten_sets(
            list(_iter_shingle_sets(batch["text"], width))
        )
        posting_hashes = combine(
            np.repeat(set_ids, sizes).view(np.uint64), shingles.view(np.uint64)
        )
        sampled_idx = np.flatnonzero(
            posting_hashes <= np.uint64((2**64 - 1) // PROBE_RATE)
        )
        offsets = np.searchsorted(sampled_idx, np.cumsum([0, *sizes])).astype(np.int32)
        yield (
            batch.drop_columns("text")
            .append_column("set_id", pa.array(set_ids))
            .append_column("n_shingles", pa.array(sizes))
            .append_column(
                "probes", pa.ListArray.from_arrays(offsets, shingles[sampled_idx])
            )
        )


def _group_by_bucket(
    keys: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Bucket values by key into one row of arrays per bucket, preserving input order."""
    bucket_ids = (keys % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bounds = find_run_boundaries(bucket_ids[order]).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(bounds, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32)} | list_columns
    )


def _flatten_list_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def _estimate_doc_frequencies(shingles: np.ndarray, common: pa.Table) -> np.ndarray:
    """Look up each shingle's estimated document frequency in ``common``, defaulting to zero."""
    indices = pc.index_in(shingles, common["shingle"])
    return common["holders"].take(indices).fill_null(0).to_numpy()


def _emit_postings(
    batches: Iterable[pa.RecordBatch], width: int, buckets: int, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Emit (shingle, set id) postings bucketed by shingle, deduplicating sets within the task.

    Common shingles need no exact count, so they are bucketed by set id instead to avoid skew.
    """
    seen_ids = set()
    for batch in split_batches(batches, _POSTING_BATCH_BYTES):
        new_sets = {
            set_id: shingle_set
            for set_id, shingle_set in _iter_shingle_sets(batch["text"], width)
            if set_id not in seen_ids
        }
        if new_sets:
            seen_ids.update(new_sets)
            set_ids, sizes, shingles = _flatten_sets(list(new_sets.items()))
            posting_set_ids = np.repeat(set_ids, sizes)
            keys = np.where(
                _estimate_doc_frequencies(shingles, common.value) > 0,
                posting_set_ids,
                shingles,
            )
            yield _group_by_bucket(
                keys, buckets, shingle=shingles, set_id=posting_set_ids
            )


def _count_doc_frequencies(
    postings: pa.Table, buckets: int, common: pa.Table
) -> pa.Table:
    """Return a bucket's shared shingles with their document frequencies, rebucketed by set id."""
    shingles, set_ids = _flatten_list_columns(postings, "shingle", "set_id")
    order = np.argsort(shingles)
    bounds = find_run_boundaries(shingles[order])
    estimates = _estimate_doc_frequencies(shingles[order[bounds[:-1]]], common)
    counts = np.diff(bounds)
    may_be_shared = (counts > 1) | (estimates > 0)
    order = order[np.repeat(may_be_shared, counts)]
    estimates = estimates[may_be_shared]
    counts = counts[may_be_shared]

    # Several tasks may emit the same set. A stable sort by set id makes the duplicates adjacent.
    set_order = np.argsort(set_ids[order], kind="stable")
    order = order[set_order]
    shingle_idx = np.repeat(np.arange(len(counts)), counts)[set_order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(shingle_idx) != 0) | (np.diff(set_ids[order]) != 0)
    order = order[is_first]
    shingle_idx = shingle_idx[is_first]

    doc_freqs = np.where(
        estimates > 0, estimates, np.bincount(shingle_idx, minlength=len(counts))
    )[shingle_idx]
    order = order[doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1].astype(np.int32)
    shingles = shingles[order]
    set_ids = set_ids[order]
    bucketed = _group_by_bucket(
        set_ids, buckets, shingle=shingles, set_id=set_ids, holders=doc_freqs
    )
    return pa.table(bucketed)


def _assemble_sets(
    postings: pa.Table, sizes: pa.Table, threshold: Fraction
) -> pa.Table:
    shingles, set_ids, doc_freqs = _flatten_list_columns(
        postings, "shingle", "set_id", "holders"
    )
    set_idx = pc.index_in(set_ids, sizes["set_id"]).to_numpy()
    n_shared = np.bincount(set_idx, minlength=len(sizes))
    scaled_min_shared = threshold.numerator * np.maximum(
        sizes["n_shingles"].to_numpy(), 1
    )
    is_candidate = threshold.denominator * n_shared >= scaled_min_shared

    mask = is_candidate[set_idx]
    shingles = shingles[mask][
        np.lexsort((shingles[mask], doc_freqs[mask], set_idx[mask]))
    ]
    offsets = np.cumsum([0, *n_shared[is_candidate]], dtype=np.int32)
    return (
        sizes.select(["set_id", "n_shingles"])
        .filter(pa.array(is_candidate))
        .append_column("shingles", pa.ListArray.from_arrays(offsets, shingles))
    )
