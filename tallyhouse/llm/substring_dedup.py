"""Exact substring deduplication using a compacted De Bruijn graph of the corpus.

1. Word k-mers are the graph's edges and each document is a walk along them. The graph is sparse:
   only each window's minimizer (the k-mer with the smallest hash) is kept. Identical windows share
   a minimizer, and k is over half a window, so a walk's edges overlap and determine its text.
2. Joining the walks to the edge degrees identifies branch points. Consecutive duplicate edges
   with no branch between them are compacted into a path, which walks always traverse in full.
3. Path positions are mapped back to the texts. A path at least one window long is verified as a
   single span, using a 96-bit digest of its words. Windows that extend past either end of a path
   are verified individually.

The result is equivalent to an all-pairs comparison of windows, but only about one word in ten is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.corpus import ROW_KEY, build_row_key, unpack_rows
from tallyhouse.llm.groups import with_group_totals
from tallyhouse.llm.words import (
    TokenizedTexts,
    combine,
    hash_ngrams,
    find_run_boundaries,
    split_batches,
)
from tallyhouse.session import reliable_checkpoint, apply_session_defaults

WINDOW_SIZE = 35

_KEY_SCHEMA = ", ".join(f"{name} long" for name in ROW_KEY)
_STEPS_SCHEMA = f"{_KEY_SCHEMA}, position int, edge long, after long"
_SPANS_SCHEMA = (
    f"{_KEY_SCHEMA}, start int, end int, digest_high long, digest_low int, uses int"
)
_DEDUP_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start:int,end:int>>"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_SIZE
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    All occurrences are removed, including those within a single document and those in duplicate
    rows. Words are compared without normalization, and whitespace between retained words is
    preserved.

    Returns:
        Every row of ``docs`` with the updated ``text``, ``n_words`` (before removal), ``n_removed``
        and ``removed_spans`` (zero-based word positions, end exclusive). Existing columns with
        these names are overwritten. A null text stays null and has zero words; a null ``doc_id``
        is treated like any other id.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    apply_session_defaults(docs.sparkSession)
    # Both joins below read exactly these columns, so they reuse a single shuffle of the texts.
    row_without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    texts = docs.select(*build_row_key(), "text", row_without_text)

    steps = texts.drop("row").mapInArrow(
        partial(_generate_walk_edges, window=window), _STEPS_SCHEMA
    )
    # The paths are small. Checkpointing them frees the disk used by the graph's shuffle files.
    texts_with_paths = texts.join(reliable_checkpoint(_compacted_paths(steps)), ROW_KEY)
    spans = _verify_duplicate_spans(
        texts_with_paths.mapInArrow(
            partial(_find_candidate_spans, window=window), _SPANS_SCHEMA
        )
    )

    dedup_schema = StructType.fromDDL(_DEDUP_SCHEMA)
    schema = StructType([texts.schema["row"], *dedup_schema])
    deduplicated_df = texts.join(spans, ROW_KEY, "left").mapInArrow(
        _remove_spans, schema
    )
    return unpack_rows(
        deduplicated_df, {name: F.col(name) for name in dedup_schema.names}
    )


def _compacted_paths(steps: DataFrame) -> DataFrame:
    """Return each document's duplicate paths as edge positions in ``firsts`` and ``lasts``."""
    degree_aggs = {
        "uses": F.count("*"),
        "one_way_out": F.min("after") == F.max("after"),
    }
    duplicate_steps = with_group_totals(
        steps, ["edge"], degree_aggs, ROW_KEY, having=F.col("uses") > 1
    )
    step = F.struct("position", "uses", "one_way_out")
    walks = duplicate_steps.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set(step)).alias("walk")
    )

    def merges_with_next(index: Column) -> Column:
        # The unique successor of a duplicate edge is also a duplicate, so it is next in this list.
        # If their occurrence counts match, the successor has no other predecessor.
        edge = F.get("walk", index)
        next_edge = F.get("walk", index + 1)
        return (edge["one_way_out"] & (edge["uses"] == next_edge["uses"])).eqNullSafe(
            True
        )

    return walks.select(
        *ROW_KEY,
        F.filter("walk.position", lambda _, index: ~merges_with_next(index - 1)).alias(
            "firsts"
        ),
        F.filter("walk.position", lambda _, index: ~merges_with_next(index)).alias(
            "lasts"
        ),
    )


def _verify_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return, per document, the ``starts`` and ``ends`` of spans that occur more than once."""
    digest_cols = ["digest_high", "digest_low"]
    count_agg = {"all_uses": F.sum("uses")}
    duplicate_spans = with_group_totals(
        spans, digest_cols, count_agg, ROW_KEY, having=F.col("all_uses") > 1
    )
    spans_by_doc = duplicate_spans.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("all")
    )
    return spans_by_doc.select(
        *ROW_KEY, F.col("all.start").alias("starts"), F.col("all.end").alias("ends")
    )


def _kmer_length(window: int) -> int:
    return window // 2 + 1


def _compute_minimizers(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start of each full window, the start of its minimizer, and all k-mer hashes."""
    kmer_hashes = hash_ngrams(words.hashes(), _kmer_length(window))
    # Pack the position into the low 32 bits so the minimum includes it and ties resolve leftmost.
    position_mask = np.uint64(2**32 - 1)
    minima = (kmer_hashes & ~position_mask) | np.arange(
        len(kmer_hashes), dtype=np.uint64
    )
    covered = 1
    kmers_per_window = window - _kmer_length(window) + 1
    while covered < kmers_per_window:
        step = min(covered, kmers_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    text_idx = words.text_of_word()
    window_starts = np.flatnonzero(text_idx[: len(minima)] == text_idx[window - 1 :])
    return (
        window_starts,
        (minima[window_starts] & position_mask).view(np.int64),
        kmer_hashes,
    )


def _generate_walk_edges(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per walk step, with its edge and a hash of the next edge and the gap to it."""
    for batch in split_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        _, minimizer_starts, kmer_hashes = _compute_minimizers(words, window)
        positions = minimizer_starts[find_run_boundaries(minimizer_starts)[:-1]]
        text_idx = np.searchsorted(words.bounds, positions, "right") - 1
        edges = kmer_hashes[positions]
        gaps = np.diff(positions).view(np.uint64)
        successors = np.zeros_like(edges)
        successors[:-1] = combine(edges[1:], gaps) * (text_idx[1:] == text_idx[:-1])
        yield pa.record_batch(
            {name: batch[name].take(text_idx) for name in ROW_KEY}
            | {
                "position": (positions - words.bounds[text_idx]).astype(np.int32),
                "edge": edges.view(np.int64),
                "after": successors.view(np.int64),
            }
        )


def _find_candidate_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit paths of at least ``window`` words, and windows extending past their minimizer's path."""
    for batch in split_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        path_starts, last_edge_starts = (
            _flatten_positions(batch[name], words) for name in ("firsts", "lasts")
        )
        path_ends = last_edge_starts + _kmer_length(window)
        is_long_path = path_ends - path_starts >= window

        window_starts, minimizer_starts, _ = _compute_minimizers(words, window)
        path_idx = np.searchsorted(path_starts, minimizer_starts, "right") - 1
        is_on_path = (path_idx >= 0) & (minimizer_starts <= last_edge_starts[path_idx])
        is_contained = (window_starts >= path_starts[path_idx]) & (
            window_starts + window <= path_ends[path_idx]
        )
        boundary_window_starts = window_starts[is_on_path & ~is_contained]

        starts = np.concatenate([path_starts[is_long_path], boundary_window_starts])
        ends = np.concatenate(
            [path_ends[is_long_path], boundary_window_starts + window]
        )
        starts, ends, digests, counts = _resolve_intra_document_duplicates(
            words, starts, ends
        )
        text_idx = np.searchsorted(words.bounds, starts, "right") - 1
        yield pa.record_batch(
            {name: batch[name].take(text_idx) for name in ROW_KEY}
            | {
                "start": (starts - words.bounds[text_idx]).astype(np.int32),
                "end": (ends - words.bounds[text_idx]).astype(np.int32),
                "digest_high": digests[0::2],
                "digest_low": digests[1::2].astype(np.int32),
                "uses": counts.astype(np.int32),
            }
        )


def _resolve_intra_document_duplicates(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Hash the spans and resolve duplicates within each document before the shuffle.

    Repeat occurrences are merged where they overlap and given a count of two, so they pass
    verification without another match. A highly repetitive text therefore emits a few spans rather
    than one per word. Returns starts, ends, digests (two longs per span) and occurrence counts.
    """
    joined_words = b" ".join(words.data.split())
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)]).tolist()

    def hash_span(start: int, end: int) -> bytes:
        return xxhash.xxh3_128_digest(joined_words[offsets[start] : offsets[end] - 1])

    text_ids = np.searchsorted(words.bounds, starts, "right")
    first_occurrences, duplicates = {}, []
    for start, end, text_id in sorted(
        np.column_stack([starts, ends, text_ids]).tolist()
    ):
        first = first_occurrences.setdefault(
            (text_id, hash_span(start, end)), [start, end, 0]
        )
        first[2] += 1
        if first[2] > 1 and duplicates and start < duplicates[-1][1]:
            duplicates[-1][1] = max(end, duplicates[-1][1])
        elif first[2] > 1:
            duplicates.append([start, end, 2])
    digests = [digest for _, digest in first_occurrences] + [
        hash_span(*span[:2]) for span in duplicates
    ]
    starts, ends, counts = np.array([*first_occurrences.values(), *duplicates]).T
    return starts, ends, np.frombuffer(b"".join(digests), np.int64), counts


def _flatten_positions(positions: pa.ListArray, words: TokenizedTexts) -> np.ndarray:
    """Flatten per-text position lists into batch-level word indices."""
    counts = positions.value_lengths().fill_null(0).to_numpy()
    return positions.flatten().to_numpy() + np.repeat(words.bounds[:-1], counts)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        start_counts, end_counts = (
            np.bincount(
                _flatten_positions(batch[name], words), minlength=len(words.starts) + 1
            )
            for name in ("starts", "ends")
        )
        is_removed = np.cumsum(start_counts - end_counts) > 0

        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        spans = [[] for _ in texts]
        for text_idx in np.flatnonzero(batch["starts"].is_valid()):
            removal_mask = is_removed[
                words.bounds[text_idx] : words.bounds[text_idx + 1]
            ]
            merged_spans = np.flatnonzero(
                np.diff(removal_mask, prepend=False, append=False)
            ).reshape(-1, 2)
            spans[text_idx] = [tuple(span) for span in merged_spans.tolist()]
            texts[text_idx] = _remove_spans_from_text(
                words, text_idx, merged_spans + words.bounds[text_idx]
            )

        span_type = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        yield pa.record_batch(
            {
                "row": batch["row"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": words.counts(),
                "n_removed": [
                    sum(end - start for start, end in text_spans)
                    for text_spans in spans
                ],
                "removed_spans": pa.array(spans, pa.list_(span_type)),
            }
        )


def _remove_spans_from_text(
    words: TokenizedTexts, text_idx: int, spans: np.ndarray
) -> bytes:
    """Remove each span and its trailing whitespace, plus its leading whitespace if it ends the text."""
    segments, cursor = [], words.offsets[text_idx]
    for start, end in spans:
        segments.append(words.data[cursor : words.starts[start]])
        if end == words.bounds[text_idx + 1]:
            return b"".join(segments).rstrip()
        cursor = words.starts[end]
    return b"".join(segments) + words.data[cursor : words.offsets[text_idx + 1] - 1]
