"""Benchmark contamination detection in training documents using spaced seeds.

A seed is a hash of the words at a mask's 1 positions, so it still matches when a word at a 0
position is substituted. Benchmark and document seeds are joined, each hit gives a candidate
alignment of an item with a document, and each candidate is then verified word by word.

Everything runs as Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    ROW_KEY,
    pack_rows_with_key,
    build_row_key,
    unpack_rows,
)
from tallyhouse.operators.joins import BROADCAST_BYTES, broadcast_if_small
from tallyhouse.session import reliable_checkpoint


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Overlap threshold: at least ``matches`` matching words within ``window`` consecutive words.

    An item with fewer than ``matches`` words must match in full. An item shorter than every mask
    is indistinguishable from ordinary text and never matches.

    The masks must produce a seed hit for every overlap, regardless of where the mismatches are.
    This is validated on construction.
    """

    matches: int = 13
    window: int = 16
    masks: tuple[str, ...] = ("1110111", "111000001011")

    def __post_init__(self) -> None:
        if not all(mask.startswith("1") and mask.endswith("1") for mask in self.masks):
            raise ValueError("a mask must start and end with 1")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(
            range(self.window), self.window - self.matches
        ):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"no mask survives changed words at {mismatch_positions}"
                )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    broadcast_limit: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row for each position at which a benchmark item overlaps a document.

    Words are sequences of letters and digits, compared in lowercase. Null text has no words, null
    IDs are treated as ordinary values, and both inputs are deduplicated. Join sides measured to be
    within ``broadcast_limit`` are broadcast, which avoids shuffling text for a typical benchmark.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        benchmark: Rows with ``item_id`` and ``text``.
        rule: Overlap threshold and seed masks.
        broadcast_limit: Maximum size in bytes of a join side to broadcast.

    Returns:
        The document's row key and ``doc_id``, ``item_id``, the item's word ``offset`` in the
        document, its length (``item_words``) and the number of matching words (``matched_words``).
    """
    items = benchmark.select(
        "item_id", F.array_join(_tokenize("text"), " ").alias("item_text")
    )
    items = reliable_checkpoint(
        items.distinct().withColumn("item", F.xxhash64("item_text"))
    )
    tokenized_items = items.select(
        "item", _tokenize("item_text").alias("words")
    ).distinct()
    item_seeds = _explode_seeds(
        tokenized_items.withColumn("item_words", F.size("words")), rule, "item_place"
    )

    keyed_docs = docs.select(*build_row_key(), "doc_id", "text")
    doc_seeds = _explode_seeds(
        keyed_docs.select(*ROW_KEY, _tokenize("text").alias("words")), rule, "place"
    )
    hits = doc_seeds.join(broadcast_if_small(item_seeds, broadcast_limit), "seed")
    offset = (F.col("place") - F.col("item_place")).alias("offset")
    alignments = reliable_checkpoint(
        hits.select(*ROW_KEY, "item", "item_words", offset).distinct()
    )

    candidate_keys = broadcast_if_small(
        alignments.select(*ROW_KEY).distinct(), broadcast_limit
    )
    aligned_words = _extract_aligned_words(
        keyed_docs.join(candidate_keys, ROW_KEY, "left_semi").distinct(), alignments
    )
    candidates = aligned_words.join(broadcast_if_small(items, broadcast_limit), "item")
    return _verify_alignments(candidates, rule)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Annotate every row of ``docs`` with a summary of its ``find_overlaps`` results.

    Adds ``contaminated``, ``n_items`` (number of overlapping items), ``item_id`` (smallest
    overlapping ID, or null) and ``matched_words`` (maximum across overlaps), replacing any
    existing columns of the same name.
    """
    overlaps = find_overlaps(docs, benchmark, rule)
    overlap_stats = reliable_checkpoint(
        overlaps.groupBy(*ROW_KEY).agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min("item_id").alias("item_id"),
            F.max("matched_words").alias("matched_words"),
        )
    )
    contamination_cols = {
        "contaminated": F.isnotnull("n_items"),
        "n_items": F.coalesce("n_items", F.lit(0)),
        "item_id": F.col("item_id"),
        "matched_words": F.coalesce("matched_words", F.lit(0)),
    }
    return unpack_rows(
        pack_rows_with_key(docs).join(
            broadcast_if_small(overlap_stats), ROW_KEY, "left"
        ),
        contamination_cols,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows of ``docs`` that overlap a benchmark item, leaving the rest unchanged."""
    contaminated_keys = reliable_checkpoint(
        find_overlaps(docs, benchmark, rule).select(*ROW_KEY).distinct()
    )
    return (
        pack_rows_with_key(docs)
        .join(broadcast_if_small(contaminated_keys), ROW_KEY, "left_anti")
        .select("row.*")
    )


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _explode_seeds(df: DataFrame, rule: OverlapRule, position_col: str) -> DataFrame:
    """Explode ``words`` into one seed row for each mask at each position where it fits."""
    passthrough_cols = [name for name in df.columns if name != "words"]
    position = F.col(position_col)

    def build_seed(mask_index: int, mask: str) -> Column:
        words = [F.get("words", position + offset) for offset in _mask_offsets(mask)]
        return F.when(
            position + len(mask) <= F.size("words"),
            F.xxhash64(F.lit(mask_index), *words),
        )

    # An inner explode would make Catalyst add a filter that tokenises every text a second time.
    word_positions = df.select(
        "*", F.posexplode_outer("words").alias(position_col, "word")
    )
    seeds = F.array(
        *[build_seed(mask_index, mask) for mask_index, mask in enumerate(rule.masks)]
    )
    return word_positions.select(
        *passthrough_cols, position_col, F.explode_outer(seeds).alias("seed")
    ).dropna(subset="seed")


def _extract_aligned_words(docs: DataFrame, alignments: DataFrame) -> DataFrame:
    """Extract the document words covered by each alignment, tokenising each document once."""
    alignment = F.struct("item", "item_words", "offset")
    alignments_by_doc = alignments.groupBy(*ROW_KEY).agg(
        F.collect_list(alignment).alias("alignments")
    )
    tokenized_docs = docs.join(alignments_by_doc, ROW_KEY).withColumn(
        "words", _tokenize("text")
    )
    exploded = tokenized_docs.select(
        *ROW_KEY, "doc_id", "words", F.inline_outer("alignments")
    )
    start = F.greatest("offset", F.lit(0))
    aligned_words = F.slice(
        "words", start + 1, F.col("offset") + F.col("item_words") - start
    )
    return exploded.withColumn("words", aligned_words)


def _verify_alignments(candidates: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep candidate alignments with enough matching words within ``rule.window``."""
    item_start = F.greatest(-F.col("offset"), F.lit(0))
    expected_words = F.slice(F.split("item_text", " "), item_start + 1, F.size("words"))
    match_flags = F.zip_with(
        "words", expected_words, lambda actual, expected: actual == expected
    )
    match_positions = F.array_compact(
        F.transform(match_flags, lambda is_match, position: F.when(is_match, position))
    )
    required_matches = F.least(F.lit(rule.matches), "item_words")

    def is_overlap_start(position: Column, index: Column) -> Column:
        return F.get("agreeing", index + required_matches - 1) - position < rule.window

    # The explode prevents Catalyst from inlining ``match_positions`` into the array filter's loop.
    scored = candidates.withColumn(
        "agreeing", F.explode_outer(F.array(match_positions))
    )
    return scored.filter(F.size(F.filter("agreeing", is_overlap_start)) > 0).select(
        *ROW_KEY,
        "doc_id",
        "item_id",
        "offset",
        "item_words",
        F.size("agreeing").alias("matched_words"),
    )
