"""Stem features for the quality classifier: feature selection and per-document stem rates.

A stem is the first three to eight bytes of a word, after lowercasing A-Z and treating ASCII
punctuation as whitespace. Inflected forms of a word therefore share features in any
space-delimited language, and a stem fits in a long without hashing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import TokenizedTexts, split_batches

MAX_STEMS = 128

_STEM_BYTES = range(3, 9)
# Smoothing term added to every word count so that a single word cannot dominate a short text.
_PRIOR_WORDS = 30
_MIN_POSITIVE_TEXTS = 4
_MIN_Z_SCORE = 5
# Sums use fixed-point arithmetic with this unit, so they are independent of row order.
_FIXED_POINT_UNIT = 2.0**-30

_NORMALIZATION_TABLE = bytes(
    c if c > 127 or chr(c).isalnum() else 0x20 for c in range(256)
).lower()
_SUM_COLUMNS = ("rate", "squared_rate", "marked_rate", "marked")


def select_predictive_stems(
    labelled_df: DataFrame, label_col: str, limit: int = MAX_STEMS
) -> tuple[bytes, ...]:
    """Return up to ``limit`` stems whose rate in ``text`` correlates best with a 0/1 ``label_col``.

    Only statistically significant correlations qualify, so a constant label yields no stems. Among
    stems that always co-occur, such as prefixes of the same word, only the longest is kept. Rows
    with a null label are ignored.
    """
    texts = labelled_df.select("text", F.col(label_col).cast("double").alias("label"))
    texts = texts.dropna(subset="label")
    count, label_mean, label_stddev = texts.agg(
        F.count("*"), F.avg("label"), F.stddev_pop("label")
    ).first()
    if not label_stddev:
        return ()

    partial_sums = texts.mapInArrow(
        _compute_partial_sums,
        ", ".join(f"{name} long" for name in ("stem", *_SUM_COLUMNS)),
    )
    sums = partial_sums.groupBy("stem").agg(
        *[(F.sum(name) * _FIXED_POINT_UNIT).alias(name) for name in _SUM_COLUMNS]
    )
    rate, squared_rate, positive_rate, positive_count = map(F.col, _SUM_COLUMNS)
    longest_stem = F.max(F.struct(F.col("stem") < 0, "stem"))["stem"].alias("stem")
    candidates = (
        sums.filter(positive_count >= _MIN_POSITIVE_TEXTS)
        .groupBy(*_SUM_COLUMNS)
        .agg(longest_stem)
    )
    std_error = (
        F.sqrt(
            F.greatest(
                squared_rate - rate * rate / count, F.lit(count * _FIXED_POINT_UNIT)
            )
        )
        * label_stddev
    )
    z_score = (positive_rate - rate * label_mean) / std_error
    ranked = candidates.filter(z_score >= _MIN_Z_SCORE).orderBy(-z_score, "stem")
    return tuple(
        row.stem.to_bytes(8, "little", signed=True).rstrip(b"\0")
        for row in ranked.limit(limit).collect()
    )


def compute_stem_rates(texts: pa.Array, stems: Sequence[bytes]) -> np.ndarray:
    """Return a text-by-stem matrix of the square roots of the smoothed relative frequencies."""
    counts = np.zeros((len(texts), len(stems)))
    if not stems:
        return counts
    vocabulary = pa.array(
        [int.from_bytes(stem, "little") for stem in stems], pa.uint64()
    )
    words = _tokenize(texts)
    for text_idx, word_stems in _iter_stems_by_length(words):
        stem_idx = pc.index_in(word_stems, vocabulary).fill_null(-1).to_numpy()
        np.add.at(counts, (text_idx[stem_idx >= 0], stem_idx[stem_idx >= 0]), 1)
    return _smoothed_rate(counts, words.counts()[:, None])


def _smoothed_rate(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / (n_words + _PRIOR_WORDS))


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return TokenizedTexts.of(
        pa.array(
            [(text or b"").translate(_NORMALIZATION_TABLE) for text in encoded],
            pa.binary(),
        )
    )


def _iter_stems_by_length(
    words: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length, yield the text index and stem of every word at least that long."""
    text_idx = words.text_of_word()
    prefixes = words.heads()
    lengths = words.ends - words.starts
    for length in _STEM_BYTES:
        eligible = np.flatnonzero(lengths >= length)
        text_idx = text_idx[eligible]
        prefixes = prefixes[eligible]
        lengths = lengths[eligible]
        yield text_idx, prefixes & np.uint64(256**length - 1)


def _compute_partial_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the ``_SUM_COLUMNS`` by stem within each batch."""
    for batch in split_batches(batches):
        words = _tokenize(batch["text"])
        labels = batch["label"].to_numpy()
        for text_idx, word_stems in _iter_stems_by_length(words):
            stems, stem_idx = np.unique(word_stems, return_inverse=True)
            pair_keys, counts = np.unique(
                stem_idx * len(batch) + text_idx, return_counts=True
            )
            stem_idx, text_idx = np.divmod(pair_keys, len(batch))
            rate = _smoothed_rate(counts, words.counts()[text_idx])
            label = labels[text_idx]
            terms = (rate, rate * rate, rate * label, label)
            sums = [
                np.bincount(stem_idx, np.rint(term / _FIXED_POINT_UNIT)).astype(
                    np.int64
                )
                for term in terms
            ]
            yield pa.record_batch(
                [stems.view(np.int64), *sums], names=["stem", *_SUM_COLUMNS]
            )
