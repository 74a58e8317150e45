"""Language-agnostic text statistics that distinguish prose from low-quality content."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from tallyhouse.llm.stems import compute_stem_rates
from tallyhouse.llm.words import (
    TokenizedTexts,
    combine,
    hash_ngrams,
    find_run_boundaries,
    split_batches,
)

# Character classes, defined by Unicode category prefix. Prose punctuation is a separate class.
_CHARACTER_CLASSES = {"upper_case": ("Lu",), "digits": ("N",), "symbols": ("P", "S")}
_PROSE_PUNCTUATION = ".,;:'\"()-‘’“”、。"

# Word repetition grows with text length, so it is measured within chunks of this many words.
_CHUNK_WORDS = 128
_PHRASE_WORDS = 5

# All but the first two are character or word ratios. None grows unbounded with text length.
FEATURES = (
    "brevity",
    "log_word_bytes",
    "short_words",
    "repeated_words",
    "repeated_phrases",
    "top_word",
    *_CHARACTER_CLASSES,
    "prose_marks",
    "line_breaks",
)


def with_features(df: DataFrame, stems: Sequence[bytes] = ()) -> DataFrame:
    """Replace ``text`` with a ``features`` array: the ``FEATURES``, then one rate per stem.

    All features are 0 for a text with no words.
    """
    features_field = StructField("features", ArrayType(FloatType()))
    schema = StructType([*df.drop("text").schema, features_field])
    return df.mapInArrow(partial(_extract_features, stems=stems), schema)


def _extract_features(
    batches: Iterable[pa.RecordBatch], stems: Sequence[bytes]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        columns = [
            *_compute_word_features(words),
            *_compute_character_ratios(batch["text"]),
        ]
        columns.append(compute_stem_rates(batch["text"], stems))
        values = (np.column_stack(columns) * (words.counts() > 0)[:, None]).astype(
            np.float32
        )
        offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
        features = pa.ListArray.from_arrays(offsets, values.ravel())
        yield batch.drop_columns("text").append_column("features", features)


def _compute_word_features(words: TokenizedTexts) -> list[np.ndarray]:
    n_words = words.counts()
    text_idx = words.text_of_word()
    hashes = words.hashes()
    lengths = words.ends - words.starts

    def average_per_word(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(n_words)) / np.maximum(n_words, 1)

    ngrams = hash_ngrams(hashes, _PHRASE_WORDS)
    is_within_text = text_idx[: len(ngrams)] == text_idx[_PHRASE_WORDS - 1 :]
    chunk_idx = (np.arange(len(text_idx)) - words.bounds[text_idx]) // _CHUNK_WORDS
    word_text_idx, word_freqs = _count_term_frequencies(text_idx, hashes)
    chunk_text_idx, chunk_word_freqs = _count_term_frequencies(
        text_idx, combine(hashes, chunk_idx.view(np.uint64))
    )
    ngram_text_idx, ngram_freqs = _count_term_frequencies(
        text_idx[: len(ngrams)][is_within_text], ngrams[is_within_text]
    )
    max_repeats = np.zeros(len(n_words), np.int64)
    np.maximum.at(max_repeats, word_text_idx, word_freqs - 1)
    return [
        1 / np.sqrt(1 + n_words),
        np.log1p(average_per_word(text_idx, lengths)),
        average_per_word(text_idx, lengths <= 3),
        average_per_word(chunk_text_idx, chunk_word_freqs - 1),
        average_per_word(ngram_text_idx, ngram_freqs - 1),
        max_repeats / np.maximum(n_words, 1),
    ]


def _count_term_frequencies(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    shift = np.uint64(40)
    keys = np.sort(text_idx.view(np.uint64) << shift | hashes >> np.uint64(24))
    bounds = find_run_boundaries(keys)
    return (keys[bounds[:-1]] >> shift).view(np.int64), np.diff(bounds)


def _compute_character_ratios(texts: pa.Array) -> np.ndarray:
    """Return a class-by-text matrix of the fraction of characters in each character class."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    decoded = [(text or b"").decode(errors="replace") for text in encoded]
    lengths = np.array([len(text) for text in decoded])
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<i4")
    class_lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(class_lookup):
        class_lookup[code_point] = _classify_character(chr(code_point))
    n_classes = len(_CHARACTER_CLASSES) + 3
    flat_idx = (
        np.repeat(np.arange(len(texts)) * n_classes, lengths)
        + class_lookup[code_points]
    )
    counts = np.bincount(flat_idx, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return counts[:, :-1].T / np.maximum(lengths, 1)


def _classify_character(character: str) -> int:
    """Return the class index, ordered as ``_CHARACTER_CLASSES``, prose punctuation, newline, other."""
    category = unicodedata.category(character)
    is_prose_punct = character in _PROSE_PUNCTUATION
    matches = [
        category.startswith(prefixes) and not is_prose_punct
        for prefixes in _CHARACTER_CLASSES.values()
    ]
    return [*matches, is_prose_punct, character == "\n", True].index(True)
