"""Tokenize and hash batches of text within a task, using flat arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 1024**2

# The multipliers of the SplitMix64 finaliser, and the 64-bit golden ratio.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``limit`` bytes of ``text``, plus one document."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_boundaries(np.cumsum(lengths, dtype=np.int64) // limit)
        ):
            yield batch.slice(start, end - start)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of unsigned values into a 64-bit hash."""
    mixed = first * _GOLDEN_RATIO_64
    mixed += second
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every n-gram of ``ngram_size`` words, indexed by its first word."""
    current_size = 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        current_size += step
        hashes = combine(hashes[:-step], hashes[step:] + np.uint64(current_size))
    return hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace. Null texts have no words.

    Attributes:
        data: The UTF-8 encoded texts, with a space around each and trailing padding.
        offsets: The start offset of each text in ``data``.
        starts: The start offset of each word in ``data``.
        ends: The exclusive end offset of each word in ``data``.
        bounds: The index of each text's first word, followed by the total word count.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> TokenizedTexts:
        """Tokenize the texts, lowercasing ASCII letters first if ``lower`` is set."""
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = b" ".join([b"", *encoded, b" " * 8])
        data = data.lower() if lower else data
        offsets = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        codes = np.frombuffer(data, np.uint8)
        is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        transitions = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = transitions[0::2] + 1
        ends = transitions[1::2] + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian uint64."""
        return self._eight_at(self.starts, self.ends - self.starts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = combine(lengths.view(np.uint64), self.heads())
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            chunk = self._eight_at(
                self.starts[pending_indices] + offset, remaining_bytes
            )
            hashes[pending_indices] = combine(hashes[pending_indices], chunk)
            pending_indices = pending_indices[remaining_bytes > 8]
        for idx in pending_indices:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes

    def _eight_at(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[offsets] & _BYTE_MASKS[np.minimum(lengths, 8)]
