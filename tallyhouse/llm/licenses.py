"""Licence detection using the Dice coefficient between document and template word bigrams.

A licence statement is usually a small part of a document, so each template is compared with
passages: spans in which its bigrams occur close together. A size filter prunes most templates
first. To reach a coefficient of ``t``, a passage must share at least ``t / (2 - t)`` of the
template's bigrams, so a document with few template bigrams can only match the smallest templates.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.license_templates import LicenseTemplate, build_standard_templates

MIN_DICE = 0.86

_WORD_PATTERN = re.compile(r"[^\W_]+")
_MATCHES_SCHEMA = "array<struct<license:string,dice:double,start:int,end:int>>"


class LicenseMatch(NamedTuple):
    """A passage that matches a licence, spanning the normalised token offsets ``[start, end)``."""

    license: str
    dice: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect licence statements in each row's full ``text``. No rows are shuffled or dropped.

    Matching ignores case, punctuation, line breaks and the "licence"/"license" spelling. Where
    passages overlap, the match with the highest count of shared minus mismatched bigrams is kept.
    Ties are broken by licence identifier in ascending order.

    Returns:
        The input rows with ``license_matches`` in text order, and the ``license`` and ``dice`` of
        the best match. The latter two are null if the text is null or has no match. Existing
        columns with these names are replaced.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    matcher = LicenseMatcher(
        build_standard_templates() if templates is None else templates, min_dice
    )
    field_types = (pa.string(), pa.float64(), pa.int32(), pa.int32())
    matches_type = pa.list_(
        pa.struct(list(zip(LicenseMatch._fields, field_types, strict=True)))
    )

    @F.arrow_udf(_MATCHES_SCHEMA)
    def match_licenses_udf(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        matches = [matcher.matches(text.decode(errors="replace")) for text in encoded]
        return pa.array(matches, matches_type)

    max_dice = F.array_max("license_matches.dice")
    best_matches = F.filter("license_matches", lambda match: match["dice"] == max_dice)
    scanned = docs.withColumn("license_matches", match_licenses_udf("text"))
    return scanned.withColumns(
        {"license": F.array_min(best_matches["license"]), "dice": max_dice}
    )


def tokenize(text: str) -> list[str]:
    """Split text into lowercase alphanumeric tokens, normalising "licence" to "license"."""
    return _WORD_PATTERN.findall(
        unicodedata.normalize("NFKC", text).lower().replace("licenc", "licens")
    )


class LicenseMatcher:
    """Matches text against licence templates, stored as bigram sets sorted by size."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_dice: float = MIN_DICE
    ) -> None:
        bigram_sets = [
            (t.license, frozenset(pairwise(tokenize(t.text)))) for t in templates
        ]
        self._templates = sorted(
            (pair for pair in bigram_sets if pair[1]), key=lambda pair: len(pair[1])
        )
        self._vocabulary = frozenset().union(*(bigrams for _, bigrams in bigram_sets))
        self._min_dice = min_dice
        min_overlap_ratio = min_dice / (2 - min_dice) - 1e-9
        self._least_shared = [
            min_overlap_ratio * len(bigrams) for _, bigrams in self._templates
        ]

    def matches(self, text: str) -> list[LicenseMatch]:
        """Return the non-overlapping template matches in text order."""
        tokens = tokenize(text)
        known_bigrams = self._vocabulary.intersection(pairwise(tokens))
        eligible_indices = range(bisect_right(self._least_shared, len(known_bigrams)))
        candidates = [
            self._templates[index]
            for index in eligible_indices
            if len(known_bigrams & self._templates[index][1])
            >= self._least_shared[index]
        ]
        if not candidates:
            return []

        bigrams = list(pairwise(tokens))
        hits = [
            position
            for position, bigram in enumerate(bigrams)
            if bigram in known_bigrams
        ]
        scored_matches = []
        for license_id, template in candidates:
            for start, end in self._passages(
                [hit for hit in hits if bigrams[hit] in template]
            ):
                passage = set(bigrams[start:end])
                n_shared = len(passage & template)
                dice = 2 * n_shared / (len(passage) + len(template))
                if dice >= self._min_dice:
                    n_mismatched = len(passage ^ template)
                    scored_matches.append(
                        (
                            n_mismatched - n_shared,
                            LicenseMatch(license_id, dice, start, end + 1),
                        )
                    )

        covered, selected = bytearray(len(tokens)), []
        for _, match in sorted(scored_matches):
            if not any(covered[match.start : match.end]):
                covered[match.start : match.end] = b"\1" * (match.end - match.start)
                selected.append(match)
        return sorted(selected, key=lambda match: match.start)

    def _passages(self, hits: list[int]) -> Iterator[tuple[int, int]]:
        """Yield candidate passages as ``(start, end)`` spans with a high density of bigram hits.

        Each hit scores ``2 - t`` and every other bigram scores ``-t``. A passage reaches the Dice
        coefficient ``t`` if its total is at least ``t`` times the template size. The spans are the
        maximal scoring segments under this scheme (Ruzzo and Tompa, 1999).
        """
        open_segments: list[tuple[int, int, float, float]] = []
        for hit_index, position in enumerate(hits):
            start_score = 2 * hit_index - self._min_dice * position
            start, end_score = position, start_score + 2 - self._min_dice
            while open_segments:
                prev_start, end, prev_start_score, prev_end_score = open_segments[-1]
                if prev_start_score < start_score and prev_end_score >= end_score:
                    break
                open_segments.pop()
                if prev_start_score < start_score:
                    start, start_score = prev_start, prev_start_score
                else:
                    yield prev_start, end
            open_segments.append((start, position + 1, start_score, end_score))
        yield from ((start, end) for start, end, _, _ in open_segments)
