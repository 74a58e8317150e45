"""Tests for license detection, including that the size bounds cause no false negatives."""

import random
import textwrap
from itertools import combinations, pairwise

import pytest

from tallyhouse.llm.license_templates import LicenseTemplate, build_standard_templates
from tallyhouse.llm.licenses import MIN_DICE, LicenseMatcher, tokenize, scan_licenses
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    apply_random_edits,
    generate_words,
    generate_prose,
    table,
    with_conflicting_columns,
)

MATCHER = LicenseMatcher(build_standard_templates())


def detect_licenses(text):
    return [match.license for match in MATCHER.matches(text)]


def test_uniquely_identifies_each_template_inside_a_comment():
    rng = random.Random(0)
    for template in build_standard_templates():
        comment = textwrap.indent(textwrap.fill(template.text.upper(), 50), " * ")
        assert detect_licenses(
            f"{generate_prose(rng, 40)}\n{comment}\n{generate_prose(rng, 40)}"
        ) == [template.license]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("It is released under the ＭＩＴ Licence!", ["MIT"]),
        (
            "Licensed under CC BY-NC 4.0. Released under the MIT License.",
            ["CC-BY-NC-4.0", "MIT"],
        ),
        ("Licensed under the Fishing License of the county.", []),
        ("All rights of way are reserved, and a license is under review at MIT.", []),
    ],
)
def test_detects_license_notices(text, expected):
    assert detect_licenses(text) == expected


def test_edited_template_matches_iff_a_passage_meets_dice_threshold():
    rng, outcomes = random.Random(2), set()
    for _ in range(150):
        template_words = generate_words(rng, rng.randint(4, 45))
        words = (
            generate_words(rng, 5)
            + apply_random_edits(rng, template_words, rng.randint(0, 3))
            + ["end"]
        )
        template_bigrams, bigrams = set(pairwise(template_words)), list(pairwise(words))
        passages = [set(bigrams[i:j]) for i, j in combinations(range(len(words)), 2)]
        max_dice = max(
            2 * len(passage & template_bigrams) / (len(passage) + len(template_bigrams))
            for passage in passages
        )
        matches = LicenseMatcher(
            [LicenseTemplate("own", " ".join(template_words))]
        ).matches(" ".join(words))
        assert bool(matches) == (max_dice >= MIN_DICE)
        outcomes.add(bool(matches))
    assert outcomes == {True, False}


def test_match_offsets_span_the_matched_tokens():
    text = "Some words first. Released under the ISC License, and more."
    (match,) = MATCHER.matches(text)
    tokens = tokenize(text)[match.start : match.end]
    assert tokens == "released under the isc license".split()


def test_handles_edge_case_rows_ties_and_notice_at_end_of_long_text(spark):
    dual_license = "Released under the MIT License. Released under the ISC License."
    long_text = "filler " * 300_000 + "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (None, dual_license),
        (None, dual_license),
        (3, long_text),
    ]
    scanned = scan_licenses(scan_licenses(with_conflicting_columns(table(spark, rows))))
    expected = {
        (1, None, None): 1,
        (2, None, None): 1,
        (None, "ISC", 1.0): 2,
        (3, "MIT", 1.0): 1,
    }
    assert collect_row_counts(scanned, "doc_id", "license", "dice") == expected
    assert_conflicting_columns_preserved(scanned)
    assert scan_licenses(table(spark, [])).collect() == []
