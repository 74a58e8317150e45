"""Tests for substring deduplication against a brute-force comparison of all sliding windows."""

import random
from collections import Counter

import pytest

from tallyhouse.llm import substring_dedup
from tallyhouse.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    apply_random_edits,
    generate_words,
    table,
    with_conflicting_columns,
)


def brute_force_substring_dedup(rows, window):
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized_docs
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = Counter()
    for (doc_id, _), words, ngrams in zip(
        rows, tokenized_docs, ngrams_by_doc, strict=True
    ):
        removed_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return results


def run_substring_dedup(spark, rows, window):
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in remove_duplicate_substrings(table(spark, rows), window).collect()
    )


def generate_overlapping_corpus(seed, window):
    """Generate overlapping excerpts, near-duplicates, periodic texts and two-word-vocabulary texts."""
    rng = random.Random(seed)
    passages = [generate_words(rng, 5 * window) for _ in range(6)]
    texts = []
    for _ in range(40):
        start = rng.randrange(4 * window)
        passage = rng.choice(passages)
        shared = passage[start : start + window + rng.randint(-2, 6)]
        texts.append(generate_words(rng, rng.choice([0, 1, 50])) + shared)
        texts[-1] += generate_words(rng, rng.choice([0, 1, 50]))
    for length in (window - 1, window, window + 1) * 8:
        shared = generate_words(rng, length)
        texts += [
            generate_words(rng, n) + shared + generate_words(rng, 20 - n)
            for n in (0, 9)
        ]
    original = generate_words(rng, 12 * window)
    texts += [apply_random_edits(rng, original, 10) for _ in range(4)]
    texts += [
        generate_words(rng, period) * (window // period + 2) for period in (1, 2, 7, 19)
    ]
    texts += [["echo"] * window, ["again"] * (window + 1)]
    texts += [rng.choices("xy", [9, 1], k=4 * window) for _ in range(20)]
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("seed", "window"), [(1, 35), (2, 35), (3, 12), (4, 2), (5, 1)]
)
def test_removed_words_match_brute_force(spark, seed, window):
    rows = generate_overlapping_corpus(seed, window)
    assert run_substring_dedup(spark, rows, window) == brute_force_substring_dedup(
        rows, window
    )


def test_edge_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    original_compacted_paths = substring_dedup._compacted_paths
    monkeypatch.setattr(
        substring_dedup,
        "_compacted_paths",
        lambda steps: original_compacted_paths(
            steps.withColumn("edge", steps["edge"] % 300)
        ),
    )
    rows = generate_overlapping_corpus(6, 35)
    assert run_substring_dedup(spark, rows, 35) == brute_force_substring_dedup(rows, 35)


def test_handles_null_ids_duplicate_ids_duplicate_rows_and_long_texts(spark):
    rng = random.Random(0)
    text_a, text_b, text_c = (" ".join(generate_words(rng, 60)) for _ in range(3))
    long_text = " ".join(f"w{i % 150_000}" for i in range(200_000))
    rows = [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (None, text_c),
        (None, None),
        (2, ""),
    ]
    rows += [(3, " \n"), (4, long_text), (5, "x" * 2_000_000), (6, text_b.upper())]
    assert run_substring_dedup(spark, rows, 35) == brute_force_substring_dedup(rows, 35)


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [
        (1, " Héad\n\nx y\tz  tail\xa0end\n"),
        (2, "own\r\nx y z\n"),
        (3, "a  b\n"),
        (4, None),
    ]
    deduplicated = remove_duplicate_substrings(
        with_conflicting_columns(table(spark, rows)), window=3
    ).cache()
    spans = {
        row.doc_id: [tuple(span) for span in row.removed_spans]
        for row in deduplicated.collect()
    }
    assert spans == {1: [(1, 4)], 2: [(1, 4)], 3: [], 4: []}
    expected = [(1, " Héad\n\ntail\xa0end\n"), (2, "own"), *rows[2:]]
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(expected)
    assert_conflicting_columns_preserved(deduplicated)
    assert remove_duplicate_substrings(deduplicated).columns == deduplicated.columns


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []
