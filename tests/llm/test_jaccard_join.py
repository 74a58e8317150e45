"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyhouse.llm import shingles, signature_tree
from tallyhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_components,
    find_similar_pairs,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    apply_random_edits,
    generate_words,
    table,
    with_conflicting_columns,
)


def build_shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def all_links(rows, similarity):
    shingle_sets = [build_shingle_set(text, similarity.width) for _, text in rows]
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and not a.isdisjoint(b) and len(a & b) >= similarity.fraction * len(a | b)
    }


def brute_force_jaccard_join(rows, similarity):
    components = [{index} for index in range(len(rows))]
    for left, right in all_links(rows, similarity):
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    component_doc_ids = [
        [rows[member][0] for member in component] for component in components
    ]
    return Counter(
        (
            doc_id,
            len(build_shingle_set(text, similarity.width)),
            min(set(member_ids) - {None}, default=None),
            len(member_ids),
        )
        for (doc_id, text), member_ids in zip(rows, component_doc_ids, strict=True)
    )


def generate_near_duplicate_corpus(seed):
    """Generate near-threshold clusters, a chain of edits, nested prefixes and shared boilerplate."""
    rng = random.Random(seed)
    texts = []
    for length, copies in ((12, 6), (40, 10), (90, 70), (300, 12)):
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, length // 25 + 1))
            for _ in range(copies)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 6))
    texts += [texts[-1][:length] for length in range(20, 300, 23)]
    boilerplate = generate_words(rng, 60)
    texts += [boilerplate + generate_words(rng, rng.randint(1, 25)) for _ in range(40)]
    texts += [rng.choices("ab", k=rng.randint(1, 40)) for _ in range(40)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 0.85),
        SimilarityConfig(5, 0.8, 1024),
        SimilarityConfig(2, 0.5, 4096),
    ],
)
def test_components_match_brute_force_across_block_sizes(spark, similarity):
    rows = generate_near_duplicate_corpus(similarity.width)
    components = find_near_duplicate_components(table(spark, rows), similarity)
    assert collect_row_counts(components) == brute_force_jaccard_join(rows, similarity)


def test_returns_each_similar_pair_of_distinct_sets_once(spark, monkeypatch):
    # Simulate a large corpus: many shingles count as frequent and each task handles several buckets.
    monkeypatch.setattr(shingles, "PROBE_RATE", 4)
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 1000)
    rows = generate_near_duplicate_corpus(9)
    similarity = SimilarityConfig(4, 0.85, 2048)
    pairs, members = find_similar_pairs(table(spark, rows), similarity)
    set_id_by_doc = dict(members.select("doc_id", "set_id").collect())
    expected = {
        (frozenset((set_id_by_doc[left], set_id_by_doc[right])), jaccard)
        for (left, right), jaccard in all_links(rows, similarity).items()
        if jaccard < 1
    }
    assert Counter((frozenset(row[:2]), row[2]) for row in pairs.collect()) == Counter(
        expected
    )


def test_upper_tree_levels_prune_by_bitmap_size_and_label(spark):
    def make_block(node, label, size, first_shingle):
        return (
            0,
            node,
            label,
            [(size, node, list(range(first_shingle, first_shingle + 100)))],
        )

    schema = """tree long, node long, label long,
        sets array<struct<n_shingles: long, set_id: long, shingles: array<long>>>"""
    blocks = [
        make_block(0, 7, 100, 0),
        make_block(1, 7, 100, 0),
        make_block(2, None, 100, 1),
    ]
    blocks += [make_block(3, 8, 100, 50), make_block(4, 9, 150, 0)]
    level = signature_tree._compute_block_signatures(table(spark, blocks, schema))
    root = table(spark, [(0, 0, 0)], "tree long, node long, other_node long")
    pairs = signature_tree._find_candidate_child_pairs(
        root, level, SimilarityConfig().fraction
    )
    assert set(collect_row_counts(pairs, "node", "other_node")) == {
        (0, 2),
        (1, 2),
        (2, 2),
    }


def make_edge_case_rows():
    words = [f"w{i}" for i in range(120_000)]
    return [
        *[(1, None), (2, ""), (3, " \t"), (4, ""), (4, "")],
        *[(5, "Two words"), (6, "two\nWORDS"), (7, "two"), (8, "É"), (9, "é")],
        *[
            (10, "a b c"),
            (11, "a b b c"),
            (12, "same row"),
            (12, "same row"),
            (12, "other row"),
        ],
        *[(None, "same row"), (None, "no id"), (None, "no id")],
        # 17 of 20 shingles is exactly the 85% threshold; 16 of 19 is just below it.
        *[(20, " ".join(words[:23])), (21, " ".join(words[:20]))],
        *[(22, " ".join(words[100:122])), (23, " ".join(words[100:119]))],
        *[(30, " ".join(words)), (31, " ".join(words[5000:]))],
    ]


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    rows = make_edge_case_rows()
    similarity = SimilarityConfig(4, 0.85)
    actual = collect_row_counts(
        find_near_duplicate_components(
            with_conflicting_columns(table(spark, rows)), similarity
        )
    )
    assert actual == brute_force_jaccard_join(rows, similarity)
    assert (21, 17, 20, 2) in actual and (23, 16, 23, 1) in actual


def test_deduplication_keeps_one_row_per_component(spark):
    docs = with_conflicting_columns(table(spark, make_edge_case_rows()))
    deduplicated = drop_near_duplicates(docs, SimilarityConfig(4, 0.85))
    expected_ids = [1, 2, 3, 4, 4, 5, 7, 8, 9, 10, 11, 12, 12, None, 20, 22, 23, 30]
    assert collect_row_counts(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )
    assert deduplicated.columns == docs.columns
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_components(table(spark, [])).collect() == []
