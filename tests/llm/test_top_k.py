"""Tests for bit-sliced top-k search against brute-force inner products using Python integers."""

import math
import random
from collections import Counter

import pytest

from tallyhouse.llm.top_k import build_index, quantise_embeddings, search
from tests.comparing import get_physical_plan
from tests.llm.corpora import collect_row_counts, table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, tuple(math.floor(1024 * x) for x in embedding))
        for vec_id, embedding in rows
    ]
    results = Counter()
    for query_id, query in {row for row in vectors if row[0] % 5 == 0}:
        negated_scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(negated_scores)[:k], start=1)
        for rank, (negated_score, vec_id) in ranked:
            results[
                query_id, rank, vec_id, max(min(-negated_score, 2**63 - 1), -(2**63))
            ] += 1
    return results


def run_top_k_search(spark, rows, k, block_rows=4096, block_queries=1024):
    vectors = quantise_embeddings(
        with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
    )
    index = build_index(vectors, block_rows)
    return search(index, vectors.filter("vec_id % 5 = 0"), k, block_queries)


@pytest.mark.parametrize(
    ("width", "block_rows", "block_queries"), [(64, 4096, 999), (11, 65, 9)]
)
def test_top_k_matches_brute_force_across_block_sizes(
    spark, width, block_rows, block_queries
):
    rng = random.Random(width)
    rows = [
        (vec_id, [rng.gauss(0, 0.2) for _ in range(width)])
        for vec_id in range(-100, 400)
    ]
    result = run_top_k_search(spark, rows, 10, block_rows, block_queries)
    assert collect_row_counts(result) == brute_force_top_k(rows, 10)
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)


def test_breaks_ties_by_smallest_id(spark):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.choice([-1.0, 0.0, 1.0]) for _ in range(2)])
        for vec_id in range(400)
    ]
    assert collect_row_counts(
        run_top_k_search(spark, rows, 10, block_rows=100)
    ) == brute_force_top_k(rows, 10)


def test_handles_edge_case_vectors_and_drops_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, -2.0, 3.0]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [-1e-9] * 9),
    ]
    valid_rows += [
        (5, [1e6, -1e6]),
        (6, [-1e6, 1.4e6]),
        (10, [0.0]),
        (10, [0.0]),
        (10, [-2.0]),
    ]
    valid_rows += [(7, [4e12, 1.0]), (8, [5e12]), (9, [-3e15])]
    invalid_rows = [
        (None, [1.0]),
        (15, None),
        (20, [1.0, None]),
        (21, [math.nan]),
        (25, [-math.inf]),
    ]
    invalid_rows += [(30, [1e300])]
    assert collect_row_counts(
        run_top_k_search(spark, valid_rows + invalid_rows, 20)
    ) == brute_force_top_k(valid_rows, 20)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert run_top_k_search(spark, rows, 10).collect() == []
