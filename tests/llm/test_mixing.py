"""Tests for per-source mix targets and how they are rounded to whole documents."""

import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.mixing import (
    cyclic_weights,
    named_weights,
    plan_mix,
    compute_source_targets,
    materialize_mix,
)
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    table,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def assert_near_targets(plan_rows):
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
        assert row.taken == row.copies * row.size <= 2 * row.size
    for source_rows in by_source.values():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        rounding_error = abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        )
        assert rounding_error <= max(row.size for row in source_rows) / 2 + 1e-6


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = [("B", 10), ("a", 700), ("é", 190), (None, 100)]
    sources = cyclic_weights([3, 1, 2])(
        table(spark, sizes, "source STRING, source_size BIGINT")
    )
    assert dict(sources.select("source", "weight").collect()) == {
        "B": 3,
        "a": 1,
        "é": 2,
        None: 3,
    }
    targets = dict(
        compute_source_targets(sources, 0.75, 2).select("source", "target").collect()
    )
    assert targets == pytest.approx(
        {"B": 20, None: 200, "é": 530 * 2 / 3, "a": 530 / 3}
    )
    for volume, expected_target in ((0.9, 300), (5, 1400)):
        targets = dict(
            compute_source_targets(sources, volume, 2)
            .select("source", "target")
            .collect()
        )
        assert targets == pytest.approx(
            {"B": 20, None: 200, "é": 380, "a": expected_target}
        )


def test_deep_tree_meets_targets_deterministically_without_size_bias(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice(["hot"] * 8 + ["b", None]), "w " * rng.choice([1, 2, 40]))
        for doc_id in range(6000)
    ]
    docs = table(spark, rows, DOCS_SCHEMA)
    weights = named_weights({"hot": 1, "b": 0.6, None: 0.2})
    plan = plan_mix(docs, weights, volume=0.45)
    plan_rows = plan.collect()
    assert_near_targets(plan_rows)
    assert "Python" not in get_physical_plan(plan) and "Arrow" not in get_physical_plan(
        plan
    )
    assert collect_row_counts(
        plan_mix(docs.repartition(7), weights, volume=0.45)
    ) == Counter(map(tuple, plan_rows))

    for size in (1, 2, 40):
        stratum = [row for row in plan_rows if row.source == "hot" and row.size == size]
        expected_rate = stratum[0].target / stratum[0].source_size
        assert sum(row.copies for row in stratum) / len(stratum) == pytest.approx(
            expected_rate, abs=0.04
        )


def test_text_column_is_not_shuffled_unless_selected(spark):
    plan = plan_mix(
        table(spark, [(1, "a", "one two")], DOCS_SCHEMA), cyclic_weights([1])
    )
    assert "struct(doc_id" not in get_physical_plan(plan.select("doc_id", "taken"))


def test_handles_edge_case_rows_and_source_with_only_duplicates(spark):
    rows = [(7, "twins", "same three words")] * 200 + [
        (None, "twins", "same three words")
    ] * 3
    rows += [
        (1, "blank", None),
        (2, "blank", " "),
        (3, None, "x " * 100_000),
        (None, None, ""),
    ]
    rows += [(4, "unwanted", "some words")]
    docs = with_conflicting_columns(table(spark, rows, DOCS_SCHEMA))
    plan = plan_mix(docs, named_weights({"twins": 1, "blank": 5, None: 124})).cache()
    assert collect_row_counts(plan, "doc_id", "source", "text") == Counter(rows)
    assert_near_targets(plan.collect())
    assert_conflicting_columns_preserved(plan)

    copies = collect_row_counts(materialize_mix(plan), "source", "copy")
    assert copies == {("twins", 1): 203, ("twins", 2): 65, (None, 1): 1}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    plan = plan_mix(table(spark, rows, DOCS_SCHEMA), cyclic_weights([1]))
    assert collect_row_counts(plan, "size", "target", "taken") == Counter(
        (0, 0.0, 0) for _ in rows
    )
