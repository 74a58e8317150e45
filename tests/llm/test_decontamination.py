"""Tests for benchmark overlap detection, checked against a brute-force alignment search."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallyhouse.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    apply_random_edits,
    generate_words,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_contamination(docs, items):
    results = Counter()
    for doc_id, doc_text in docs:
        for item_id, item_text in items:
            doc_words, item_words = (
                re.findall(r"[^\W_]+", text.lower()) for text in (doc_text, item_text)
            )
            matches_by_offset = defaultdict(list)
            for j, item_word in enumerate(item_words):
                for i in (
                    i for i, doc_word in enumerate(doc_words) if doc_word == item_word
                ):
                    matches_by_offset[i - j].append(j)
            for offset, positions in matches_by_offset.items():
                spans = zip(
                    positions, positions[min(13, len(item_words)) - 1 :], strict=False
                )
                if len(item_words) >= 7 and any(
                    last - first < 16 for first, last in spans
                ):
                    results[doc_id, item_id, offset, len(positions)] += 1
    return results


@pytest.mark.parametrize("broadcast_limit", [0, 10**7])
def test_find_overlaps_matches_brute_force(spark, conf, broadcast_limit):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(1)
    items = [generate_words(rng, length) for length in (6, 7, 12, 13, 20, 40, 60)]
    items += [items[-1], ["ha", "ho"] * 10]
    texts = []
    for item in items * 20:
        excerpt = item[rng.choice([0, 0, 3]) : len(item) - rng.choice([0, 0, 2])]
        prefix, suffix = (generate_words(rng, rng.choice([0, 8])) for _ in range(2))
        texts.append(
            prefix
            + apply_random_edits(rng, excerpt, rng.randrange(len(excerpt) // 3 + 1))
            + suffix
        )
    docs = [
        (n, rng.choice([" ", ",\n"]).join(words).title())
        for n, words in enumerate(texts)
    ]
    items = [(n, " ".join(words)) for n, words in enumerate(items)]

    overlaps_df = find_overlaps(
        table(spark, docs),
        table(spark, items, ITEMS_SCHEMA),
        broadcast_limit=broadcast_limit,
    )
    expected = brute_force_contamination(docs, items)
    assert (
        collect_row_counts(overlaps_df, "doc_id", "item_id", "offset", "matched_words")
        == expected
    )
    assert 40 < len({doc_id for doc_id, *_ in expected}) < 140


def test_overlap_tolerates_three_but_not_four_substitutions_in_sixteen_words(spark):
    item = generate_words(random.Random(2), 16)
    substitutions = [*combinations(range(16), 3), (0, 1, 2, 3), (12, 13, 14, 15)]
    docs = [
        (
            len(positions),
            " ".join("x" if i in positions else word for i, word in enumerate(item)),
        )
        for positions in substitutions
    ]
    flagged_df = flag_contaminated(
        table(spark, docs), table(spark, [(9, " ".join(item))], ITEMS_SCHEMA)
    )
    assert collect_row_counts(flagged_df, "doc_id", "contaminated") == {
        (3, True): 560,
        (4, False): 2,
    }


def test_handles_edge_cases_in_docs_and_benchmark(spark):
    item = " ".join(generate_words(random.Random(3), 20))
    items = [(None, item), (4, item), (4, item), (5, None), (6, ""), (7, "too short")]
    benchmark_df = with_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    clean_rows = [(1, None), (2, ""), (3, "too short"), (None, "fine"), (None, "fine")]
    contaminated_rows = [
        (3, item),
        (None, item),
        (None, item),
        (8, "filler " * 200_000 + item),
    ]
    docs_df = with_conflicting_columns(table(spark, clean_rows + contaminated_rows))

    flagged_df = flag_contaminated(docs_df, benchmark_df)
    flag_counts = collect_row_counts(
        flagged_df, "contaminated", "n_items", "item_id", "matched_words"
    )
    assert flag_counts == {(False, 0, None, 0): 5, (True, 2, 4, 20): 4}
    assert_conflicting_columns_preserved(flagged_df)
    assert collect_row_counts(
        drop_contaminated(flagged_df, benchmark_df), "doc_id", "text"
    ) == Counter(clean_rows)


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            table(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            table(spark, [(1, "a")]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapRule(masks=("111111",))
