"""Tests for generic operators against brute force, using small slices to split every hot key."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import running
from tallyhouse.operators.components import (
    connected_components,
    find_nodes_with_shared_values,
    build_edges_by_shared_value,
)
from tallyhouse.operators.joins import lookup, null_safe_join, filter_by_keys
from tallyhouse.operators.latest import get_latest_per_key
from tallyhouse.operators.ranking import exact_quantile, rank_descending, with_ranks
from tallyhouse.operators.running import (
    running_max,
    running_min,
    running_sum,
    with_row_number,
    with_running_aggregates,
)
from tallyhouse.operators.sampling import fixed_size_sample
from tallyhouse.sources.literal import create_local_dataframe
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data: two thirds of rows have the hot or null key; values have many ties and nulls."""
    rng = random.Random(7)
    rows = [
        (
            rng.choice(["hot", None, f"g{rng.randrange(150)}"]),
            rng.choice([None, 1, rng.randrange(-50, 50)]),
            row_id,
        )
        for row_id in range(1500)
    ]
    return create_local_dataframe(spark, rows, "name STRING, value BIGINT, id BIGINT")


@pytest.mark.parametrize("group", [["name"], []])
@pytest.mark.parametrize("rows_per_slice", [1, 40, 10**9])
def test_running_aggregates_match_native_window(skewed, group, rows_per_slice):
    amount = F.when(F.col("id") % 7 < 2, F.col("id") - 700)
    aggregates = {
        "s": running_sum(amount),
        "lo": running_min(amount),
        "hi": running_max(amount),
    }
    window = Window.partitionBy(*group).orderBy("value", "id")
    expected_df = skewed.withColumns(
        {name: spec.aggregate(amount).over(window) for name, spec in aggregates.items()}
    )
    actual_df = with_running_aggregates(
        skewed, group, ["value", "id"], aggregates, rows_per_slice
    )
    assert_same_rows(actual_df, expected_df)
    assert "NestedLoop" not in get_physical_plan(actual_df)


def test_slices_stay_small_when_boundaries_exceed_per_search_limit(spark, monkeypatch):
    monkeypatch.setattr(running, "CUTS_PER_SEARCH", 8)
    df = spark.range(3000).select(
        (F.col("id") % 1).alias("_group"), F.col("id").alias("_place")
    )
    sliced_df = running._assign_slices(df, df.filter("_place % 10 = 9"), most_cuts=300)
    expected = [
        (position, position // 10 * 10 - 1 if position > 9 else None)
        for position in range(3000)
    ]
    assert collect_sorted_rows(sliced_df, "_place", "_slice") == expected


def test_row_number_spreads_duplicate_rows_across_partitions(spark, tmp_path, conf):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = spark.range(4000).select(
        F.lit("s").alias("name"), F.lit(1).alias("value")
    )
    duplicates_df.write.parquet(str(tmp_path / "copies"))
    parquet_df = spark.read.parquet(str(tmp_path / "copies"))

    numbered_df = with_row_number(
        parquet_df, "n", ["name"], ["value"], rows_per_slice=40
    )
    rows = collect_sorted_rows(numbered_df.select("n", F.spark_partition_id()))
    assert [row_number for row_number, _ in rows] == list(range(1, 4001))
    assert np.bincount([partition_id for _, partition_id in rows]).max() < 2000


@pytest.mark.parametrize("rows_per_slice", [5, 10**9])
def test_descending_ranks_count_strictly_greater_values(skewed, rows_per_slice):
    rows = collect_sorted_rows(skewed)

    def compute_rank(value, group_rows):
        return 1 + sum(
            v is not None and (value is None or v > value) for _, v, _ in group_rows
        )

    expected = [
        (
            name,
            value,
            row_id,
            compute_rank(value, [r for r in rows if r[0] == name]),
            compute_rank(value, rows),
        )
        for name, value, row_id in rows
    ]
    ranks = {
        "in_group": rank_descending("value", ("name",)),
        "overall": rank_descending("value"),
    }
    assert collect_sorted_rows(with_ranks(skewed, ranks, rows_per_slice)) == expected


@pytest.mark.parametrize("rows_per_slice", [5, 10**9])
@pytest.mark.parametrize(
    ("column", "level"), [("value", 0.5), ("id", 0.99), ("id", 1), ("id", 0)]
)
def test_exact_quantile_interpolates_like_numpy(skewed, column, level, rows_per_slice):
    values = [
        value for (value,) in collect_sorted_rows(skewed, column) if value is not None
    ]
    actual = exact_quantile(skewed, column, level, rows_per_slice)
    assert actual == pytest.approx(np.quantile(values, level))


def test_exact_quantile_returns_none_for_all_null_column(skewed):
    assert exact_quantile(skewed.filter("value IS NULL"), "value", 0.5) is None


@pytest.mark.parametrize("seed", range(6))
def test_fixed_size_sample_returns_rows_with_lowest_hashes(skewed, seed):
    expected_df = skewed.orderBy(F.xxhash64(F.lit(seed), "id")).limit(2)
    assert collect_sorted_rows(
        fixed_size_sample(skewed, "id", 2, seed)
    ) == collect_sorted_rows(expected_df)


def test_latest_per_key_keeps_whole_rows_and_is_idempotent(skewed):
    expected = {
        name: (name, value, row_id)
        for name, value, row_id in collect_sorted_rows(skewed)
    }
    latest_df = get_latest_per_key(skewed.union(skewed), ["name"], ["value", "id"])
    assert collect_sorted_rows(latest_df) == list(expected.values())
    assert collect_sorted_rows(
        get_latest_per_key(latest_df, ["name"], ["value", "id"])
    ) == collect_sorted_rows(latest_df)


def test_lookup_does_not_drop_or_duplicate_rows(spark):
    df = create_local_dataframe(
        spark, [(1, 10), (2, None), (3, 30), (10, None)], "id INT, key INT"
    )
    labels_df = create_local_dataframe(
        spark, [(10, "a"), (10, "a"), (None, "b")], "key INT, label STRING"
    )
    expected = [(1, 10, "a"), (2, None, None), (3, 30, None), (10, None, None)]
    assert collect_sorted_rows(lookup(df, labels_df, "key", "id")) == expected


def test_null_safe_join_matches_nulls(spark):
    df = create_local_dataframe(
        spark, [("a", None), ("a", 0), (None, None)], "x STRING, y INT"
    )
    keys_df = create_local_dataframe(
        spark, [("a", None), ("", None)], "x STRING, y INT"
    )
    assert collect_sorted_rows(
        null_safe_join(df, keys_df, ["x", "y"], "left_semi")
    ) == [("a", None)]


@pytest.mark.parametrize("limit", [0, 10**6])
def test_filter_by_keys_returns_exactly_matching_rows_regardless_of_limit(
    skewed, limit
):
    matching_df = skewed.filter("name IS NULL OR name IN ('g5', 'hot')")
    assert collect_sorted_rows(
        filter_by_keys(skewed, matching_df, "name", limit=limit)
    ) == collect_sorted_rows(matching_df)


def compute_connected_components(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack.extend(neighbours[node])
    return sorted((node, root) for node, root in roots.items() if node != root)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-150, 150), 300)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(1500, leaf) for leaf in range(1000, 2000)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(180)
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges * 2, "a BIGINT, b BIGINT")
    )
    assert collect_sorted_rows(components_df) == compute_connected_components(edges)


def test_shared_value_yields_one_edge_per_non_root_node(spark):
    rows = [(n, "kiosk") for n in range(50)] * 2 + [(60, None), (61, None), (62, "own")]
    edges_df = build_edges_by_shared_value(
        create_local_dataframe(spark, rows, "n INT, token STRING"), "n", "token"
    )
    assert collect_sorted_rows(edges_df) == [(n, 0) for n in range(1, 50)]


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_nodes_with_shared_values_match_with_and_without_broadcast(
    spark, broadcast_limit
):
    rows = [
        (2, "a"),
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (3, "b"),
        (None, "b"),
        (4, None),
        (5, None),
    ]
    nodes_df = create_local_dataframe(spark, rows, "n INT, token STRING")
    actual_df = find_nodes_with_shared_values(nodes_df, "n", "token", broadcast_limit)
    assert collect_sorted_rows(actual_df) == [(1, "a", 1), (2, "a", 1)]
