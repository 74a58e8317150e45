"""Tests for diffing trial build tables against production tables."""

import pytest

from tallyhouse.plans import trial
from tallyhouse.plans.catalog import MODELS
from tallyhouse.sources.literal import create_local_dataframe

ORDERS = [(1, "new", 1.0), (2, "old", 2.0), (None, None, None)]


def compare_versions(spark, old_rows, new_rows):
    schema = "order_id BIGINT, status STRING, order_revenue DOUBLE"
    versions = (
        create_local_dataframe(spark, rows, schema) for rows in (old_rows, new_rows)
    )
    return tuple(trial._diff_model(MODELS["fct_orders"], *versions))


def test_only_changed_columns_are_compared_row_by_row(spark, monkeypatch):
    original_differs = trial._differs
    compared_columns = []
    monkeypatch.setattr(
        trial,
        "_differs",
        lambda *args: compared_columns.append(args[0]) or original_differs(*args),
    )
    swapped_rows = [(1, "old", 1.0), (2, "new", 2.0), ORDERS[2]]
    counts = compare_versions(spark, ORDERS, swapped_rows)
    assert compared_columns == ["status"]
    assert counts == (0, 0, 2, 1, "status")


@pytest.mark.parametrize(
    ("old", "new", "counts"),
    [
        ([], [], (0, 0, 0, 0, "")),
        (ORDERS, ORDERS, (0, 0, 0, 3, "")),
        (ORDERS, [(1, "new", 1.0000001), *ORDERS[1:]], (0, 0, 0, 3, "")),
        (ORDERS, [(1, None, 1.0), (3, "old", 2.0)], (1, 2, 1, 0, "status")),
        (ORDERS[:1] * 2, [(1, "old", 1.0)] * 2, (0, 0, 4, 0, "status")),
        (
            [ORDERS[0], (1, "old", 1.0)],
            [ORDERS[0], (1, "old", 1.0)],
            (0, 0, 2, 2, "status"),
        ),
    ],
)
def test_diff_counts_handle_null_duplicate_and_unmatched_keys(spark, old, new, counts):
    assert compare_versions(spark, old, new) == counts
