"""Tests for SCD Type 2 history, built by incremental merges or in one pass from snapshots."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.models.snapshots import CLOSED_ON, with_closing_day
from tallyhouse.operators.history import (
    ScdConfig,
    build_initial_versions,
    build_history_from_snapshots,
    point_in_time_join,
)
from tallyhouse.plain_sql import build_standalone_query
from tallyhouse.plans.backfill import backfill_history
from tallyhouse.plans.increments import MergeScdHistory
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.settings import Settings
from tallyhouse.sources.literal import create_local_dataframe
from tallyhouse.sources.tables import Layout, Table
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.shops import parse_utc

TRACKING = ScdConfig("id", attributes=("city", "note"), checked=("city",))
JAN = parse_utc("2025-01-01")
FEB = parse_utc("2025-02-01")
MAR = parse_utc("2025-03-01")
SNAPSHOTS = {
    JAN: [
        (1, "a", "moves"),
        (2, "a", "old"),
        (3, None, "goes"),
        (4, None, "x"),
        (5, None, "x"),
    ],
    FEB: [
        (1, "b", "moved"),
        (2, "a", "new"),
        (4, None, "x"),
        (5, "a", "x"),
        (6, None, "late"),
    ],
    MAR: [(1, "a", "back"), (2, "a", "new"), (3, None, "returns"), (5, "a", "x")],
}
EXPECTED_HISTORY = [
    (1, JAN, FEB, "a", "moves"),
    (1, FEB, MAR, "b", "moved"),
    (1, MAR, None, "a", "back"),
    (2, JAN, None, "a", "old"),
    (3, JAN, FEB, None, "goes"),
    (3, MAR, None, None, "returns"),
    (4, JAN, MAR, None, "x"),
    (5, JAN, FEB, None, "x"),
    (5, FEB, None, "a", "x"),
    (6, FEB, MAR, None, "late"),
]


def collect_versions(history_df):
    return collect_sorted_rows(
        history_df, "id", "valid_from", "valid_to", "city", "note"
    )


def make_snapshot_df(spark, rows):
    return create_local_dataframe(spark, rows, "id BIGINT, city STRING, note STRING")


def apply_snapshot(table, rows, run_time):
    MergeScdHistory(TRACKING).apply(
        table, make_snapshot_df(table.spark, rows), Settings(run_time)
    )


@pytest.fixture
def table(spark, tmp_path):
    history_table = Table(spark, tmp_path / "history", Layout(CLOSED_ON))
    history_table.replace(
        with_closing_day(
            build_initial_versions(
                make_snapshot_df(spark, SNAPSHOTS[JAN]), TRACKING, JAN
            )
        )
    )
    return history_table


@pytest.fixture(scope="module")
def all_copies(spark):
    rows = [
        (*row, snapshot_time)
        for snapshot_time, snapshot in SNAPSHOTS.items()
        for row in snapshot * 2
    ]
    return create_local_dataframe(
        spark, rows, "id BIGINT, city STRING, note STRING, taken TIMESTAMP"
    )


def test_merge_opens_and_closes_versions_and_is_idempotent(table):
    for run_time in (FEB, MAR, MAR):
        apply_snapshot(table, SNAPSHOTS[run_time], run_time)
    assert collect_versions(table.read()) == EXPECTED_HISTORY
    assert table.read().select("scd_id").distinct().count() == len(EXPECTED_HISTORY)


def test_history_from_snapshots_matches_incremental_history(all_copies):
    assert (
        collect_versions(build_history_from_snapshots(all_copies, TRACKING, "taken"))
        == EXPECTED_HISTORY
    )


def test_empty_final_snapshot_closes_all_versions(all_copies):
    history_df = build_history_from_snapshots(
        all_copies, TRACKING, "taken", last_run=parse_utc("2025-04-01")
    )
    assert history_df.filter(F.col("valid_to").isNull()).isEmpty()


def test_rerun_with_corrected_data_overwrites_versions_from_same_run(table):
    apply_snapshot(table, [(1, "z", "fixed"), *SNAPSHOTS[JAN][1:]], JAN)
    assert collect_versions(table.read().filter("id = 1")) == [
        (1, JAN, None, "z", "fixed")
    ]


def test_merge_rejects_out_of_order_run_time(table):
    with pytest.raises(ValueError, match="later"):
        apply_snapshot(table, SNAPSHOTS[FEB], parse_utc("2024-12-01"))


def test_point_in_time_join_uses_half_open_validity_intervals(spark, all_copies):
    history_df = build_history_from_snapshots(all_copies, TRACKING, "taken")
    expected = [
        (None, FEB, None),
        (1, parse_utc("2024-12-31"), None),
        (1, JAN, "moves"),
        (1, FEB, "moved"),
        (1, parse_utc("2030-01-01"), "back"),
        (3, FEB, None),
        (9, FEB, None),
    ]
    events_df = create_local_dataframe(
        spark, [row[:2] for row in expected], "id BIGINT, moment TIMESTAMP"
    )
    assert (
        collect_sorted_rows(
            point_in_time_join(events_df, history_df, "id", "moment", {"note": "then"})
        )
        == expected
    )


def test_backfill_can_be_rerun(spark, messy_folder, tmp_path):
    path_args = ["--source", messy_folder, "--warehouse", str(tmp_path)]
    assert main(["backfill-history", *path_args, "--run-time", "2025-07-01"]) == 0
    rerun_df = backfill_history(Warehouse(spark, tmp_path, messy_folder), "snap_users")
    assert_matches_sql(
        rerun_df.drop(CLOSED_ON), messy_folder, build_standalone_query("snap_users")
    )
