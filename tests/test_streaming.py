"""Tests that streams match batch results across micro-batch boundaries, restarts and replays."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.functions.audit import AUDIT_COLUMNS
from tallyhouse.plain_sql import build_standalone_query
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import jobs
from tallyhouse.streaming.deltas import DeltaStore
from tallyhouse.streaming.warehouse_feed import refresh_warehouse
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.shops import (
    append_raw_file,
    parse_utc,
    event,
    generate_dirty_shop,
    add_order,
    make_clean_shop,
    write_shop,
)

CASES = {
    "stream_events_ingest": (jobs.EventIngest, ["web_events"]),
    "stream_sessions": (jobs.Sessions, ["web_events"]),
    "stream_order_items_upsert": (jobs.LatestOrderLines, ["order_items"]),
    "stream_order_totals": (jobs.OrderTotals, ["shop_orders", "order_items"]),
    "stream_monthly_revenue": (jobs.MonthlyRevenue, ["shop_orders"]),
}


def inject_failure_after_write(job):
    """Make the job fail after writing a micro-batch but before Spark checkpoints the commit."""
    original_write_batch = job.write_batch

    def write_and_fail(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    job.write_batch = write_and_fail
    return job


@pytest.mark.parametrize("name", CASES)
def test_out_of_order_input_with_replay_matches_batch_result(spark, tmp_path, name):
    job_class, source_tables = CASES[name]
    shop = generate_dirty_shop(seed=2)
    pending_batches = {}
    for table in source_tables:
        rows = random.Random(5).sample(shop[table], len(shop[table]))
        shop[table], *pending_batches[table] = rows[0::3], rows[1::3], rows[2::3]
    source_dir = write_shop(tmp_path / "raw", shop)

    def create_job():
        return job_class(RawTables(spark, source_dir), str(tmp_path / "out"))

    create_job().catch_up()
    for table, batches in pending_batches.items():
        for rows in batches:
            append_raw_file(source_dir, table, rows)
    with pytest.raises(Exception, match="stopped by the test"):
        inject_failure_after_write(create_job()).catch_up(files_per_batch=1)
    result_df = create_job().catch_up(files_per_batch=1)

    if job_class is jobs.EventIngest:
        result_df = result_df.drop("arrived_at", *AUDIT_COLUMNS)
    assert_matches_sql(result_df, source_dir, build_standalone_query(name))


def test_each_event_is_written_once_to_either_main_or_late_table(spark, tmp_path):
    events = [
        event(1, "s", "2025-01-01", arrived_at=parse_utc("2025-01-04T23:59")),
        event(2, "s", "2025-01-01T23:59", arrived_at=parse_utc("2025-01-05")),
    ]
    for _ in range(2):
        append_raw_file(tmp_path, "web_events", events * 2)
    path_args = ["--source", str(tmp_path), "--warehouse", str(tmp_path / "out")]
    assert main(["stream", "brz_events", *path_args, "--files-per-batch", "1"]) == 0

    job = jobs.EventIngest(
        RawTables(spark, str(tmp_path)), str(tmp_path / "out" / "streams")
    )
    assert collect_sorted_rows(job.read(), "event_id", "_source_model") == [
        (1, "brz_events")
    ]
    assert collect_sorted_rows(job.late_table.read(), "event_id") == [(2,)]


def test_micro_batch_does_not_read_or_rewrite_existing_data(
    spark, tmp_path, monkeypatch
):
    append_raw_file(
        tmp_path,
        "web_events",
        [event(1, "s", "2025-01-01"), event(2, "t", "2025-01-01")],
    )
    job = jobs.Sessions(RawTables(spark, str(tmp_path)), str(tmp_path / "out"))
    files_before = set(job.catch_up().inputFiles())
    append_raw_file(tmp_path, "web_events", [event(3, "s", "2025-01-02")])
    with monkeypatch.context() as patch:
        patch.delattr(Table, "read")
        job.start().awaitTermination()
    files_after = set(job.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1
    )
    assert collect_sorted_rows(job.read(), "session_id", "num_events") == [
        ("s", 2),
        ("t", 1),
    ]


def test_delta_compaction_limits_files_read(spark, tmp_path):
    def sum_amounts(df):
        return df.groupBy("id").agg(F.sum("amount").alias("amount"))

    deltas = DeltaStore(spark, str(tmp_path), ("id",), sum_amounts, fold=2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6):
        amount = F.lit(2**batch_id).cast("long")
        deltas.add(
            spark.range(1, numPartitions=1).withColumn("amount", amount), batch_id
        )
        assert collect_sorted_rows(deltas.read()) == [(0, 2 ** (batch_id + 1) - 1)]
        assert len(deltas.read().inputFiles()) == (batch_id + 1).bit_count()


def test_refresh_applies_late_arriving_rows_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    shop = make_clean_shop()
    source_dir = write_shop(tmp_path / "raw", shop)
    target_dir = str(tmp_path / "out")
    refresh_warehouse(RawTables(spark, source_dir), target_dir)
    add_order(shop, 2, "2024-02-01", 600, arrived_at=parse_utc("2025-06-30"))
    for name in ("shop_orders", "order_items"):
        append_raw_file(source_dir, name, shop[name][-1:])

    original_append = Table.append
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(Table, "append", lambda *args: original_append(*args) or 1 / 0)
        refresh_warehouse(RawTables(spark, source_dir), target_dir)
    warehouse = refresh_warehouse(RawTables(spark, source_dir), target_dir)
    for name in ("fct_orders", "fct_user_sessions", "rpt_mrr"):
        assert_matches_sql(warehouse[name], source_dir, build_standalone_query(name))
    assert not (tmp_path / "out" / "gold" / "fct_user_sessions_by_day").exists()


def test_order_totals_exclude_line_items_until_order_header_arrives(spark, tmp_path):
    shop = {}
    add_order(shop, 1, "2025-01-01", 0.1, 0.2)
    source_dir = write_shop(tmp_path / "raw", {"order_items": shop["order_items"]})
    job = jobs.OrderTotals(RawTables(spark, source_dir), str(tmp_path / "out"))
    assert job.catch_up().isEmpty()
    append_raw_file(source_dir, "shop_orders", shop["shop_orders"])
    assert collect_sorted_rows(job.catch_up(), "order_revenue", "num_line_items") == [
        (0.3, 2)
    ]


def test_source_without_files_produces_empty_table(spark, tmp_path):
    (tmp_path / "web_events.parquet").mkdir()
    job = jobs.Sessions(RawTables(spark, str(tmp_path)), str(tmp_path / "out"))
    assert job.catch_up().isEmpty()
    append_raw_file(tmp_path, "web_events", [event(1, "s", "2025-01-01")])
    assert collect_sorted_rows(job.catch_up(), "num_events") == [(1,)]
