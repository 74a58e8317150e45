"""Tests for result file parsing and the run log. All payloads, valid or malformed, are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.runlog.calls import RunContext, get_latest_calls, get_rejected_calls
from tallyhouse.runlog.steps import parse_run_steps, summarise_runs
from tallyhouse.runlog.store import InvalidLogError, RunLog
from tallyhouse.sources.literal import create_local_dataframe
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tests.comparing import collect_sorted_rows
from tests.shops import parse_utc


def results(invocation_id, *steps, indent=None):
    document = {"metadata": {"invocation_id": invocation_id}, "results": steps}
    return json.dumps(document, indent=indent)


def step(bytes_processed, status="success"):
    return {"status": status, "adapter_response": {"bytes_processed": bytes_processed}}


def make_build_runs_df(spark, *payloads, day="2025-01-01", exit_code="0"):
    context = (
        parse_utc(day),
        "p",
        "prod",
        None,
        None,
        exit_code,
        "9",
        "0123456789",
        None,
    )
    rows = [(log_id, *context, payload) for log_id, payload in enumerate(payloads)]
    return create_local_dataframe(spark, rows, RAW_SCHEMAS["build_runs"])


def read_run_log_rows(run_log):
    return (
        collect_sorted_rows(
            run_log.steps.read(), "invocation_id", "bytes_consumed_bytes"
        ),
        collect_sorted_rows(
            run_log.summaries.read(), "invocation_id", "total_bytes_consumed_bytes"
        ),
    )


@pytest.fixture
def run_log(spark, tmp_path):
    return RunLog(spark, str(tmp_path / "ops"))


def test_accepts_only_a_single_valid_json_object_or_missing_file(spark):
    valid = [None, "{}", ' \n{"results": 5, "metadata": []} \n']
    invalid = ["", "null", "[{}]", "{", "{} {}", "{},{}", "{}]"]
    invalid += ["{'a': 1}", '{"a": 1,}', '{"a": [1 2]}']
    rejected_df = get_rejected_calls(make_build_runs_df(spark, *valid, *invalid))
    assert [
        payload
        for _, payload in collect_sorted_rows(rejected_df, "log_id", "run_results")
    ] == invalid
    latest_df = get_latest_calls(make_build_runs_df(spark, *valid, *invalid))
    assert collect_sorted_rows(latest_df, "invocation_id", "log_id") == [
        ("github-9-01234567", 2)
    ]


def test_type_mismatch_affects_only_that_field(spark):
    timing = [7, {"started_at": "2025-01-01T01:00+01:00"}, None, {"started_at": {}}]
    malformed_step = {
        "status": "pass",
        "config": [1],
        "timing": timing,
        "adapter_response": "none",
    }
    payload = results(
        "a",
        malformed_step,
        None,
        5,
        {"timing": "soon", "execution_time": 1e999},
        step(12.7),
    )
    steps_df = parse_run_steps(get_latest_calls(make_build_runs_df(spark, payload)))
    columns = (
        "status",
        "node_started_at",
        "execution_time_seconds",
        "bytes_consumed_bytes",
    )
    assert collect_sorted_rows(steps_df, "step_index", *columns) == [
        (0, "pass", parse_utc("2025-01-01"), 0, 0),
        (1, "unknown", None, 0, 0),
        (2, "unknown", None, 0, 0),
        (3, "unknown", None, None, 0),
        (4, "success", None, 0, 12),
    ]


def test_duplicate_json_keys_resolve_to_last_value(spark):
    payload = """{"metadata": {"invocation_id": "a", "x": 1, "x": 2}, "results": [{
        "config": {"materialized": "view", "materialized": "table"},
        "timing": [{"k": 1, "k": 1, "started_at": "2025-01-01"}],
        "adapter_response": {"k": 1, "k": 1, "bytes_processed": 5}}]}"""
    steps_df = parse_run_steps(get_latest_calls(make_build_runs_df(spark, payload)))
    columns = (
        "invocation_id",
        "materialization",
        "node_started_at",
        "bytes_consumed_bytes",
    )
    assert collect_sorted_rows(steps_df, *columns) == [
        ("a", "table", parse_utc("2025-01-01"), 5)
    ]


def test_parses_iso_week_and_ordinal_dates(spark):
    timestamps = {
        "2025-W02-1T10:00:00": parse_utc("2025-01-06T10:00"),
        "2020W537": parse_utc("2021-01-03"),
        "2024-366T01:00+01": parse_utc("2024-12-31"),
        **dict.fromkeys(["2025-W53-1", "2025-W00-1", "2025-366", "2025-000"]),
    }
    payload = results(
        "a", *[{"timing": [{"started_at": timestamp}]} for timestamp in timestamps]
    )
    steps_df = parse_run_steps(get_latest_calls(make_build_runs_df(spark, payload)))
    assert collect_sorted_rows(steps_df, "step_index", "node_started_at") == list(
        enumerate(timestamps.values())
    )


@pytest.mark.parametrize(
    ("exit_code", "step_status", "run_status"),
    [
        ("0", "pass", "success"),
        ("x", "pass", "success"),
        ("-2", "pass", "failure"),
        (None, "warn", "failure"),
    ],
)
def test_run_succeeds_only_with_clean_exit_and_passing_steps(
    spark, exit_code, step_status, run_status
):
    latest_df = get_latest_calls(
        make_build_runs_df(
            spark, results("a", step(1, step_status)), exit_code=exit_code
        )
    )
    assert collect_sorted_rows(
        summarise_runs(latest_df, parse_run_steps(latest_df)), "run_status"
    ) == [(run_status,)]


def test_retry_replaces_logged_build_and_stale_call_is_ignored(spark, run_log):
    payloads = (
        results("a", step(1), step(2)),
        results("b", step(3)),
        results("c", step(4)),
    )
    initial_df = make_build_runs_df(spark, *payloads)
    retries_df = make_build_runs_df(
        spark, results("a", step(5)), results("b"), "{cut", day="2025-01-03"
    )
    assert [
        run_log.record(batch_df) for batch_df in (initial_df, retries_df, initial_df)
    ] == [0, 1, 0]
    assert read_run_log_rows(run_log) == (
        [("a", 5), ("c", 4)],
        [("a", 5), ("b", 0), ("c", 4)],
    )


def test_validation_detects_retry_interrupted_between_table_writes(
    spark, run_log, monkeypatch
):
    run_log.record(make_build_runs_df(spark, results("a", step(1))))
    retry_df = make_build_runs_df(spark, results("a", step(5)), day="2025-01-02")
    with monkeypatch.context() as patch:
        patch.setattr(run_log.summaries, "merge", lambda *_: None)
        run_log.record(retry_df)
    with pytest.raises(InvalidLogError, match="'bytes_diff': 4"):
        run_log.validate()

    run_log.record(retry_df)
    assert run_log.validate()["total_bytes_consumed_bytes"] == 5

    wrong_units_df = (
        run_log.summaries.read()
        .withColumn("total_bytes_consumed_mb", F.lit(5e-6))
        .checkpoint()
    )
    run_log.summaries.replace(wrong_units_df)
    with pytest.raises(InvalidLogError, match="'units_ok': False"):
        run_log.validate()


def test_missing_or_empty_log_is_invalid(spark, run_log):
    with pytest.raises(InvalidLogError, match="missing"):
        run_log.validate()
    run_log.record(make_build_runs_df(spark))
    with pytest.raises(InvalidLogError, match="empty"):
        run_log.validate()


def test_cli_logs_directory_of_result_files(run_log, tmp_path):
    results_dir = tmp_path / "results"
    (results_dir / "nested").mkdir(parents=True)
    (results_dir / "one.json").write_text(results("a", step(1), step(2), indent=2))
    (results_dir / "nested" / "two.json").write_text(results("b", step(3)))
    (results_dir / "notes.txt").write_text("not a result file")
    assert main(["log-run", "--warehouse", str(tmp_path), str(results_dir)]) == 0
    assert read_run_log_rows(run_log) == (
        [("a", 1), ("a", 2), ("b", 3)],
        [("a", 3), ("b", 3)],
    )


def test_build_without_result_file_is_still_logged(run_log, tmp_path):
    run_log.record_files(
        str(tmp_path / "absent.json"), RunContext(ci_run_id="5"), exit_code=2
    )
    summary = collect_sorted_rows(
        run_log.summaries.read(), "invocation_id", "total_steps", "run_status"
    )
    assert summary == [("github-5-", 0, "failure")]
