"""Tests for deployment with data quality gates and its run log."""

import json

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.catalog import select_models
from tallyhouse.plans.deploy import deploy
from tallyhouse.runlog.calls import RunContext, build_logging_call
from tallyhouse.runlog.queries import run_cost_by_model
from tallyhouse.runlog.store import RunLog
from tests.comparing import collect_sorted_rows
from tests.shops import append_raw_file, parse_utc, make_clean_shop, write_shop

CONTEXT = RunContext(ci_run_id="77", commit_sha="0123456789abcdef", git_ref="main")


def get_step_results(deployment):
    rows = collect_sorted_rows(
        deployment.model_steps(), "model_name", "status", "failed_checks"
    )
    return {name: (status, failed_checks) for name, status, failed_checks in rows}


def get_downstream_models(*names):
    return {model.name for model in select_models(names, downstream=True)}


def test_deploy_builds_all_models_from_clean_data(spark, tidy_folder, tmp_path):
    deployment = deploy(spark, tidy_folder, tmp_path, CONTEXT)
    assert deployment.status == "success"
    assert list(get_step_results(deployment).values()) == [("success", 0)] * 30
    summary_df = deployment.run_log.summaries.read()
    assert collect_sorted_rows(summary_df, "total_steps", "ci_run_id", "git_ref") == [
        (30 + 158, "77", "main")
    ]
    assert (
        collect_sorted_rows(run_cost_by_model(spark, str(tmp_path)), "executions")
        == [(1,)] * 30
    )
    zero_byte_steps_df = deployment.model_steps().filter("bytes_consumed_bytes = 0")
    views = {model.name for model in select_models(["silver"])}
    assert {
        name for (name,) in collect_sorted_rows(zero_byte_steps_df, "model_name")
    } == {*views, "dim_date"}
    logged_bytes = collect_sorted_rows(
        deployment.run_log.steps.read(), "bytes_consumed_bytes"
    )
    assert deployment.bytes_read == sum(size for (size,) in logged_bytes)


@pytest.mark.parametrize("other_id", ["other", "github-77-01234567"])
def test_deploy_reports_own_status_despite_future_dated_success(
    spark, tmp_path, other_id
):
    results_json = json.dumps(
        {"metadata": {"invocation_id": other_id}, "results": [{"status": "pass"}]}
    )
    call_df = build_logging_call(
        spark, CONTEXT, results_json, parse_utc("2025-01-01"), 0
    )
    future_call_df = call_df.withColumn("logged_at", F.lit(parse_utc("2999-01-01")))
    RunLog(spark, str(tmp_path / "out" / "ops")).record(future_call_df)

    deployment = deploy(spark, str(tmp_path / "nowhere"), tmp_path / "out", CONTEXT)
    assert (deployment.invocation_id, deployment.status) == (
        "github-77-01234567",
        "failure",
    )
    assert len(get_step_results(deployment)) == 30


def test_check_errors_skip_downstream_models_but_warnings_do_not(spark, tmp_path):
    shop = make_clean_shop()
    shop["shop_users"][1]["email"] = shop["shop_users"][0]["email"]
    shop["web_events"].append(shop["web_events"][0])
    shop["order_items"][0]["sale_price"] = -1.0
    deployment = deploy(
        spark, write_shop(tmp_path / "raw", shop), tmp_path / "out", CONTEXT
    )

    steps = get_step_results(deployment)
    skipped_models = {
        name for name, result in steps.items() if result == ("skipped", None)
    }
    assert deployment.status == "failure"
    assert skipped_models == get_downstream_models("brz_events", "slv_order_items") - {
        "slv_order_items"
    }
    assert steps["slv_order_items"] == steps["brz_users"] == ("success", 1)
    assert deployment.warehouse.has("snap_users")
    assert not any(map(deployment.warehouse.has, skipped_models))


@pytest.mark.parametrize(("context", "logged_runs"), [(CONTEXT, 1), (RunContext(), 2)])
def test_failed_build_is_logged_and_ci_retry_replaces_entry(
    spark, tmp_path, context, logged_runs
):
    append_raw_file(
        tmp_path / "raw",
        "distribution_centers",
        make_clean_shop()["distribution_centers"],
    )
    for _ in range(2):
        deployment = deploy(spark, str(tmp_path / "raw"), tmp_path / "out", context)

    built_models = {
        name
        for name, (status, _) in get_step_results(deployment).items()
        if status == "success"
    }
    assert built_models == {
        "brz_distribution_centers",
        "dim_distribution_centers",
        "dim_date",
    }
    statuses = collect_sorted_rows(deployment.run_log.summaries.read(), "run_status")
    assert statuses == [("failure",)] * logged_runs
