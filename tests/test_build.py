"""Tests for full, incremental and selective builds of a small warehouse."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from tallyhouse.analytics import queries as analytics
from tallyhouse.cli import DATA_IS_FLAWED, JOB_BROKE, main
from tallyhouse.dashboards import queries as dashboards
from tallyhouse.functions.audit import AUDIT_COLUMNS
from tallyhouse.plain_sql import build_standalone_query
from tallyhouse.plans.audit import missed_rows, model_sizes
from tallyhouse.plans.backfill import backfill_days
from tallyhouse.plans.build import (
    build_warehouse,
    check_results,
    for_each_model,
    publish_models,
    publisher,
)
from tallyhouse.plans.catalog import MODELS, select_models
from tallyhouse.plans.increments import MergeSessions
from tallyhouse.plans.trial import run_trial_build
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.settings import Settings
from tallyhouse.sources.tables import MissingTableError, SchemaDriftError, Table
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.shops import parse_utc, event, add_order, make_clean_shop, user, write_shop

NEXT_DAY_SETTINGS = Settings(parse_utc("2025-07-02"))


def make_initial_shop():
    shop = make_clean_shop()
    add_order(shop, 2, "2025-06-01", 10)
    shop["web_events"].append(event(3, "long", "2025-06-20", user_id=2))
    return shop


def make_next_day_shop():
    """Build the next day's source data.

    Adds a recent order and a late-arriving order, corrects an order item, resumes a session,
    updates one user and deletes another.
    """
    shop = make_initial_shop()
    add_order(shop, 2, "2025-06-29", 400)
    add_order(shop, 1, "2025-06-28T23:59", 7, arrived_at=parse_utc("2025-07-01T12:00"))
    correction = {
        "created_at": parse_utc("2025-07-01"),
        "arrived_at": parse_utc("2025-07-01"),
        "sale_price": 41.0,
    }
    shop["order_items"].append(shop["order_items"][5] | correction)
    shop["web_events"].append(
        event(4, "long", "2025-07-01", user_id=2, event_type="purchase")
    )
    shop["shop_users"][2:] = [user(3, traffic_source="Banner", city="Elsewhere")]
    return shop


def list_data_files(root, pattern="*/*"):
    return set(Path(root).glob(f"{pattern}/**/*.parquet"))


@pytest.fixture(scope="module")
def first_source(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("first"), make_initial_shop())


@pytest.fixture(scope="module")
def next_source(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("next"), make_next_day_shop())


@pytest.fixture(scope="module")
def first(spark, first_source, tmp_path_factory):
    return build_warehouse(spark, first_source, tmp_path_factory.mktemp("warehouse"))


@pytest.fixture
def copy(first, tmp_path):
    return str(shutil.copytree(first.warehouse.root, tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def daily(spark, first, next_source, tmp_path_factory):
    """Return the warehouse after an incremental build is interrupted mid-merge and retried."""
    root = shutil.copytree(
        first.warehouse.root, tmp_path_factory.mktemp("daily") / "warehouse"
    )
    original_publish = Table._publish

    def fail_on_order_items(table, stage):
        if table.path.endswith("fct_order_items"):
            raise InterruptedError
        original_publish(table, stage)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", fail_on_order_items)
        build_warehouse(spark, next_source, root, NEXT_DAY_SETTINGS)
    return build_warehouse(spark, next_source, root, NEXT_DAY_SETTINGS).warehouse


def test_models_are_in_topological_order():
    model_names = list(MODELS)
    assert len(model_names) == 30
    for position, model in enumerate(MODELS.values()):
        assert not set(model.inputs) & set(model_names[position:])


def test_selects_models_by_layer_group_and_lineage():
    assert [len(select_models([name])) for name in ("bronze", "gold", "facts")] == [
        7,
        15,
        3,
    ]
    downstream = {
        model.name for model in select_models(["brz_events"], downstream=True)
    }
    assert downstream == {
        "brz_events",
        "slv_events",
        "fct_user_sessions",
        "rpt_subscription_health",
    }
    upstream = [model.name for model in select_models(["snap_users"], upstream=True)]
    assert upstream == ["brz_users", "slv_users", "snap_users"]
    with pytest.raises(ValueError, match="platinum"):
        select_models(["platinum"])


def test_failure_skips_only_downstream_models(spark):
    completed = set()

    def task(model, _inputs):
        if model.name == "brz_events":
            raise InterruptedError
        completed.add(model.name)

    with pytest.raises(InterruptedError):
        for_each_model(spark, select_models(), task)
    assert len(completed) == 26


@pytest.mark.parametrize(
    "name", [name for name in MODELS if not name.startswith("snap_")]
)
def test_full_build_matches_reference_sql(first, first_source, name):
    assert_matches_sql(
        first.warehouse[name].drop(*AUDIT_COLUMNS),
        first_source,
        build_standalone_query(name),
    )


def test_full_build_checks_and_audits_all_models(first):
    assert first.checks.status == "pass"
    assert check_results(first.warehouse).read().count() == 158
    sizes = collect_sorted_rows(model_sizes(first.warehouse, first.models))
    assert len(sizes) == 30
    assert {("snapshots", "snap_users", 4, 17), ("gold", "fct_orders", 7, 24)} <= set(
        sizes
    )


@pytest.mark.parametrize("query", [dashboards.exec_trends, dashboards.top_products])
def test_dashboard_results_match_for_warehouse_and_raw_tables(
    spark, first, first_source, query
):
    assert_same_rows(query(spark, first.warehouse.root), query(spark, first_source))


def test_incremental_build_loads_only_rows_within_lookback_window(daily):
    missed_counts = missed_rows(daily, select_models(["brz_orders"])).filter(
        "row_date > '2025-01-01'"
    )
    assert collect_sorted_rows(
        missed_counts, "row_date", "row_count", "missed_rows", "loaded_at"
    ) == [
        (date(2025, 6, 1), 1, 0, parse_utc("2025-07-01")),
        (date(2025, 6, 28), 0, 1, None),
        (date(2025, 6, 29), 1, 0, NEXT_DAY_SETTINGS.run_time),
    ]


def test_historical_facts_keep_original_segment(daily):
    june_mrr = daily["rpt_mrr"].filter("revenue_month = '2025-06-01'")
    expected = [("high_value", 400), ("low_value", 10)]
    assert (
        collect_sorted_rows(june_mrr, "customer_segment", "monthly_revenue") == expected
    )


def test_corrected_order_item_is_upserted_with_new_date(daily):
    items = collect_sorted_rows(
        daily["fct_order_items"], "order_item_id", "order_date", "sale_price"
    )
    assert [item[0] for item in items] == list(range(1, 9))
    assert items[5] == (6, date(2025, 7, 1), 41)


def test_session_spanning_lookback_boundary_keeps_earlier_events(daily):
    sessions = daily["fct_user_sessions"].filter("session_id = 'long'")
    expected = [(date(2025, 6, 20), 2, True)]
    assert (
        collect_sorted_rows(sessions, "session_date", "num_events", "converted")
        == expected
    )


def test_incremental_build_aggregates_only_partitions_with_new_events(daily):
    partial_aggregates = MergeSessions.parts_of(daily.table("fct_user_sessions"))
    rewritten = {
        partition.name
        for partition in Path(partial_aggregates.path).glob("*/published/*/old/*")
    }
    assert rewritten == {"event_date=2025-07-01"}


def test_backfill_recovers_late_rows_only_for_requested_dates(
    spark, daily, next_source, tmp_path
):
    root = shutil.copytree(daily.root, tmp_path / "warehouse")
    files_before = list_data_files(root, "bronze/*")
    day = date(2025, 6, 28)
    warehouse = backfill_days(
        spark, next_source, root, day, day, NEXT_DAY_SETTINGS
    ).warehouse
    written_partitions = {
        path.parent.name for path in list_data_files(root, "bronze/*") ^ files_before
    }
    assert written_partitions == {"created_date=2025-06-28"}
    june_mrr = warehouse["rpt_mrr"].filter("revenue_month = '2025-06-01'")
    assert collect_sorted_rows(june_mrr, "user_id", "monthly_revenue") == [
        (1, 7),
        (2, 10),
        (2, 400),
    ]


def test_trial_build_reports_differences_without_modifying_production(
    spark, first, first_source, tmp_path
):
    root = first.warehouse.root
    trial_settings = Settings(standard_revenue=135)
    paths_before = set(Path(root).rglob("*"))
    trial = run_trial_build(
        spark, first_source, ["dim_users"], root, tmp_path, trial_settings
    )
    differences = {
        model: tuple(counts)
        for model, *counts in collect_sorted_rows(trial.differences())
    }

    assert set(Path(root).rglob("*")) == paths_before
    assert {path.name for path in tmp_path.iterdir()} == {"gold", "ops"}
    assert (len(differences), trial.checks.status) == (12, "pass")
    assert differences["dim_users"] == (0, 0, 1, 3, "customer_segment")
    assert differences["fct_orders"] == (0, 0, 3, 4, "customer_segment")
    assert differences["rpt_product_analytics"] == (0, 0, 0, 1, "")
    assert differences["rpt_cac_and_payback"][:4] == (0, 1, 1, 1)


def test_incremental_build_updates_snapshot_history(daily):
    changed_users = daily["snap_users"].filter("user_id > 2")
    run_time = NEXT_DAY_SETTINGS.run_time
    expected = [(3, None, run_time), (3, "elsewhere", None), (4, None, run_time)]
    assert collect_sorted_rows(changed_users, "user_id", "city", "valid_to") == expected
    assert collect_sorted_rows(daily["dim_users"], "user_id") == [(1,), (2,), (3,)]
    assert check_results(daily).read().count() == 2 * 158


def test_attributes_at_purchase_uses_stored_snapshots(spark, daily):
    items = analytics.attributes_at_purchase(spark, daily.root).dropna(
        subset="user_valid_from"
    )
    assert collect_sorted_rows(items, "order_item_id", "category", "city") == [
        (6, "hats", None)
    ]


def test_selective_refresh_loads_late_rows_and_writes_only_selected_models(
    spark, copy, next_source
):
    files_before = list_data_files(copy)
    build = build_warehouse(
        spark,
        next_source,
        copy,
        NEXT_DAY_SETTINGS,
        ["brz_orders"],
        downstream=True,
        full_refresh=True,
    )
    rebuilt_models = {model.name for model in build.models}
    written_tables = {
        path.relative_to(copy).parts[1] for path in list_data_files(copy) ^ files_before
    }
    assert len(rebuilt_models) == 14
    assert written_tables == rebuilt_models - {"slv_orders"} | {
        "fct_user_sessions_by_day",
        "check_results",
    }
    assert build.warehouse["fct_orders"].count() == 9
    assert build.warehouse["fct_order_items"].count() == 7
    assert {
        table for (table,) in collect_sorted_rows(build.checks.results, "table_name")
    } == {
        *rebuilt_models,
        "shop_orders",
    }


def test_computed_once_prunes_unused_order_item_columns(spark, first):
    warehouse = Warehouse(spark, first.warehouse.root)
    unused_columns = {"shipped_at", *AUDIT_COLUMNS}
    with warehouse.computed_once("slv_order_items"):
        assert unused_columns.isdisjoint(warehouse["slv_order_items"].columns)
        items = warehouse.compute_whole(MODELS["fct_order_items"].function)
        assert_same_rows(items, warehouse["fct_order_items"])
    assert unused_columns < set(warehouse["slv_order_items"].columns)


def test_build_packs_small_files_into_fewer_partitions(spark, conf, tmp_path):
    conf("spark.sql.files.maxPartitionBytes", "16m")
    conf("spark.sql.files.minPartitionNum", "1")
    table_path = str(tmp_path / "days")
    open_cost_key = "spark.sql.files.openCostInBytes"
    spark.range(24).selectExpr("id", "id AS day").write.partitionBy("day").parquet(
        table_path
    )

    def count_scan_partitions():
        with publisher(Warehouse(spark, tmp_path / "warehouse"), []):
            return spark.read.parquet(table_path).rdd.getNumPartitions()

    assert count_scan_partitions() == 1
    assert spark.conf.get(open_cost_key, None) is None
    conf(open_cost_key, "8m")
    assert count_scan_partitions() == 12
    assert spark.conf.get(open_cost_key) == "8m"


def test_full_refresh_preserves_snapshot_history(spark, copy, next_source):
    selected = ["brz_users", "snap_users"]
    build = build_warehouse(
        spark, next_source, copy, NEXT_DAY_SETTINGS, selected, full_refresh=True
    )
    assert build.warehouse["snap_users"].count() == 5


def test_incremental_build_fails_on_schema_drift(spark, copy, first, next_source):
    old_schema_df = first.warehouse["fct_orders"].drop("hours_to_ship")
    Warehouse(spark, copy).table("fct_orders").replace(old_schema_df)
    with pytest.raises(SchemaDriftError, match="hours_to_ship"):
        build_warehouse(spark, next_source, copy, NEXT_DAY_SETTINGS, ["fct_orders"])


def test_build_fails_on_missing_input(spark, first_source, tmp_path):
    with pytest.raises(MissingTableError, match="fct_orders"):
        build_warehouse(spark, first_source, tmp_path, select=["rpt_mrr"])


def test_build_preserves_manually_loaded_channel_map(
    spark, copy, first_source, tmp_path
):
    csv_path = tmp_path / "map.csv"
    csv_path.write_text(
        "raw_traffic_source,normalized_channel,is_paid\nBanner,by hand,false\n"
    )
    assert main(["load-lookup", "--warehouse", copy, "channel_map", str(csv_path)]) == 0
    warehouse = Warehouse(spark, copy, first_source)
    publish_models(warehouse, select_models(["slv_users"]), refresh_lookups=True)
    assert collect_sorted_rows(warehouse["channel_map"]) == [
        ("Banner", "by hand", False)
    ]


def test_loaded_churn_thresholds_override_defaults(spark, copy, tmp_path):
    csv_path = tmp_path / "thresholds.csv"
    csv_path.write_text(
        "segment,churn_days,ltv_target_usd\nstandard,999,400\nlow_value,29,0\n"
    )
    assert (
        main(["load-lookup", "--warehouse", copy, "churn_thresholds", str(csv_path)])
        == 0
    )
    users = analytics.churn_by_segment_threshold(spark, copy).filter("status_changed")
    expected = [(1, "active", False), (2, "churned", True)]
    assert (
        collect_sorted_rows(users, "user_id", "segment_status", "meets_ltv_target")
        == expected
    )


def test_cli_builds_checks_and_queries_warehouse(
    spark, copy, first_source, tmp_path, capsys
):
    warehouse_args = ["--warehouse", copy]
    run_time_args = ["--run-time", "2025-07-01"]
    assert (
        main(
            [
                "build",
                "--source",
                first_source,
                *warehouse_args,
                *run_time_args,
                "--select",
                "rpt_churn",
            ]
        )
        == 0
    )
    assert main(["check", *warehouse_args, *run_time_args, "--select", "facts"]) == 0
    assert main(["audit", *warehouse_args, "--select", "reports"]) == 0
    assert main(["audit", "--warehouse", str(tmp_path / "nowhere")]) == DATA_IS_FLAWED
    assert (
        main(["freshness", "--source", first_source, *run_time_args]) == DATA_IS_FLAWED
    )
    assert main(["check", "--warehouse", str(tmp_path / "nowhere")]) == JOB_BROKE
    assert "error: there is no table" in capsys.readouterr().err

    assert (
        main(["query", "cohort_sizes", copy, "--output", str(tmp_path / "sizes")]) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "sizes"))) == [
        ("2024-01", 4, 4)
    ]
    assert main(["superseded", *warehouse_args]) == 0
    assert f"{copy}/gold/rpt_churn/v000001" in capsys.readouterr().out
    query_args = [
        "query",
        "revenue_page_extract",
        copy,
        "--output",
        str(tmp_path / "page"),
    ]
    assert main([*query_args, "--segment", "standard"]) == 0
    panel_df = spark.read.parquet(str(tmp_path / "page")).filter(
        "panel = 'margin_by_category'"
    )
    assert collect_sorted_rows(
        panel_df, "category_filter", "label", "total_revenue"
    ) == [(None, "Hats", 350)]
    assert main(["sql", *warehouse_args, "SELECT max(email) FROM slv_users"]) == 0
    assert "user4@example.com" in capsys.readouterr().out
