"""Tests for physical plan properties that matter at scale but do not show up on small data."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics.revenue import mrr_bridge
from tallyhouse.models import facts
from tallyhouse.models.revenue_reports import monthly_revenue
from tallyhouse.models.sales_reports import product_sales
from tallyhouse.operators import joins
from tallyhouse.operators.joins import lookup, filter_by_range
from tallyhouse.operators.latest import get_latest_per_key
from tallyhouse.plans.catalog import DAILY_BRONZE, MODELS
from tallyhouse.plans.warehouse import LiveModels
from tallyhouse.session import reliable_checkpoint
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tests.comparing import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def models(spark, messy_folder):
    return LiveModels(spark, messy_folder)


@pytest.fixture
def nothing_is_small(conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")


def get_input_tables(df):
    return {re.search(r"(\w+)\.parquet/", path).group(1) for path in df.inputFiles()}


def test_joins_for_unused_columns_are_eliminated(models):
    assert get_input_tables(models["rpt_mrr"]) == {
        "shop_users",
        "shop_orders",
        "order_items",
    }
    assert get_input_tables(models.compute(mrr_bridge)) == {
        "shop_orders",
        "order_items",
    }


def test_events_are_not_shuffled_unless_their_rank_is_used(models):
    selected_columns = ["session_id", "event_type"]
    plan = get_physical_plan(models.lean["slv_events"].select(*selected_columns))
    assert "Exchange" not in plan
    scanned_columns = re.findall(r"(\w+):", plan.partition("ReadSchema:")[2])
    assert [
        name for name in scanned_columns if name in RAW_SCHEMAS["web_events"]
    ] == selected_columns


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name", ["fct_orders", "fct_order_items", "rpt_cohort_retention"]
)
def test_growing_tables_are_never_force_broadcast(models, name):
    assert "Broadcast" not in get_physical_plan(models[name].select("*"))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("name", ["slv_order_items", "fct_orders"])
def test_inventory_items_and_products_are_shuffled_once(models, conf, name):
    conf("spark.sql.maxMetadataStringLength", "500")
    plan = get_physical_plan(models[name].select("*"))
    for table in ("inventory_items", "products"):
        branch = plan.partition(f"/{table}.parquet")[0].split("FileScan")[-2]
        assert branch.count("Exchange") == 1


@pytest.mark.usefixtures("nothing_is_small")
def test_sessions_without_recent_events_are_filtered_before_final_aggregation(
    models, monkeypatch
):
    monkeypatch.setattr(joins, "measured_bytes", lambda df: 10**12)
    monkeypatch.setattr(facts, "sessions_of_parts", lambda parts, users: parts)
    parts_df = models.compute(facts.session_parts)
    agg_input_df = facts.recent_sessions(parts_df, None, models.settings)
    recent_df = parts_df.filter("event_date >= '2025-06-28'")
    assert re.search("SortMergeJoin.*LeftSemi", get_physical_plan(agg_input_df))
    keys = [
        set(collect_sorted_rows(df, *facts.SESSION_KEY))
        for df in (agg_input_df, recent_df, parts_df)
    ]
    assert keys[0] == keys[1] < keys[2]


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name", ["brz_events", "fct_orders", "fct_order_items", "fct_user_sessions"]
)
def test_surrogate_keys_and_run_ids_are_never_shuffled(models, capsys, name):
    MODELS[name].layout.writer(models[name])._df.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs
    assert not re.findall(r"\b([a-z]\w*_sk|_run_id)#", " ".join(shuffle_inputs))


@pytest.mark.parametrize("name", [model.name for model in DAILY_BRONZE])
def test_daily_bronze_write_avoids_range_partition_sampling(models, name):
    plan = get_physical_plan(MODELS[name].layout.writer(models[name])._df)
    assert plan.count("Exchange") == 1
    assert "rangepartitioning" not in plan


def test_product_sales_distinct_counts_expand_only_id_columns(models, capsys):
    report_df = product_sales(reliable_checkpoint(models["fct_order_items"]))
    report_df.explain("formatted")
    (expand_input,) = re.findall(
        r"\) Expand\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert set(re.findall(r"(\w+)#", expand_input)) == {
        "product_id",
        "order_id",
        "user_id",
    }
    assert "Join" not in get_physical_plan(
        report_df.select("category", "total_revenue")
    )
    assert report_df.filter("product_id IS NULL AND total_orders > 0").count() == 1


def test_batch_id_range_filter_is_pushed_down_to_scan(spark, models, conf):
    conf("spark.sql.maxMetadataStringLength", "500")
    plan = get_physical_plan(
        filter_by_range(models["order_items"], spark.range(40, 43), "id")
    )
    assert "And(GreaterThanOrEqual(id,40),LessThanOrEqual(id,42))" in plan


def test_latest_per_key_applies_partial_window_limit_before_shuffle(models):
    plan = get_physical_plan(get_latest_per_key(models["web_events"], ["user_id"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("hot_key", [7, None])
def test_skewed_join_key_is_split_even_when_joined_to_an_aggregate(spark, hot_key):
    join_key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(
        F.col("id") % 5000
    )
    skewed_df = spark.range(80_000, numPartitions=16).select(
        "id", join_key.alias("key"), F.md5(F.hex("id"))
    )
    totals_df = spark.range(20_000).groupBy((F.col("id") % 5000).alias("key")).count()

    joined_df = lookup(skewed_df, totals_df, "key", "id").withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = (
        joined_df.toArrow().group_by("task").aggregate([("id", "count")])["id_count"]
    )
    assert sum(rows_per_task.to_pylist()) == 80_000
    assert max(rows_per_task.to_pylist()) < 15_000


def test_monthly_revenue_is_summed_map_side_after_adaptive_broadcast(models, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
    totals_df = monthly_revenue(models["fct_orders"], "customer_segment")
    totals_df.toArrow()
    assert re.search(
        r"Exchange hashpartitioning\(billing_month.*\n.*partial_sum",
        get_physical_plan(totals_df),
    )
