"""Tests for CSV lookups, broadcast size limits and the checkpoint directory. CSVs are synthetic."""

from types import SimpleNamespace

import pytest

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import (
    new_scratch_dir,
    get_checkpoint_dir,
    apply_session_defaults,
)
from tallyhouse.sources.files import broadcast_if_small_files
from tallyhouse.sources.raw import RawTables
from tests.comparing import get_physical_plan, collect_sorted_rows

HEADER = "raw_traffic_source,normalized_channel,is_paid"


@pytest.fixture
def load(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")

    def load_csv(text, name="channel_map"):
        (tmp_path / "lookup.csv").write_bytes(text.encode())
        return collect_sorted_rows(
            warehouse.load_lookup(name, str(tmp_path / "lookup.csv"))
        )

    return load_csv


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_lookup_preserves_strings_exactly(load, line_end):
    lines = [
        HEADER,
        ' Vidéo ,"a,""b""\\",true',
        '"","x\ny",FALSE',
        "#tag,null,true",
        "",
    ]
    expected = [
        ("", "x\ny", False),
        (" Vidéo ", 'a,"b"\\', True),
        ("#tag", "null", True),
    ]
    assert load(line_end.join(lines)) == expected


def test_load_lookup_overwrites_table_and_applies_schema(load):
    header = "segment,churn_days,ltv_target_usd"
    load(f"{header}\nold,1,2\n", "churn_thresholds")
    assert load(f"{header}\nstandard,30,99\n", "churn_thresholds") == [
        ("standard", 30, 99)
    ]


@pytest.mark.parametrize(
    "text", [f"{HEADER}\na,b,maybe\n", "channel,source,is_paid\na,b,true\n"]
)
def test_malformed_csv_leaves_existing_lookup_unchanged(spark, tmp_path, load, text):
    original_rows = load(f"{HEADER}\na,b,true\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load(text)
    assert (
        collect_sorted_rows(Warehouse(spark, tmp_path / "warehouse")["channel_map"])
        == original_rows
    )


@pytest.mark.parametrize("checked", [broadcast_if_small, broadcast_if_small_files])
def test_broadcasts_only_within_size_limit(spark, messy_folder, conf, checked):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    centers_df = RawTables(spark, messy_folder)["distribution_centers"]
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(9).join(checked(centers_df), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        spark.range(9).join(checked(centers_df, limit=2), "id")
    )


def make_stub_session(master, configured_dir):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_scratch_tables_use_shared_checkpoint_dir():
    assert new_scratch_dir(make_stub_session("yarn", "hdfs:///shared/")).startswith(
        "hdfs:///shared/t"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session(master, None))


def test_session_defaults_do_not_override_user_config(spark, conf):
    conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "9")
    assert (
        apply_session_defaults(spark).conf.get(
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
        )
        == "9"
    )
