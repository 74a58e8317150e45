"""Tests for table writes: which files they modify, and that crashes never lose or duplicate rows."""

import random
from collections import Counter
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse.plans.audit import measure_file_skipping
from tallyhouse.sources import tables
from tallyhouse.sources.files import Location
from tallyhouse.sources.literal import create_local_dataframe
from tallyhouse.sources.tables import Layout, MissingTableError, SchemaDriftError, Table
from tests.comparing import collect_sorted_rows

MON = date(2025, 6, 2)
TUE = date(2025, 6, 3)
WED = date(2025, 6, 4)
INITIAL_ROWS = [
    (None, WED, "keyless"),
    (1, MON, "a"),
    (2, TUE, "b"),
    (3, WED, "c"),
    (4, None, "d"),
]


class SimulatedCrashError(Exception):
    """Raised to simulate the job being killed."""


def stop(*_arguments):
    raise SimulatedCrashError


def batch(table, rows):
    return create_local_dataframe(
        table.spark, rows, "id BIGINT, day DATE, value STRING"
    )


def list_partition_files(table, pattern="*"):
    return set(Path(str(table.folder())).glob(f"day={pattern}/*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, tmp_path / "table", Layout("day", ("value",)))
    seeded_table.replace(batch(seeded_table, INITIAL_ROWS))
    return seeded_table


def test_read_preserves_column_order_even_when_empty(table):
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS
    table.replace(batch(table, []))
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("day", "date"),
        ("value", "string"),
    ]
    assert table.read().isEmpty()


def test_replace_overwrites_all_partitions_even_in_dynamic_overwrite_mode(table, conf):
    conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.replace(batch(table, [(9, MON, "z")]))
    assert collect_sorted_rows(table.read()) == [(9, MON, "z")]


def test_files_are_sorted_by_cluster_columns(table):
    table.replace(batch(table, [(n, MON, value) for n, value in enumerate("dbca")]))
    (file,) = list_partition_files(table)
    assert pq.ParquetFile(file).read()["value"].to_pylist() == list("abcd")


def test_replace_and_append_use_zstd_compression(table):
    table.append(batch(table, [(5, MON, "e")]), "first")
    columns = [
        pq.read_metadata(file).row_group(0).column(0)
        for file in list_partition_files(table)
    ]
    assert {column.compression for column in columns} == {"ZSTD"}


def get_file_value_ranges(table, day):
    columns = [
        pq.ParquetFile(file).read()["value"].to_pylist()
        for file in list_partition_files(table, day)
    ]
    return sorted((min(values), max(values), len(values)) for values in columns)


@pytest.mark.parametrize("distinct_values", [40_000, 1])
def test_large_partition_is_split_into_files_with_non_overlapping_ranges(
    spark, table, conf, distinct_values
):
    conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    value = F.md5(F.hex(F.col("id") % distinct_values)).alias("value")
    table.replace(
        spark.range(40_000, numPartitions=8).select(
            "id", F.lit(MON).alias("day"), value
        )
    )
    ranges = get_file_value_ranges(table, MON)
    assert len(ranges) > 4
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))


def test_counts_days_layout_writes_one_sorted_file_per_partition(spark, tmp_path):
    table = Table(
        spark, tmp_path / "table", Layout("day", ("value",), counts_days=True)
    )
    days = [MON, TUE, date(1969, 12, 30), None]
    rows = [(n, days[n % 4], f"{99 - n}") for n in range(40)]
    table.replace(batch(table, rows))
    assert collect_sorted_rows(table.read()) == rows
    columns = [
        pq.ParquetFile(file).read()["value"].to_pylist()
        for file in list_partition_files(table)
    ]
    assert [len(values) for values in columns] == [10] * 4
    assert all(values == sorted(values) for values in columns)
    table.replace(batch(table, []))
    assert table.read().isEmpty()


def test_counts_days_layout_still_splits_oversized_partition(
    spark, tmp_path, conf, monkeypatch
):
    conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    monkeypatch.setattr(tables, "WHOLE_DAY_ROWS", 39_999)
    table = Table(
        spark, tmp_path / "table", Layout("day", ("value",), counts_days=True)
    )
    value = F.md5(F.hex("id")).alias("value")
    table.replace(
        spark.range(40_000, numPartitions=8).select(
            "id", F.lit(MON).alias("day"), value
        )
    )
    ranges = get_file_value_ranges(table, MON)
    assert len(ranges) > 4
    assert sum(row_count for _, _, row_count in ranges) == 40_000
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))


def test_compaction_fills_files_with_contiguous_ranges(table):
    for name, parity in (("even", 0), ("odd", 1), ("odd", 1)):
        table.append(
            batch(table, [(n, MON, f"{n:02}") for n in range(parity, 24, 2)]), name
        )
    rows_before = collect_sorted_rows(table.read())
    table.compact(rows_per_file=10)
    assert get_file_value_ranges(table, MON) == [
        ("00", "09", 10),
        ("10", "19", 10),
        ("20", "a", 5),
    ]
    assert collect_sorted_rows(table.read()) == rows_before
    monday_stats_df = measure_file_skipping(table, "value").filter(F.col("day") == MON)
    assert collect_sorted_rows(monday_stats_df) == [(MON, 25, 25, 3, 10, 25)]


def test_merge_writes_rows_once(table, monkeypatch):
    original_write = DataFrameWriter.parquet
    write_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: write_calls.append(original_write(*args)),
    )
    table.merge(batch(table, [(1, TUE, "moved")]), ["id"])
    assert len(write_calls) == 1


def test_superseded_directories_contain_exactly_the_obsolete_files(table):
    table.replace(batch(table, INITIAL_ROWS))
    table.merge(batch(table, [(1, MON, "new")]), ["id"])
    obsolete_files = {
        f
        for directory in table.superseded()
        for f in Path(str(directory)).rglob("*.parquet")
    }
    assert set(
        Path(table.path).rglob("*.parquet")
    ) - obsolete_files == list_partition_files(table)


def test_replace_partitions_does_not_rewrite_other_partitions(table):
    monday_files = list_partition_files(table, MON)
    table.replace_partitions(batch(table, [(7, WED, "x"), (7, WED, "x")]))
    assert collect_sorted_rows(table.read(), "id") == [(1,), (2,), (4,), (7,), (7,)]
    assert list_partition_files(table, MON) == monday_files


def test_merge_moves_rows_across_partitions_and_drops_emptied_partitions(spark, table):
    monday_files = list_partition_files(table, MON)
    changes = [
        (None, WED, "null key"),
        (2, WED, "moved"),
        (4, WED, "dated"),
        (5, WED, "new"),
    ]
    expected = [changes[0], INITIAL_ROWS[1], changes[1], INITIAL_ROWS[3], *changes[2:]]
    for _ in range(2):
        table.merge(batch(table, changes), ["id"])
        assert collect_sorted_rows(table.read()) == expected
    assert list_partition_files(table, MON) == monday_files
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(table.folder())), "id", "day", "value"
        )
        == expected
    )
    assert not list(Path(table.path).glob("*/staged/*"))


def test_random_merge_sequence_matches_dict_upserts(table):
    rng = random.Random(4)
    expected = {row[0]: row for row in INITIAL_ROWS}
    for merge_index in range(5):
        keys = rng.sample([None, *range(-2, 8)], rng.randrange(5))
        rows = [
            (key, rng.choice([MON, TUE, WED, None]), f"merge {merge_index}")
            for key in keys
        ]
        table.merge(batch(table, rows), ["id"])
        expected |= {row[0]: row for row in rows}
        assert Counter(collect_sorted_rows(table.read())) == Counter(expected.values())


def test_merge_deletes_replaced_keys_even_without_new_rows(table):
    table.merge(batch(table, []), ["id"], replaced_keys=batch(table, INITIAL_ROWS[1:]))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS[:1]


def test_append_missing_skips_existing_keys(table):
    for _ in range(2):
        table.append_missing(batch(table, [INITIAL_ROWS[1], (5, MON, "new")]), ["id"])
        assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, (5, MON, "new")]


def test_overwriting_partition_with_its_own_rows_compacts_files(table):
    table.append_missing(batch(table, [(5, MON, "new")]), ["id"])
    assert len(list_partition_files(table, MON)) == 2
    table.replace_partitions(table.read().filter(F.col("day") == MON))
    assert len(list_partition_files(table, MON)) == 1
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, (5, MON, "new")]


def test_append_ignores_leftover_task_output_from_killed_job(table):
    new_df = batch(table, [(5, MON, "new")])
    new_df.write.partitionBy("day").parquet(
        f"{table.folder()}/_temporary/0/task_1_0001_m_000000"
    )
    table.append_missing(new_df, ["id"])
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, (5, MON, "new")]


def test_directory_with_unrelated_files_is_never_overwritten(spark, tmp_path):
    (tmp_path / "home").mkdir()
    (tmp_path / "home" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Table(spark, tmp_path / "home").replace(spark.range(1))
    assert (tmp_path / "home" / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize(
    ("change", "drifted"),
    [
        (lambda df: df.withColumn("extra", F.lit("")), ["extra"]),
        (lambda df: df.drop("value"), ["value"]),
        (lambda df: df.withColumnRenamed("value", "label"), ["label", "value"]),
        (lambda df: df.withColumn("id", F.col("id").cast("int")), ["id"]),
    ],
)
def test_schema_drift_is_rejected_before_any_write(table, change, drifted):
    paths_before = set(Path(table.path).rglob("*"))
    with pytest.raises(SchemaDriftError) as exc_info:
        table.merge(change(batch(table, [(1, MON, "z")])), ["id"])
    assert exc_info.value.columns == drifted
    assert set(Path(table.path).rglob("*")) == paths_before


def test_reordered_columns_are_not_schema_drift(table):
    table.merge(batch(table, [(1, MON, "z")]).select("value", "day", "id"), ["id"])
    assert collect_sorted_rows(table.read().filter("id = 1")) == [(1, MON, "z")]


def test_table_does_not_exist_after_crash_during_first_write(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, tmp_path / "table")
    monkeypatch.setattr(Location, "create", stop)
    with pytest.raises(SimulatedCrashError):
        table.replace(batch(table, INITIAL_ROWS))
    assert not table.exists()


def test_replace_is_atomic_and_existing_reader_keeps_its_snapshot(spark, table):
    snapshot_df = table.read()
    default_layout_table = Table(spark, table.path)
    failing_df = spark.range(9).withColumn(
        "day", F.when(F.col("id") == 8, F.raise_error("made up"))
    )
    with pytest.raises(Exception, match="made up"):
        default_layout_table.replace(
            failing_df.withColumn("day", F.col("day").cast("date"))
        )
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS

    table.replace(batch(table, INITIAL_ROWS[:1]))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS[:1]
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS


def test_crash_before_staging_completes_leaves_table_unchanged(table, monkeypatch):
    monkeypatch.setattr(Location, "create", stop)
    with pytest.raises(SimulatedCrashError):
        table.merge(batch(table, [(3, MON, "moved")]), ["id"])
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def inject_failure_at_rename(patch, fail_after):
    original_rename = Location.rename
    countdown = iter(range(fail_after, -1, -1))
    patch.setattr(
        Location,
        "rename",
        lambda *args: original_rename(*args) if next(countdown) else stop(),
    )


@pytest.mark.parametrize("moves", range(3))
def test_named_append_is_idempotent_after_crash_at_any_rename(
    table, monkeypatch, moves
):
    new_rows = [(5, MON, "e"), (6, TUE, "f")]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrashError):
        inject_failure_at_rename(patch, moves)
        table.append(batch(table, new_rows), "first")
    table.append(batch(table, new_rows), "first")
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS + new_rows


@pytest.mark.parametrize("moves", range(5))
def test_next_write_recovers_from_crash_during_partition_swap(
    table, monkeypatch, moves
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrashError):
        inject_failure_at_rename(patch, moves)
        table.merge(batch(table, [(3, MON, "moved")]), ["id"])
    with pytest.raises(MissingTableError, match="not finished"):
        table.read()

    for value in ("later", "latest"):
        table.merge(batch(table, [(1, MON, value)]), ["id"])
    table.recover()
    expected = [
        INITIAL_ROWS[0],
        (1, MON, "latest"),
        INITIAL_ROWS[2],
        (3, MON, "moved"),
        INITIAL_ROWS[4],
    ]
    assert collect_sorted_rows(table.read()) == expected
