"""Partitioned Parquet warehouse tables with overwrite, append and upsert support.

Data is written once, in its final layout, to a directory that readers cannot see, and is then
committed. A failed data write leaves the table unchanged, and interrupted writes can be retried.

* A full overwrite writes a new version directory and saves the schema last as its commit marker.
  Readers use the latest version that has a schema.
* An incremental write stages its data under ``staged``, marks it ready and moves its partitions
  into place. If the commit is interrupted, the next writer completes it.

Nothing is deleted; ``Table.superseded`` lists directories eligible for cleanup. Each table
supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.keys import SURROGATE_KEY_COLUMNS, named_surrogate_key
from tallyhouse.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    filter_by_keys,
)
from tallyhouse.operators.running import with_row_number
from tallyhouse.session import reliable_checkpoint
from tallyhouse.sources.files import Location
from tallyhouse.sources.literal import create_local_dataframe

# The directory name that Spark uses for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Unlike the default codec, zstd also compresses hexadecimal keys and IDs.
COMPRESSION = "zstd"

# When repartitioning by date: the target rows per task, and the maximum rows in an unsplit date.
ROWS_PER_TASK = 250_000
WHOLE_DAY_ROWS = 1_000_000

_SCHEMA_FILE = "_schema.json"
_VERSION_PATTERN = re.compile(r"v\d{6}")


class MissingTableError(RuntimeError):
    """Raised when a table does not exist or its last write is incomplete."""


class SchemaDriftError(RuntimeError):
    """Raised when a batch's schema does not match the target table's schema."""

    def __init__(self, path: str, columns: Sequence[str]) -> None:
        super().__init__(
            f"the batch for {path} differs in columns {', '.join(columns)}"
        )
        self.columns = list(columns)


def find_drifted_columns(
    table_schema: StructType, batch_schema: StructType
) -> list[str]:
    """Return sorted names of added, missing or retyped columns, ignoring order and nullability."""
    expected, actual = (
        {(f.name, f.dataType.simpleString()) for f in schema}
        for schema in (table_schema, batch_schema)
    )
    return sorted({name for name, _ in expected ^ actual})


@dataclass(frozen=True)
class Layout:
    """Partitioning and clustering settings for a table.

    Attributes:
        partition_by: The date column to partition by. Required for incremental writes.
        cluster_by: Sort columns, which let filters skip files and Parquet pages.
        keys: Columns holding their ``named_surrogate_key`` or null. Recomputed after the shuffle.
        counts_days: Whether to count rows per date first and, unless a date is too large,
            repartition by date, which saves a pass over all columns. Use this when the date
            column is cheap to read on its own.
    """

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    counts_days: bool = False

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that balances file sizes: small dates share a task, large ones are split.

        Ranges are salted with a hash of the first column (the ID), so hot keys are split too.
        """
        partition_cols = [self.partition_by] if self.partition_by else []
        if self.cluster_by:
            sort_cols = [*partition_cols, *self.cluster_by]
            df = self._shuffled(df, sort_cols).sortWithinPartitions(*sort_cols)
        elif partition_cols:
            df = df.hint("rebalance", *partition_cols)
        return df.write.partitionBy(*partition_cols).option("compression", COMPRESSION)

    def _shuffled(self, df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
        """Repartition by date or range, shuffling a non-null bitmask instead of the surrogate keys.

        Re-aliasing every column afterwards also lets Spark keep constants out of the shuffle.
        """
        columns = {name: F.col(name).alias(name) for name in df.columns}
        key_bitmask = F.lit(0)
        for bit, name in enumerate(self.keys):
            key_bitmask += F.shiftleft(F.isnotnull(name).cast("int"), bit)
            columns[name] = named_surrogate_key(
                name, F.bit_get("_held_keys", F.lit(bit)) == 1
            )
        id_col = df.columns[0]
        salt = F.xxhash64(
            *(SURROGATE_KEY_COLUMNS[id_col] if id_col in self.keys else [id_col])
        )
        pruned_df = df.withColumn("_held_keys", key_bitmask).drop(*self.keys)
        if self.counts_days and (num_tasks := self._tasks_for_whole_days(df)):
            shuffled_df = pruned_df.repartitionById(
                num_tasks, F.pmod(F.unix_date(self.partition_by), num_tasks)
            )
        else:
            shuffled_df = pruned_df.repartitionByRange(
                *(columns[name] for name in sort_cols), salt
            )
        return shuffled_df.select(*columns.values())

    def _tasks_for_whole_days(self, df: DataFrame) -> int | None:
        """Return the task count for shuffling by date; ``None`` if empty or a date is too large."""
        counts_df = df.groupBy(self.partition_by).count()
        num_days, total_rows, max_day_rows = counts_df.agg(
            F.count("*"), F.sum("count"), F.max("count")
        ).first()
        if not num_days or max_day_rows > WHOLE_DAY_ROWS:
            return None
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return min(num_days, max(parallelism, math.ceil(total_rows / ROWS_PER_TASK)))


class Table:
    """A versioned Parquet table stored under one directory."""

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout = Layout()
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self._root = Location(spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current() is not None

    def folder(self) -> Location:
        """Return the current data directory, which any Parquet reader can open."""
        return self._required() / "rows"

    def schema(self) -> StructType:
        """Return the saved schema, including the partition column type, even for an empty table."""
        return _read_saved_schema(self._required())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing the others."""
        version = self._required()
        if _list_pending_stages(version):
            raise MissingTableError(
                f"a write to {self.path} has not finished; run it again"
            )
        schema = _read_saved_schema(version)
        base_path = version / "rows"
        paths = [base_path]
        if partitions is not None:
            partition_paths = (
                base_path / f"{self.layout.partition_by}={value}"
                for value in sorted(partitions)
            )
            paths = [path for path in partition_paths if path.exists()]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", str(base_path))
        return reader.parquet(*map(str, paths)).select(*schema.names)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``, at most one per calendar date."""
        partition_value = F.coalesce(
            F.col(self.layout.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )
        return {row[0] for row in df.select(partition_value).distinct().collect()}

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. Fail if the directory is non-empty and is not a table."""
        self._write_version(self.layout.writer(df), df.schema)

    def compact(
        self, rows_per_file: int, cluster_by: Sequence[str] | None = None
    ) -> None:
        """Rewrite the table so each file is a contiguous range of its partition in cluster order.

        Every file in a partition except the last holds exactly ``rows_per_file`` rows.
        """
        existing_df = self.read()
        partition_cols = [self.layout.partition_by] if self.layout.partition_by else []
        numbered_df = with_row_number(
            existing_df, "_number", partition_cols, cluster_by or self.layout.cluster_by
        )
        chunked_df = numbered_df.repartition(
            *partition_cols, F.expr(f"(_number - 1) div {rows_per_file:d}")
        )
        sorted_df = chunked_df.sortWithinPartitions(*partition_cols, "_number").drop(
            "_number"
        )
        writer = sorted_df.write.partitionBy(*partition_cols).option(
            "maxRecordsPerFile", rows_per_file
        )
        self._write_version(
            writer.option("compression", COMPRESSION), existing_df.schema
        )

    def replace_partitions(
        self, batch_df: DataFrame, emptied: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions in the batch and clear any others listed in ``emptied``."""
        if self._accepts_increment(batch_df):
            self._write_stage(batch_df, emptied=sorted(emptied))
        else:
            self.replace(batch_df)

    def append(self, batch_df: DataFrame, name: str) -> None:
        """Append the batch unless one with this name was appended since the last full overwrite."""
        if not self._accepts_increment(batch_df):
            self.replace(batch_df.limit(0))
        if not (self._required() / "published" / name).exists():
            self._write_stage(batch_df, emptied=None, name=name)

    def append_missing(self, batch_df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows whose key is not in the table. A key must always map to one partition."""
        if not self._accepts_increment(batch_df):
            self.replace(batch_df)
            return
        batch_df = reliable_checkpoint(batch_df)
        if partitions := self.partitions_of(batch_df):
            existing_keys_df = filter_by_keys(
                self.read(partitions).select(*key), batch_df, *key
            )
            self._write_stage(
                null_safe_join(batch_df, existing_keys_df, key, "left_anti"),
                emptied=None,
            )

    def merge(
        self,
        batch_df: DataFrame,
        key: Sequence[str],
        replaced_keys: DataFrame | None = None,
    ) -> None:
        """Upsert the batch, matching rows on ``key`` with null-safe equality.

        A row may move to another partition. Old versions are located by reading only the key
        columns, and only partitions containing an old or new version are rewritten.

        Args:
            batch_df: The rows to upsert, in any column order.
            key: The merge key columns.
            replaced_keys: All keys whose existing rows are removed. Defaults to the batch's keys.
        """
        if not self._accepts_increment(batch_df):
            self.replace(batch_df)
            return
        batch_df = reliable_checkpoint(batch_df)
        partition_col = self.layout.partition_by
        keys_df = (batch_df if replaced_keys is None else replaced_keys).select(*key)
        old_versions_df = (
            keys_df
            if partition_col in key
            else filter_by_keys(self.read(), keys_df, *key)
        )
        if affected_partitions := self.partitions_of(
            old_versions_df.select(partition_col).union(batch_df.select(partition_col))
        ):
            unchanged_df = null_safe_join(
                self.read(affected_partitions),
                broadcast_if_small(keys_df),
                key,
                "left_anti",
            )
            self._write_stage(
                unchanged_df.unionByName(batch_df), emptied=sorted(affected_partitions)
            )

    def recover(self) -> None:
        """Commit any incremental write that an earlier run staged but did not complete."""
        for staging_dir in _list_pending_stages(self._required()):
            self._publish(staging_dir)

    def superseded(self) -> list[Location]:
        """List obsolete directories: inactive versions, abandoned staging data and old partitions.

        They are safe to delete when no write is running and all earlier readers have finished.
        """
        version = self._required()
        staging_dirs = (version / "staged").children()
        abandoned_dirs = [
            path for path in staging_dirs if not (path / "ready.json").exists()
        ]
        replaced_dirs = [
            commit_dir / "old" for commit_dir in (version / "published").children()
        ]
        inactive_versions = [
            other for other in self._versions() if other.name != version.name
        ]
        return [
            *inactive_versions,
            *abandoned_dirs,
            *(path for path in replaced_dirs if path.exists()),
        ]

    def _versions(self) -> list[Location]:
        """List the version directories, newest first."""
        versions = (
            child
            for child in self._root.children()
            if _VERSION_PATTERN.fullmatch(child.name)
        )
        return sorted(versions, key=str, reverse=True)

    def _current(self) -> Location | None:
        return next((v for v in self._versions() if (v / _SCHEMA_FILE).exists()), None)

    def _required(self) -> Location:
        if version := self._current():
            return version
        raise MissingTableError(f"there is no table at {self.path}")

    def _write_version(self, writer: DataFrameWriter, schema: StructType) -> None:
        versions = self._versions()
        if not versions and self._root.children():
            raise FileExistsError(
                f"{self.path} holds files that are not a warehouse table"
            )
        version = self._root / f"v{int(versions[0].name[1:]) + 1 if versions else 1:06}"
        writer.parquet(f"{version}/rows")
        (version / _SCHEMA_FILE).create(schema.json())

    def _accepts_increment(self, batch_df: DataFrame) -> bool:
        """Validate the schema and recover pending writes; return ``False`` if there is no table."""
        if not self.exists():
            return False
        if drifted_cols := find_drifted_columns(self.schema(), batch_df.schema):
            raise SchemaDriftError(self.path, drifted_cols)
        self.recover()
        return True

    def _write_stage(
        self, df: DataFrame, emptied: list[str] | None, name: str | None = None
    ) -> None:
        """Stage and commit a partition overwrite, or an append if ``emptied`` is ``None``."""
        staging_dir = self._required() / "staged" / uuid.uuid4().hex
        self.layout.writer(df.select(*self.schema().names)).parquet(
            f"{staging_dir}/rows"
        )
        prefix = f"{self.layout.partition_by}="
        written_partitions = [
            child.name
            for child in (staging_dir / "rows").children()
            if child.name.startswith(prefix)
        ]
        manifest = {
            "name": name or staging_dir.name,
            "appends": emptied is None,
            "written": written_partitions,
            "emptied": sorted(
                {f"{prefix}{value}" for value in emptied or ()}.difference(
                    written_partitions
                )
            ),
        }
        (staging_dir / "ready.json").create(json.dumps(manifest))
        self._publish(staging_dir)

    def _publish(self, staging_dir: Location) -> None:
        """Commit a staged write, skipping any moves that an earlier attempt completed."""
        version = self._required()
        manifest = json.loads((staging_dir / "ready.json").read_text())
        for partition in (*manifest["written"], *manifest["emptied"]):
            source_dir = staging_dir / "rows" / partition
            target_dir = version / "rows" / partition
            if manifest["appends"]:
                for file in source_dir.children():
                    file.rename(f"{target_dir}/{file.name}")
                continue
            if target_dir.exists() and (
                source_dir.exists() or partition in manifest["emptied"]
            ):
                target_dir.rename(f"{staging_dir}/old/{partition}")
            if source_dir.exists():
                source_dir.rename(str(target_dir))
        staging_dir.rename(f"{version}/published/{manifest['name']}")


def discover_tables(spark: SparkSession, path: str) -> Iterator[Table]:
    """Recursively yield every table at or under ``path``."""
    if (table := Table(spark, path)).exists():
        yield table
        return
    for child in Location(spark, path).children():
        if child.is_folder():
            yield from discover_tables(spark, str(child))


def _read_saved_schema(version: Location) -> StructType:
    return StructType.fromJson(json.loads((version / _SCHEMA_FILE).read_text()))


def _list_pending_stages(version: Location) -> list[Location]:
    return [
        path
        for path in (version / "staged").children()
        if (path / "ready.json").exists()
    ]
