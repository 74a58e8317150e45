"""Merge-on-read storage for streaming results, with one small table per micro-batch.

Writing a batch never modifies existing data. Every 16 batches are compacted into one table, every
16 of those into one table at the next level, and so on. This tiered compaction rewrites each row
only a few times over the stream's lifetime, and a reader opens a few dozen tables at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import union_all
from tallyhouse.sources.files import Location
from tallyhouse.sources.tables import Layout, Table

COMPACTION_THRESHOLD = 16


class DeltaStore:
    """Micro-batch deltas stored under ``path``. ``reduce`` merges them into one row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: tuple[str, ...],
        reduce: Callable[[DataFrame], DataFrame],
        fold: int = COMPACTION_THRESHOLD,
    ) -> None:
        self._spark = spark
        self._path = path
        self._key = key
        self._reduce, self._fold = reduce, fold

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently and compact if due. Batch IDs must be consecutive from 0."""
        if not self._table(0, batch_id).exists():
            self._table(0, batch_id).replace(df)
        level, num_tables = 0, batch_id + 1
        while num_tables % self._fold == 0:
            input_tables = [
                self._table(level, index)
                for index in range(num_tables - self._fold, num_tables)
            ]
            level, num_tables = level + 1, num_tables // self._fold
            compacted_table = self._table(level, num_tables - 1)
            if not compacted_table.exists():
                compacted_table.replace(
                    self._reduce(union_all(table.read() for table in input_tables))
                )

    def read(self) -> DataFrame | None:
        """Return one row per key across all batches, or ``None`` if none have been written."""
        dfs = [table.read() for table in self._covering_tables()]
        if len(dfs) > 1:
            return self._reduce(union_all(dfs))
        return dfs[0] if dfs else None

    def _covering_tables(self) -> Iterator[Table]:
        """Yield the smallest set of tables that covers every batch exactly once."""
        index = 0
        for level in reversed(range(len(Location(self._spark, self._path).children()))):
            while (table := self._table(level, index)).exists():
                yield table
                index += 1
            index *= self._fold

    def _table(self, level: int, index: int) -> Table:
        layout = Layout(cluster_by=self._key if level else ())
        return Table(self._spark, f"{self._path}/level-{level}/{index}", layout)
