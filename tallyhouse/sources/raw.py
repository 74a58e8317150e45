"""The raw layer: one Parquet file or directory per table, named ``<table>.parquet``.

Sources written by this library, such as rows that passed validation, are instead stored as
warehouse tables named ``<table>``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import apply_session_defaults
from tallyhouse.sources.files import Location
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tallyhouse.sources.tables import Table


@dataclass(frozen=True)
class RawTables:
    """Reads the raw tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_session_defaults(self.spark)

    def __contains__(self, name: str) -> bool:
        parquet_path = Location(self.spark, f"{self.folder}/{name}.parquet")
        return (
            parquet_path.exists() or Table(self.spark, f"{self.folder}/{name}").exists()
        )

    def __getitem__(self, name: str) -> DataFrame:
        if (table := Table(self.spark, f"{self.folder}/{name}")).exists():
            return table.read()
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a streaming DataFrame that picks up files as they arrive."""
        reader = self.spark.readStream.schema(RAW_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # Use a glob pattern so that the path can be either a single file or a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
