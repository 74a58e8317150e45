"""Read raw and lookup tables, and write warehouse tables."""

from typing import Protocol

from pyspark.sql import DataFrame


class TableProvider(Protocol):
    """Provides DataFrames by table name, e.g. raw tables, a warehouse or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...
