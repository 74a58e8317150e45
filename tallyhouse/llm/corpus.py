"""Helpers for reading corpus tables and joining per-document results back to the source rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import apply_session_defaults

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = ["_id_hash", "_text_hash"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``folder``."""
    return apply_session_defaults(spark).read.parquet(f"{folder}/{name}.parquet")


def build_row_key(*extra_key_cols: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns by hashing ``doc_id``, ``text`` and ``extra_key_cols``.

    IDs may be null or duplicated, so they cannot serve as the join key. This key is never null, is
    deterministic across task retries, and is shared only by duplicate rows.
    """
    return [
        F.xxhash64("doc_id", *extra_key_cols).alias(ROW_KEY[0]),
        F.xxhash64("text").alias(ROW_KEY[1]),
    ]


def pack_rows_with_key(docs: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Add the row key and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*build_row_key(*extra_key_cols), F.struct("*").alias("row"))


def unpack_rows(df: DataFrame, extra_cols: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_cols``, replacing columns of the same name.

    Fields are selected individually so that unused ones are pruned before any shuffle.
    """
    row_fields = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    output_cols = {
        name.lower(): column.alias(name)
        for name, column in (*row_fields.items(), *extra_cols.items())
    }
    return df.select(*output_cols.values())


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
