"""Deduplication to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str] = ("created_at",)
) -> DataFrame:
    """Keep one row per key: the one with the highest ``order_by`` values, compared left to right.

    Null is treated as a regular key value. Spark plans this pattern as a map-side top-1 per key,
    so even a key with billions of rows shuffles only one row per task.
    """
    window = Window.partitionBy(*key_columns).orderBy(*map(F.desc_nulls_last, order_by))
    ranked = df.withColumn("_newness", F.row_number().over(window))
    return ranked.filter(F.col("_newness") == 1).drop("_newness")
