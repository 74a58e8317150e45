"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

NULL_PLACEHOLDER = "<null>"

# Natural key columns for each surrogate key in the fact and dimension tables.
SURROGATE_KEY_COLUMNS = {
    "user_sk": ("user_id",),
    "product_sk": ("product_id",),
    "order_sk": ("order_id",),
    "order_item_sk": ("order_item_id",),
    "session_sk": ("session_id", "user_id"),
}


def surrogate_key(*key_cols: ColumnOrName) -> Column:
    """Build a deterministic key as the hex MD5 hash of the dash-separated column values."""
    string_cols = [
        F.coalesce(as_column(col).cast("string"), F.lit(NULL_PLACEHOLDER))
        for col in key_cols
    ]
    return F.md5(F.concat_ws("-", *string_cols))


def named_surrogate_key(name: str, condition: Column | None = None) -> Column:
    """Build a key from ``SURROGATE_KEY_COLUMNS``, aliased as ``name``; null if ``condition`` fails.

    Hashed keys are long and compress poorly, so prefer adding them after the last shuffle.
    """
    key = surrogate_key(*SURROGATE_KEY_COLUMNS[name])
    return (key if condition is None else F.when(condition, key)).alias(name)
