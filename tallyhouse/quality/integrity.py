"""Referential integrity checks for null and orphaned foreign keys."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.sources import TableProvider


class ForeignKey(NamedTuple):
    """A child table column that references the parent table's first column."""

    child_table: str
    child_column: str
    parent_table: str


FOREIGN_KEYS = (
    ForeignKey("shop_orders", "user_id", "shop_users"),
    ForeignKey("order_items", "user_id", "shop_users"),
    ForeignKey("order_items", "order_id", "shop_orders"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("order_items", "inventory_item_id", "inventory_items"),
    ForeignKey("web_events", "user_id", "shop_users"),
    ForeignKey("inventory_items", "product_id", "products"),
    ForeignKey(
        "inventory_items", "product_distribution_center_id", "distribution_centers"
    ),
    ForeignKey("products", "distribution_center_id", "distribution_centers"),
)


def build_orphan_report(
    tables: TableProvider, foreign_keys: Iterable[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Report the total, null and orphaned child row counts for each foreign key."""
    return union_all(
        _count_orphans(tables, foreign_key) for foreign_key in foreign_keys
    )


def _count_orphans(tables: TableProvider, foreign_key: ForeignKey) -> DataFrame:
    """Count orphans, pre-aggregating child rows by key so hot keys do not skew the join."""
    parent_df = tables[foreign_key.parent_table]
    child_key = F.col("value")
    children_by_key = tables[foreign_key.child_table].groupBy(
        F.col(foreign_key.child_column).alias("value")
    )
    parent_keys_df = parent_df.select(
        F.col(parent_df.columns[0]).alias("known")
    ).distinct()
    is_orphan = child_key.isNotNull() & F.col("known").isNull()

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return (
        children_by_key.count()
        .join(parent_keys_df, child_key == F.col("known"), "left")
        .agg(
            *[
                F.lit(value).alias(field)
                for field, value in foreign_key._asdict().items()
            ],
            count_rows_where(F.lit(True)).alias("child_rows"),
            count_rows_where(child_key.isNull()).alias("null_rows"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )
