"""Product dashboard tables, built from the product report with or without its rank columns.

Averages across products are not weighted by sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    decimal_sums_or_zero,
    cast_decimals_to_double,
    to_percent,
)
from tallyhouse.models.sales_reports import product_ranks
from tallyhouse.operators.ranking import RankSpec, exact_quantile, with_ranks
from tallyhouse.session import reliable_checkpoint


def compute_kpis(products: DataFrame) -> DataFrame:
    """Return one row with the product count, units sold, mean margin and mean return rate."""
    return products.agg(
        F.count("*").alias("total_products"),
        F.coalesce(F.sum("total_units_sold"), F.lit(0)).alias("total_units"),
        F.avg("avg_gross_margin_pct").alias("avg_gross_margin"),
        F.avg("return_rate").alias("avg_return_rate"),
    )


def build_category_treemap(products: DataFrame) -> DataFrame:
    """Build treemap cells with category revenue subtotals and the median margin of all cells."""
    group_cols = ["category", "department"]
    cells_df = reliable_checkpoint(
        products.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(
            *decimal_sums_or_zero("total_revenue"),
            F.sum("total_units_sold").alias("total_units"),
            F.avg("avg_gross_margin_pct").alias("avg_margin"),
        )
    )
    treemap_df = cells_df.withColumns(
        {
            "category_revenue": F.sum("total_revenue").over(
                Window.partitionBy("category")
            ),
            "median_margin": F.lit(exact_quantile(cells_df, "avg_margin", 0.5)).cast(
                "double"
            ),
        }
    )
    return cast_decimals_to_double(treemap_df)


def compute_margin_vs_returns(products: DataFrame) -> DataFrame:
    """Return mean margin and return rate (as percentages), revenue and units by category."""
    categories_df = (
        products.dropna(subset="category")
        .groupBy("category")
        .agg(
            to_percent(F.avg("avg_gross_margin_pct")).alias("margin_pct"),
            to_percent(F.avg("return_rate")).alias("return_pct"),
            *decimal_sums_or_zero("total_revenue"),
            F.sum("total_units_sold").alias("total_units"),
        )
    )
    return cast_decimals_to_double(categories_df)


def rank_by_revenue(products: DataFrame, limit: int | None = None) -> DataFrame:
    """Rank products by revenue and return the top ``limit`` rows, or all rows if it is ``None``.

    A revenue rank depends only on products with higher revenue, so the limit can be applied
    before ranking.
    """
    rank_specs = product_ranks()
    del rank_specs["units_rank_in_category"]
    revenue_key = rank_specs["overall_revenue_rank"].sort_key.alias("revenue")
    sort_key = F.struct(
        revenue_key, F.isnull("product_id").alias("no_id"), "product_id"
    )
    top_df = products if limit is None else products.orderBy(sort_key).limit(limit)
    missing_ranks = {
        name: spec for name, spec in rank_specs.items() if name not in products.columns
    }
    return with_ranks(
        top_df, {"list_position": RankSpec(sort_key), **missing_ranks}
    ).select(
        "list_position",
        "product_id",
        "product_name",
        "category",
        "department",
        "brand",
        "total_units_sold",
        "total_revenue",
        "avg_sale_price",
        to_percent("avg_gross_margin_pct").alias("margin_pct"),
        to_percent("return_rate").alias("return_pct"),
        "revenue_rank_in_category",
        "overall_revenue_rank",
    )
