"""Gold sales reports by product and customer segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    decimal_sum_or_zero,
    cast_decimals_to_double,
    safe_divide,
)
from tallyhouse.models.dimensions import sales_measures
from tallyhouse.models.silver import COMPLETE
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import RankSpec, rank_descending, with_ranks


def rpt_product_analytics(fct_order_items: DataFrame) -> DataFrame:
    """Report completed sales per product, ranked within its category and overall."""
    return with_ranks(product_sales(fct_order_items), product_ranks())


def product_ranks() -> dict[str, RankSpec]:
    """Return the product report's rank specs, keyed by output column."""
    return {
        "revenue_rank_in_category": rank_descending(
            "total_revenue", within=("category",)
        ),
        "units_rank_in_category": rank_descending(
            "total_units_sold", within=("category",)
        ),
        "overall_revenue_rank": rank_descending("total_revenue"),
    }


def product_sales(fct_order_items: DataFrame) -> DataFrame:
    """Aggregate completed sales per product, without the rank columns.

    Order lines keep the product attributes they were written with, so a product renamed between
    incremental runs has several sets of values. The report uses those of its latest order line.

    Distinct order and buyer counts are aggregated separately, using only the id columns. A single
    aggregation would sort three copies of every line and shuffle rows wide enough to hold all
    attributes and totals.
    """
    base_measures = sales_measures()
    measures = {
        "total_units_sold": base_measures.pop("total_units_sold"),
        "total_orders": base_measures.pop("total_orders"),
        "unique_buyers": F.count_distinct("user_id"),
        **base_measures,
        "first_sold_at": F.min("created_at"),
        "last_sold_at": F.max("created_at"),
    }
    product_columns = ("product_name", "category", "brand", "department")
    latest_line = F.max(F.struct("created_at", "order_item_id", *product_columns))
    distinct_measures = ("total_orders", "unique_buyers")
    by_product = fct_order_items.filter(F.col("status") == COMPLETE).groupBy(
        "product_id"
    )
    counts = by_product.agg(*[measures[name].alias(name) for name in distinct_measures])
    totals = by_product.agg(
        *[latest_line[name].alias(name) for name in product_columns],
        *[
            measure.alias(name)
            for name, measure in measures.items()
            if name not in distinct_measures
        ],
    )
    # Lines with a null product_id also get a report row, so the join key must be null-safe.
    join_key = F.coalesce(F.col("product_id").cast("string"), F.lit("")).alias(
        "_product"
    )
    report = lookup(
        totals.select("*", join_key),
        counts.select(join_key, *distinct_measures),
        "_product",
    )
    return report.select("product_id", *product_columns, *measures)


def rpt_revenue_by_segment(
    fct_orders: DataFrame, dim_users: DataFrame, fct_order_items: DataFrame
) -> DataFrame:
    """Report revenue, margin and subscriber share by month, customer segment and product group.

    An order counts in full under every category and department in which it has a completed line,
    so totals across categories exceed actual revenue. For additive figures, use
    ``analytics.revenue.category_revenue_allocated``.
    """
    user_columns = ("acquisition_channel", "age_band", "country")
    product_columns = ("category", "department")
    order_categories = fct_order_items.filter(F.col("status") == COMPLETE).select(
        "order_id", *product_columns
    )
    users = dim_users.select("user_id", *user_columns)
    orders = lookup(
        fct_orders.filter("is_completed"), users, "user_id", spread_by="order_id"
    )
    orders = orders.join(order_categories.distinct(), "order_id", "left")

    is_subscriber = F.col("is_subscriber")
    revenue = decimal_sum_or_zero("order_revenue")
    margin = decimal_sum_or_zero("order_gross_margin")
    subscriber_revenue = decimal_sum_or_zero(
        F.when(is_subscriber, F.col("order_revenue"))
    )
    report = orders.groupBy(
        "billing_month", "customer_segment", *user_columns, *product_columns
    ).agg(
        F.count_if(is_subscriber).alias("subscriber_orders"),
        F.count_if(~is_subscriber).alias("non_subscriber_orders"),
        F.count_distinct("user_id").alias("unique_buyers"),
        F.count("*").alias("total_orders"),
        revenue.alias("total_revenue"),
        margin.alias("total_gross_margin"),
        safe_divide(margin, revenue).alias("gross_margin_pct"),
        safe_divide(subscriber_revenue, revenue).alias("subscriber_revenue_share"),
    )
    return cast_decimals_to_double(report)
