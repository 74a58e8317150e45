"""Revenue by segment dashboard panels, precomputed for every filter combination.

Each report row matches at most four combinations, with each of the two filters set or unset. The
input therefore fans out by at most 4x, regardless of the number of combinations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.dashboards.segments import (
    TOP_COUNTRIES,
    compute_order_mix,
    sum_revenue_by,
)
from tallyhouse.functions.money import to_percent, safe_divide
from tallyhouse.operators.joins import null_safe_join, union_all
from tallyhouse.session import reliable_checkpoint
from tallyhouse.sources.tables import Layout

FILTER_COLUMNS = ["segment_filter", "category_filter"]
LAYOUT = Layout(cluster_by=(*FILTER_COLUMNS, "panel"))

_PANEL_COLUMN_TYPES = {
    "billing_month": "date",
    "label": "string",
    "total_revenue": "double",
    "pct": "double",
    "subscriber_orders": "bigint",
    "non_subscriber_orders": "bigint",
}


def build_all_panels(revenue: DataFrame) -> DataFrame:
    """Build all five panels for each filter combination; a null filter value means unfiltered."""
    df = reliable_checkpoint(revenue)
    for filter_col, source_col in zip(
        FILTER_COLUMNS, ("customer_segment", "category"), strict=True
    ):
        df = df.withColumn(
            filter_col, F.explode(F.array_distinct(F.array(source_col, F.lit(None))))
        )

    def sum_by_label(label_col: str, *group_cols: str) -> DataFrame:
        labeled_df = df.withColumn("label", F.col(label_col))
        return sum_revenue_by(
            labeled_df,
            ["label", *group_cols],
            "total_gross_margin",
            within=FILTER_COLUMNS,
        )

    margin_pct = to_percent(safe_divide("total_gross_margin", "total_revenue"))
    rank_window = Window.partitionBy(*FILTER_COLUMNS).orderBy(
        F.desc("total_revenue"), "label"
    )
    countries_df = sum_by_label("country").withColumn(
        "position", F.row_number().over(rank_window)
    )
    panels = {
        "segment_revenue_trend": sum_by_label("customer_segment", "billing_month"),
        "margin_by_category": sum_by_label("category").withColumn("pct", margin_pct),
        "top_countries": countries_df.filter(F.col("position") <= TOP_COUNTRIES),
        "subscriber_order_mix": compute_order_mix(df, FILTER_COLUMNS).withColumnRenamed(
            "subscriber_share_pct", "pct"
        ),
        "channel_revenue_matrix": _fill_missing_cells(
            sum_by_label("acquisition_channel", "billing_month")
        ),
    }
    return union_all(
        panel.select(
            *FILTER_COLUMNS, F.lit(name).alias("panel"), *_align_to_panel_schema(panel)
        )
        for name, panel in panels.items()
    )


def filter_panels(
    panels: DataFrame, segment: str | None, category: str | None
) -> DataFrame:
    """Return the precomputed panel rows for the given segment and category filters."""
    segment_df = panels.filter(F.col("segment_filter").eqNullSafe(segment))
    return segment_df.filter(F.col("category_filter").eqNullSafe(category))


def _fill_missing_cells(cells: DataFrame) -> DataFrame:
    """Add zero-revenue rows for missing (label, month) pairs within each filter combination."""
    months = F.collect_set("billing_month").over(Window.partitionBy(*FILTER_COLUMNS))
    labels_df = cells.select(
        *FILTER_COLUMNS, "label", F.sort_array(months).alias("months")
    ).distinct()
    grid_df = labels_df.select(
        *FILTER_COLUMNS, "label", F.explode("months").alias("billing_month")
    )
    return null_safe_join(grid_df, cells, grid_df.columns, "left").fillna(
        0, "total_revenue"
    )


def _align_to_panel_schema(panel: DataFrame) -> list[Column]:
    return [
        (F.col(name) if name in panel.columns else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in _PANEL_COLUMN_TYPES.items()
    ]
