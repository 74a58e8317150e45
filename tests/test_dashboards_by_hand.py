"""Tests for dashboard and operations tables using small inputs and hand-computed expectations."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import operations
from tallyhouse.dashboards import (
    acquisition,
    churn,
    executive,
    mrr,
    products,
    retention,
)
from tallyhouse.models.sales_reports import rpt_product_analytics
from tallyhouse.settings import Settings
from tallyhouse.sources.literal import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.shops import parse_utc

JAN, FEB, MAR, JUN = (date(2024, month, 1) for month in (1, 2, 3, 6))
RETENTION_SCHEMA = """cohort_month DATE, customer_segment STRING, period_number BIGINT,
    cohort_size BIGINT, active_users BIGINT, retention_rate DOUBLE"""


def build_double_columns_ddl(*names):
    return ", ".join(f"{name} DOUBLE" for name in names)


@pytest.fixture(scope="module")
def movements(spark):
    """MRR movements: only new in January, every type in February, and only retained in March."""
    rows = [(JAN, "new", 0.1, 0.1), (JAN, "new", 0.2, 0.2), (MAR, "retained", 9.0, 9.0)]
    rows += [(FEB, "new", 10.0, 10.0), (FEB, "expansion", 50.0, 20.0)]
    rows += [(FEB, "retained", 40.0, 40.0), (FEB, "contraction", 15.0, -5.0)]
    rows += [(FEB, "churned", 0.0, -25.0)]
    schema = f"revenue_month DATE, mrr_movement_type STRING, {build_double_columns_ddl('monthly_revenue', 'amount')}"
    mrr_columns = {
        f"{component}_mrr": F.when(
            F.col("mrr_movement_type") == component, F.col("amount")
        ).otherwise(0.0)
        for component in mrr.MRR_COMPONENTS
    }
    return create_local_dataframe(spark, rows, schema).withColumns(mrr_columns)


@pytest.fixture(scope="module")
def payback(spark):
    """Channels with metrics on both sides of each threshold; the last has a null payback period."""
    metrics = [(6.04, 3.0), (6.06, 3.004), (11.94, 3.006), (12.04, 1.0), (12.06, 9.99)]
    rows = [
        (
            JAN,
            "abcdef"[index],
            "standard",
            10**index,
            *channel_metrics,
            60.0 * index,
            2.0,
        )
        for index, channel_metrics in enumerate([*metrics, (None, None)])
    ]
    measures_ddl = build_double_columns_ddl(
        "estimated_payback_months",
        "ltv_to_first_order_ratio",
        "avg_predicted_12m_ltv",
        "rfm_composite_score",
    )
    keys_ddl = "cohort_month DATE, acquisition_channel STRING, customer_segment STRING"
    return create_local_dataframe(
        spark, rows, f"{keys_ddl}, new_subscribers BIGINT, {measures_ddl}"
    )


def test_kpi_tiles_compare_with_previous_row_across_month_gaps(spark):
    rows = [
        (JAN, 100.0, 1200.0, 0.0, None, -0.5, 10.0),
        (JUN, 150.0, 1800.0, 3.0, 0.2, 0.5, None),
    ]
    health_df = create_local_dataframe(
        spark,
        rows,
        f"revenue_month DATE, {build_double_columns_ddl(*executive.TILE_METRICS)}",
    )
    latest_df = executive.build_kpi_tiles(health_df).filter("is_latest")
    assert collect_sorted_rows(latest_df, "metric", "previous_value", "change_pct") == [
        ("active_subscribers", 0, None),
        ("arpu", 10, None),
        ("arr", 1200, None),
        ("net_revenue_retention_rate", -0.5, 200),
        ("subscriber_churn_rate", None, None),
        ("total_mrr", 100, 50),
    ]
    single_month_df = executive.build_kpi_tiles(
        health_df.filter("total_mrr = 150")
    ).filter("metric = 'total_mrr'")
    assert collect_sorted_rows(single_month_df) == [
        (JUN, "total_mrr", 150, 150, 0, True)
    ]


def test_waterfall_excludes_retained_users_and_retained_only_months(movements):
    steps = collect_sorted_rows(
        mrr.build_waterfall(movements),
        "revenue_month",
        "step_number",
        "amount",
        "is_latest",
    )
    expected_amounts = [0, 0.3, 0, 0, 0, 0.3, 75, 10, 20, -5, -25, 0]
    assert [amount for _, _, amount, _ in steps] == expected_amounts
    assert {(month, is_latest) for month, _, _, is_latest in steps} == {
        (JAN, False),
        (FEB, True),
    }


def test_movement_mix_uses_absolute_amounts_and_null_shares_for_zero_total(movements):
    february_df = mrr.compute_movement_mix(movements).filter(
        F.col("revenue_month") >= FEB
    )
    assert collect_sorted_rows(february_df, "movement", "amount", "share") == [
        ("churned", 25, 0.25),
        ("contraction", 5, 0.05),
        ("expansion", 20, 0.2),
        ("new", 10, 0.1),
        ("retained", 40, 0.4),
    ]
    zero_mrr_df = movements.filter(F.col("revenue_month") == JAN).withColumn(
        "new_mrr", F.lit(0.0)
    )
    assert (
        collect_sorted_rows(mrr.compute_movement_mix(zero_mrr_df), "amount", "share")
        == [(0, None)] * 5
    )


def test_churn_totals_use_same_month_revenue_as_denominator(spark):
    subscriber_types = ("active", "new", "churned", "prior_active")
    counts_ddl = ", ".join(
        f"{prefix}_subscribers BIGINT" for prefix in subscriber_types
    )
    amounts_ddl = build_double_columns_ddl(
        *churn.SUMMARY_MRR_COLUMNS, "contraction_mrr"
    )
    rows = [
        (JAN, 6, 2, 1, 5, 1, 150.0, 40.0, -30.0, 80.0, 20.0, -5.0),
        (JAN, 1, 1, 0, None, 1, 50.0, 50.0, 0.0, 0.0, 0.0, 0.0),
        (FEB, 0, 0, 7, None, -7, 0.0, 0.0, -200.0, 0.0, 0.0, 0.0),
    ]
    report_df = create_local_dataframe(
        spark,
        rows,
        f"cohort_month DATE, {counts_ddl}, net_subscriber_change BIGINT, {amounts_ddl}",
    )
    rate_columns = (
        "subscriber_churn_rate",
        "revenue_churn_rate",
        "net_revenue_retention_rate",
    )
    assert collect_sorted_rows(
        churn.compute_monthly_totals(report_df),
        "recency",
        "net_subscriber_change",
        *rate_columns,
    ) == [
        (1, -7, None, None, None),
        (2, 2, 0.2, 0.15, 0.5),
    ]


def test_retention_curves_keep_latest_cohorts_per_segment(spark):
    rows = [(JAN, "low", 0, 100, 25, 0.25), (JAN, "high", 0, 4, 3, 0.75)]
    rows += [(FEB, "low", 12, 10, 5, 0.5), (MAR, "low", 13, 10, 5, 0.5)]
    rows += [(date(2023, 1, 1), "high", 1, 2, 2, 1.0)]
    assert collect_sorted_rows(
        retention.build_curves(
            create_local_dataframe(spark, rows, RETENTION_SCHEMA), cohorts=2
        )
    ) == [
        ("All", "2024-01", 0, 50, 104, 28),
        ("All", "2024-02", 12, 50, 10, 5),
        ("high", "2023-01", 1, 100, 2, 2),
        ("high", "2024-01", 0, 75, 4, 3),
        ("low", "2024-01", 0, 25, 100, 25),
        ("low", "2024-02", 12, 50, 10, 5),
    ]


def test_cohort_size_includes_users_without_purchases(spark):
    users = [(JAN, "low"), (JAN, "low"), (JAN, "high"), (FEB, "low")]
    sizes_df = retention.cohort_sizes(
        create_local_dataframe(spark, [(JAN, "low", 0, 2, 1, 0.5)], RETENTION_SCHEMA),
        create_local_dataframe(
            spark, users, "cohort_month DATE, customer_segment STRING"
        ),
    )
    assert collect_sorted_rows(sizes_df) == [("2024-01", 3, 2), ("2024-02", 1, 0)]


def test_payback_bands_use_rounded_months(payback):
    bands = collect_sorted_rows(
        acquisition.compute_channel_scores(payback),
        "acquisition_channel",
        "payback_band",
    )
    assert [
        band for _, band in bands
    ] == "medium fast medium medium medium slow slow".split()


def test_overall_kpis_use_unweighted_means(payback):
    assert collect_sorted_rows(acquisition.compute_overall_kpis(payback)) == [
        pytest.approx((4, 9.628, 150))
    ]
    assert acquisition.compute_overall_kpis(payback.limit(0)).isEmpty()


def test_value_equal_to_benchmark_is_not_healthy(payback):
    columns = ("acquisition_channel", "ratio_healthy", "payback_healthy")
    assert collect_sorted_rows(acquisition.assign_quadrants(payback), *columns) == [
        ("a", False, True),
        ("b", False, True),
        ("c", True, True),
        ("d", False, False),
        ("e", True, False),
        ("f", None, None),
    ]


def test_treemap_excludes_products_with_null_department(spark):
    rows = [("hats", "men", 0.1, 1, 0.25), ("hats", "men", 0.2, 9, 0.75)]
    rows += [("hats", "women", 5.0, 1, None), ("Hats", "men", None, 2, 1.0)]
    rows += [("hats", None, 99.0, 1, 0.0)]
    schema = """category STRING, department STRING, total_revenue DOUBLE, total_units_sold BIGINT,
        avg_gross_margin_pct DOUBLE"""
    assert collect_sorted_rows(
        products.build_category_treemap(create_local_dataframe(spark, rows, schema))
    ) == [
        ("Hats", "men", 0, 2, 1, 0, 0.75),
        ("hats", "men", 0.3, 10, 0.5, 5.3, 0.75),
        ("hats", "women", 5, 1, None, 5.3, 0.75),
    ]


def test_renamed_product_has_one_row_with_latest_name(spark):
    rows = [
        (1, "Cap", 480.0, parse_utc("2025-01-01")),
        (2, "Beret", 5.0, parse_utc("2025-07-01")),
    ]
    schema = "order_item_id BIGINT, product_name STRING, sale_price DOUBLE, created_at TIMESTAMP"
    constants = dict.fromkeys(("product_id", "order_id", "user_id", "gross_margin"), 1)
    constants |= dict.fromkeys(("category", "brand", "department"), "x")
    constants |= {"gross_margin_pct": 0.5, "status": "complete", "is_returned": False}
    order_items_df = create_local_dataframe(spark, rows, schema).withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )
    columns = ("product_name", "total_revenue", "overall_revenue_rank")
    assert collect_sorted_rows(rpt_product_analytics(order_items_df), *columns) == [
        ("Beret", 485, 1)
    ]


def test_fulfilment_percentiles_are_not_interpolated(spark):
    orders = [(1, JAN, hours, None) for hours in (*range(20), -3, None)] + [
        (9, JAN, 7, 0)
    ]
    schema = "user_id BIGINT, order_month DATE, hours_to_ship BIGINT, hours_to_deliver BIGINT"
    users_df = create_local_dataframe(
        spark, [(1, "peru")], "user_id BIGINT, country STRING"
    )
    assert collect_sorted_rows(
        operations.fulfilment_times(
            create_local_dataframe(spark, orders, schema), users_df
        )
    ) == [
        (JAN, None, "deliver", 1, 1, 0, 0, 0, 0),
        (JAN, None, "ship", 1, 1, 0, 7, 7, 7),
        (JAN, "peru", "deliver", 22, 0, 0, None, None, None),
        (JAN, "peru", "ship", 22, 20, 1, 9.5, 9, 18),
    ]


def test_inventory_age_and_cost_include_only_unsold_units(spark):
    units = [
        (1, "hats", True, 10, 50.0),
        (1, "hats", True, -2, 50.0),
        (1, "hats", False, 30, 0.1),
    ]
    units += [
        (1, "hats", False, 60, 0.2),
        (1, "hats", False, 0, None),
        (9, None, True, 3, 1.0),
    ]
    schema = """product_distribution_center_id BIGINT, product_category STRING, is_sold BOOLEAN,
        days_in_inventory BIGINT, cost DOUBLE"""
    centers_schema = "distribution_center_id BIGINT, distribution_center_name STRING"
    aging_df = operations.inventory_aging(
        create_local_dataframe(spark, units, schema),
        create_local_dataframe(spark, [(1, " North")], centers_schema),
    )
    assert collect_sorted_rows(aging_df) == [
        (1, " North", "hats", 5, 2, 0.4, 4, 30, 60, 0.3),
        (9, None, None, 1, 1, 1, 3, None, None, 0),
    ]


def test_order_calendar_extends_to_cover_all_order_dates(spark):
    order_dates = [date(2017, 12, 31), JAN, date(2031, 1, 1)]
    schema = "order_date DATE, is_completed BOOLEAN, order_revenue DOUBLE"
    orders_df = create_local_dataframe(
        spark, [(day, True, 5.0) for day in order_dates], schema
    )
    calendar_df = operations.daily_order_calendar(orders_df, Settings())
    assert collect_sorted_rows(calendar_df.filter("total_orders > 0"), "date_id") == [
        (day,) for day in order_dates
    ]
    assert calendar_df.count() == 1 + 4747 + 2
