"""Tests for the warehouse models using small datasets and hand-computed expectations."""

from datetime import date

import pytest

from tallyhouse.analytics.revenue import category_revenue_allocated, mrr_bridge
from tallyhouse.functions.audit import AUDIT_COLUMNS
from tallyhouse.models import queries
from tallyhouse.models.revenue_reports import rpt_mrr
from tallyhouse.plain_sql import build_standalone_query
from tallyhouse.plans.warehouse import LiveModels
from tallyhouse.settings import Settings
from tallyhouse.sources.literal import create_local_dataframe
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.shops import parse_utc, event, add_order, make_clean_shop, user, write_shop

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))
MID_JUNE_SETTINGS = Settings(parse_utc("2024-06-15"))


@pytest.fixture(scope="module")
def tidy(spark, tidy_folder):
    return LiveModels(spark, tidy_folder, MID_JUNE_SETTINGS)


@pytest.fixture
def models_of(spark, tmp_path):
    """Return a LiveModels factory that defaults to the clean shop's products and channel map."""
    reference_tables = {
        name: make_clean_shop()[name] for name in ("products", "channel_map")
    }
    return lambda shop: LiveModels(
        spark, write_shop(tmp_path, reference_tables | shop), MID_JUNE_SETTINGS
    )


def test_mrr_movement_types_and_deltas(tidy):
    columns = ("user_id", "revenue_month", "mrr_movement_type", "mrr_delta")
    assert collect_sorted_rows(tidy["rpt_mrr"], *columns) == [
        (1, JAN, "new", 100),
        (1, FEB, "retained", 0),
        (1, MAR, "expansion", 50),
        (1, APR, "churned", -150),
        (2, JAN, "new", 80),
        (2, FEB, "churned", -80),
        (2, MAR, "contraction", -30),
        (2, APR, "churned", -50),
    ]


def test_subscription_health(tidy):
    metric_columns = (
        "revenue_month",
        "total_mrr",
        "net_new_mrr",
        "active_subscribers",
        "arpu",
    )
    rate_columns = (
        "subscriber_churn_rate",
        "revenue_churn_rate",
        "net_revenue_retention_rate",
    )
    assert collect_sorted_rows(
        tidy["rpt_subscription_health"],
        *metric_columns,
        *rate_columns,
        "total_sessions"
    ) == [
        (JAN, 180, 180, 2, 90, None, None, None, 1),
        (FEB, 100, -80, 1, 100, 0.5, 80 / 180, 100 / 180, 0),
        (MAR, 200, 100, 2, 100, 0, 0, 0.5, 0),
        (APR, 0, -200, 0, None, 1, 1, 0, 0),
    ]


def test_mrr_bridge_treats_returning_user_as_reactivation_and_reconciles(tidy):
    assert collect_sorted_rows(tidy.compute(mrr_bridge)) == [
        (JAN, 0, 180, 0, 0, 0, 0, 180, None),
        (FEB, 180, 0, 0, 0, 0, -80, 100, 100 / 180),
        (MAR, 100, 0, 50, 50, 0, 0, 200, 1.5),
    ]


def test_lifetime_value(tidy):
    report_df = tidy["rpt_customer_ltv"]
    status_columns = ("days_since_last_order", "subscriber_status", "customer_segment")
    rfm_columns = ("rfm_recency_score", "rfm_frequency_score", "rfm_monetary_score")
    assert collect_sorted_rows(report_df, "user_id", *status_columns, *rfm_columns) == [
        (1, 87, "active", "standard", 3, 2, 3),
        (2, 102, "churned", "low_value", 2, 2, 2),
        (3, 122, "churned", "low_value", 2, 1, 1),
        (4, 9999, "never_ordered", "low_value", 1, 1, 1),
    ]
    ltv_columns = (
        "tenure_months",
        "orders_per_month",
        "predicted_12m_ltv",
        "avg_days_between_orders",
    )
    assert collect_sorted_rows(report_df, "user_id", *ltv_columns) == [
        (1, 2, 1.5, 2100, 35),
        (2, 2, 1, 780, 34),
        (3, 0, 0, None, 0),
        (4, None, None, None, 0),
    ]


def test_thresholds_are_configurable(spark, tidy_folder):
    settings = Settings(
        parse_utc("2024-06-15"),
        subscriber_min_orders=3,
        inactivity_days=102,
        high_value_revenue=350,
    )
    users_df = LiveModels(spark, tidy_folder, settings)["dim_users"].filter(
        "user_id < 3"
    )
    assert collect_sorted_rows(
        users_df, "user_id", "is_subscriber", "subscriber_status", "customer_segment"
    ) == [
        (1, True, "active", "high_value"),
        (2, False, "active", "low_value"),
    ]


def test_age_band_and_acquisition_channel_edge_cases(models_of):
    cases = [
        (24, "BANNER"),
        (25, " Banner"),
        (40, None),
        (55, "banner"),
        (None, "Other"),
    ]
    users = [
        user(user_id, age=age, traffic_source=source)
        for user_id, (age, source) in enumerate(cases)
    ]
    users_df = models_of({"shop_users": users})["slv_users"]
    assert collect_sorted_rows(
        users_df, "user_id", "age_band", "acquisition_channel"
    ) == [
        (0, "gen_z", "ads"),
        (1, "millennial", "unknown"),
        (2, "gen_x", "unknown"),
        (3, "boomer_plus", "ads"),
        (4, "boomer_plus", "unknown"),
    ]


def test_segment_and_status_boundary_values(models_of):
    shop = {"shop_users": [user(1), user(2), user(3)]}
    add_order(shop, 1, "2024-03-17", 149.99)
    add_order(shop, 2, "2024-03-16T23:59", 149.7, 0.1, 0.2)
    add_order(shop, 3, "2024-07-01", 500)
    columns = ("days_since_last_order", "subscriber_status", "customer_segment")
    assert collect_sorted_rows(models_of(shop)["dim_users"], *columns) == [
        (-16, "active", "high_value"),
        (90, "active", "low_value"),
        (91, "churned", "standard"),
    ]


def test_equal_monthly_revenue_is_retained_despite_floating_point_error(models_of):
    shop = {}
    add_order(shop, 1, "2024-01-05", 0.1)
    add_order(shop, 1, "2024-01-06", 0.2)
    add_order(shop, 1, "2024-02-05", 0.3)
    movements = collect_sorted_rows(
        models_of(shop)["rpt_mrr"], "revenue_month", "mrr_movement_type"
    )
    assert movements == [(JAN, "new"), (FEB, "retained"), (MAR, "churned")]


def test_month_with_multiple_segments_emits_one_churn_row_per_segment(spark):
    orders_df = create_local_dataframe(
        spark,
        [(1, JAN, "standard", JAN, True, 30.0), (1, JAN, "low_value", JAN, True, 10.0)],
        "user_id BIGINT, billing_month DATE, customer_segment STRING, cohort_month DATE, "
        "is_completed BOOLEAN, order_revenue DOUBLE",
    )
    columns = ("revenue_month", "customer_segment", "mrr_movement_type", "mrr_delta")
    assert collect_sorted_rows(rpt_mrr(orders_df), *columns) == [
        (JAN, "low_value", "new", 10),
        (JAN, "standard", "expansion", 20),
        (FEB, "low_value", "churned", -10),
        (FEB, "standard", "churned", -30),
    ]


def test_order_revenue_counts_in_full_per_category_unless_allocated(models_of):
    shop = {}
    add_order(shop, 1, "2024-01-05", 30, 70)
    models = models_of(shop)
    report_df = models["rpt_revenue_by_segment"]
    allocated_df = models.compute(category_revenue_allocated)
    assert collect_sorted_rows(report_df, "category", "total_revenue") == [
        ("Hats", 100),
        ("Shoes", 100),
    ]
    assert collect_sorted_rows(allocated_df, "category", "revenue") == [
        ("hats", 30),
        ("shoes", 70),
    ]


def test_unit_cost_prefers_inventory_cost_over_product_cost(models_of):
    shop = {"inventory_items": [{"id": 5, "cost": 4.0}]}
    add_order(shop, 1, "2024-01-05", 8, inventory_item_id=5)
    add_order(shop, 1, "2024-01-05", 0, inventory_item_id=6)
    order_items_df = models_of(shop)["slv_order_items"]
    expected = [(4, 4, 0.5), (10, -10, None)]
    assert (
        collect_sorted_rows(
            order_items_df, "unit_cost", "gross_margin", "gross_margin_pct"
        )
        == expected
    )


def test_sign_in_splits_session(models_of):
    events = [
        event(1, "s", "2024-01-01T23:59:00"),
        event(2, "s", "2024-01-01T23:59:30", user_id=1, event_type=" Cart"),
        event(
            3,
            "s",
            "2024-01-02T00:00:10.9",
            user_id=1,
            event_type="purchase",
            browser="b",
        ),
    ]
    sessions_df = models_of({"web_events": events})["fct_user_sessions"]
    columns = (
        "user_id",
        "session_date",
        "session_duration_sec",
        "cart_adds",
        "converted",
    )
    expected = [(None, JAN, 0, 0, False, None), (1, JAN, 40, 1, True, "b")]
    assert collect_sorted_rows(sessions_df, *columns, "browser") == expected


def test_dim_date_end_bound_is_exclusive(tidy, tidy_folder):
    assert collect_sorted_rows(tidy["dim_date"], "date_id")[-1] == (date(2030, 12, 30),)
    assert_matches_sql(
        tidy["dim_date"], tidy_folder, build_standalone_query("dim_date")
    )


def test_silver_view_preserves_bronze_audit_columns(spark, tidy_folder):
    queries.slv_orders(spark, tidy_folder, MID_JUNE_SETTINGS)
    audit_values = set(
        collect_sorted_rows(spark.sql("SELECT * FROM slv_orders"), *AUDIT_COLUMNS)
    )
    assert audit_values == {
        (MID_JUNE_SETTINGS.run_time, MID_JUNE_SETTINGS.run_id, "brz_orders")
    }
