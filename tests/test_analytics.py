"""Tests for the analytics queries, using datasets small enough to verify by hand."""

from datetime import date

import pytest

from tallyhouse.analytics import marketing, queries
from tallyhouse.plans.warehouse import LiveModels
from tallyhouse.sources.literal import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.shops import event, add_order, make_clean_shop, user, write_shop


@pytest.fixture
def folder_of(tmp_path):
    return lambda shop: write_shop(
        tmp_path, {"channel_map": make_clean_shop()["channel_map"], **shop}
    )


def test_funnel_requires_view_then_cart_before_purchase(spark, folder_of):
    paths = [
        "cart product cart purchase cart",
        "cart product purchase cart",
        "cart product purchase",
        "purchase",
    ]
    steps = [(path, event_type) for path in paths for event_type in path.split()]
    events = [
        event(event_id, path, "2024-01-01", event_type=event_type)
        for event_id, (path, event_type) in enumerate(steps)
    ]
    funnel = queries.session_funnel(spark, folder_of({"web_events": events * 2}))
    assert collect_sorted_rows(funnel, *marketing.FUNNEL_STAGES) == [(4, 3, 2, 1, 4)]


def test_attribution_includes_touches_at_or_before_order_time(spark, folder_of):
    shop = {
        "web_events": [
            event(1, "s", "2023-06-01", user_id=1),
            event(2, "s", "2024-01-05", user_id=1, traffic_source="Banner"),
            event(3, "s", "2024-01-05T00:00:00.000001", user_id=1),
            event(4, "s", "2024-01-01", traffic_source="Banner"),
        ]
    }
    add_order(shop, 1, "2024-01-05", 10)
    add_order(shop, 2, "2024-01-05", 7)
    attribution = queries.touch_attribution(spark, folder_of(shop)).drop(
        "billing_month"
    )
    assert collect_sorted_rows(attribution) == [
        (None, 1, 1, 7, 7),
        ("ads", 0, 1, 0, 10),
        ("unknown", 1, 0, 10, 0),
    ]


def test_accounts_link_transitively_except_through_deleted_users(spark, folder_of):
    session_users = [
        ("a", 2),
        ("a", 3),
        ("b", 3),
        ("b", 99),
        ("c", 99),
        ("c", 4),
        (None, 4),
        (None, 1),
    ]
    shop = {
        "shop_users": [user(1), user(2, email=" USER1@example.com"), user(3), user(4)],
        "web_events": [
            event(event_id, session_id, "2024-01-01", user_id=user_id)
            for event_id, (session_id, user_id) in enumerate(session_users)
        ],
    }
    add_order(shop, 3, "2024-01-05", 5)
    groups = collect_sorted_rows(queries.linked_accounts(spark, folder_of(shop)))
    assert groups == [(1, 1, 3, 5), (2, 1, 3, 5), (3, 1, 3, 5), (4, 4, 1, 0)]


def test_cac_handles_daily_spend_and_channels_without_new_customers(spark, tidy_folder):
    spend = create_local_dataframe(
        spark,
        [
            (date(2024, 1, 3), "ads", 100.0),
            (date(2024, 1, 9), "ads", 44.0),
            (date(2024, 1, 9), "tv", 9.0),
        ],
        "cohort_month DATE, acquisition_channel STRING, spend DOUBLE",
    )
    report = marketing.compute_cac_from_spend(
        LiveModels(spark, tidy_folder)["rpt_customer_ltv"], spend
    )
    assert collect_sorted_rows(report.drop("payback_months")) == [
        (date(2024, 1, 1), "ads", 144, 2, 72, 20),
        (date(2024, 1, 1), "tv", 9, 0, None, None),
        (date(2024, 2, 1), "ads", 0, 1, 0, None),
    ]


def test_reads_churn_thresholds_from_csv(spark, tidy_folder, tmp_path):
    csv_path = tmp_path / "thresholds.csv"
    csv_path.write_text(
        "segment,churn_days,ltv_target_usd\nstandard,999,0\nlow_value,1,0\n"
    )
    users = queries.churn_by_segment_threshold(
        spark, tidy_folder, thresholds_csv=str(csv_path)
    )
    assert collect_sorted_rows(
        users.filter("status_changed"), "user_id", "segment_status"
    ) == [(1, "active")]
