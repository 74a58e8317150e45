"""Check suites for the source tables and each warehouse layer."""

from collections.abc import Collection

from tallyhouse.models.dimensions import SEGMENTS, SUBSCRIBER_STATUSES
from tallyhouse.models.revenue_reports import MOVEMENTS
from tallyhouse.models.silver import AGE_LIMITS, OLDEST_AGE_BAND, ORDER_STATUSES
from tallyhouse.quality.business_rules import business_rules
from tallyhouse.quality.checks import (
    WARN,
    Check,
    accepted_values,
    between,
    not_null,
    unique,
)
from tallyhouse.settings import Settings

MAX_PLAUSIBLE_PRICE = 10_000


def keys(table: str, *columns: str) -> list[Check]:
    """Create unique and not-null checks for each column individually, not as a composite key."""
    return [
        make_check(table, column)
        for column in columns
        for make_check in (unique, not_null)
    ]


def required(table: str, *columns: str) -> list[Check]:
    """Create a not-null check for each column."""
    return [not_null(table, column) for column in columns]


def email_checks(table: str) -> list[Check]:
    """Create email checks. Nulls are errors; duplicates only warn, as accounts can share emails."""
    return [unique(table, "email", WARN), not_null(table, "email")]


SOURCE_CHECKS = (
    *keys("shop_users", "id"),
    *email_checks("shop_users"),
    *required("shop_users", "created_at"),
    *keys("shop_orders", "order_id"),
    *required("shop_orders", "user_id", "status"),
    accepted_values("shop_orders", "status", ORDER_STATUSES, WARN),
    *keys("order_items", "id"),
    *required("order_items", "order_id", "user_id", "product_id"),
    *keys("products", "id"),
    not_null("products", "name", WARN),
    *required("products", "category"),
    *keys("web_events", "id"),
    not_null("web_events", "user_id", WARN),
    *required("web_events", "session_id", "event_type"),
    *keys("inventory_items", "id"),
    *required("inventory_items", "product_id"),
    *keys("distribution_centers", "id"),
    *required("distribution_centers", "name"),
)

BRONZE_CHECKS = (
    *keys("brz_users", "user_id"),
    *email_checks("brz_users"),
    *required("brz_users", "created_at"),
    *keys("brz_orders", "order_id"),
    *required("brz_orders", "user_id", "status", "created_date", "created_at"),
    accepted_values("brz_orders", "status", ORDER_STATUSES, WARN),
    *keys("brz_order_items", "order_item_id"),
    *required("brz_order_items", "order_id", "user_id", "product_id", "sale_price"),
    *keys("brz_products", "product_id"),
    *keys("brz_events", "event_id"),
    not_null("brz_events", "user_id", WARN),
    *required("brz_events", "session_id", "event_type", "event_date"),
    *keys("brz_inventory_items", "inventory_item_id"),
    *required("brz_inventory_items", "product_id"),
    *keys("brz_distribution_centers", "distribution_center_id"),
    *required("brz_distribution_centers", "distribution_center_name"),
)

SILVER_CHECKS = (
    *keys("slv_users", "user_id"),
    *email_checks("slv_users"),
    *required("slv_users", "cohort_month", "acquisition_channel", "age_band"),
    accepted_values("slv_users", "age_band", (*AGE_LIMITS, OLDEST_AGE_BAND)),
    *keys("slv_orders", "order_id"),
    *required("slv_orders", "user_id", "order_month"),
    accepted_values("slv_orders", "status", ORDER_STATUSES),
    *keys("slv_order_items", "order_item_id"),
    *required("slv_order_items", "order_id", "sale_price"),
    between("slv_order_items", "sale_price", 0, MAX_PLAUSIBLE_PRICE),
    *keys("slv_products", "product_id"),
    not_null("slv_products", "product_name", WARN),
    *required("slv_products", "category"),
    *keys("slv_events", "event_id"),
    *required("slv_events", "session_id", "event_type"),
    *keys("slv_inventory_items", "inventory_item_id"),
    *required("slv_inventory_items", "product_id"),
)

STAR_CHECKS = (
    *keys("dim_users", "user_sk", "user_id"),
    *email_checks("dim_users"),
    *required("dim_users", "cohort_month", "subscriber_status", "customer_segment"),
    accepted_values("dim_users", "subscriber_status", SUBSCRIBER_STATUSES),
    accepted_values("dim_users", "customer_segment", SEGMENTS),
    *keys("dim_products", "product_sk", "product_id"),
    not_null("dim_products", "product_name", WARN),
    *required("dim_products", "category"),
    *keys("dim_date", "date_id", "date_day"),
    *keys(
        "dim_distribution_centers", "distribution_center_sk", "distribution_center_id"
    ),
    *keys("fct_orders", "order_sk", "order_id"),
    *required("fct_orders", "user_id", "order_date"),
    between("fct_orders", "order_revenue", 0),
    *keys("fct_order_items", "order_item_sk", "order_item_id"),
    *required("fct_order_items", "sale_price"),
    between("fct_order_items", "sale_price", 0, MAX_PLAUSIBLE_PRICE),
    *keys("fct_user_sessions", "session_sk"),
    *required("fct_user_sessions", "session_id"),
    between("fct_user_sessions", "session_duration_sec", 0),
)

REPORT_CHECKS = (
    *required("rpt_mrr", "revenue_month", "user_id", "mrr_movement_type"),
    accepted_values("rpt_mrr", "mrr_movement_type", MOVEMENTS),
    between("rpt_mrr", "monthly_revenue", 0),
    *required("rpt_churn", "cohort_month", "customer_segment"),
    between("rpt_churn", "subscriber_churn_rate", 0, 1),
    *required("rpt_cohort_retention", "cohort_month", "period_number"),
    between("rpt_cohort_retention", "period_number", 0),
    between("rpt_cohort_retention", "retention_rate", 0, 1),
    *keys("rpt_customer_ltv", "user_id"),
    between("rpt_customer_ltv", "observed_ltv", 0),
    *required("rpt_cac_and_payback", "cohort_month", "acquisition_channel"),
    *keys("rpt_subscription_health", "revenue_month"),
    *keys("rpt_product_analytics", "product_id"),
    *required("rpt_revenue_by_segment", "billing_month"),
)


def get_checks_for_tables(tables: Collection[str], settings: Settings) -> list[Check]:
    """Return all suite and business rule checks for the given sources and models."""
    rule_checks = [rule.check for rule in business_rules(settings)]
    suite_checks = (
        *SOURCE_CHECKS,
        *BRONZE_CHECKS,
        *SILVER_CHECKS,
        *STAR_CHECKS,
        *REPORT_CHECKS,
    )
    return [check for check in (*suite_checks, *rule_checks) if check.table in tables]
