"""Gold fact tables: orders, order lines and sessions.

Each fact has a ``recent_`` variant that returns only the rows in the reload window, scanning as
little input as possible. Incremental runs merge these rows into the full fact table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date, elapsed_seconds
from tallyhouse.functions.keys import named_surrogate_key
from tallyhouse.functions.money import decimal_sum_or_zero, cast_decimals_to_double
from tallyhouse.models.silver import line_margins
from tallyhouse.operators.joins import lookup, filter_by_keys
from tallyhouse.operators.latest import get_latest_per_key
from tallyhouse.settings import Settings

LINE_VERSION_ORDER = ("created_at", "arrived_at")
SESSION_KEY = ("session_id", "user_id")

# Maps each session funnel counter to the event type it counts.
FUNNEL_COUNTERS = {
    "product_views": "product",
    "cart_adds": "cart",
    "purchases": "purchase",
    "cancels": "cancel",
}
SESSION_CONTEXT = ("acquisition_channel", "browser", "city", "state")


def fct_orders(
    slv_orders: DataFrame, slv_order_items: DataFrame, dim_users: DataFrame
) -> DataFrame:
    """Build the order fact with user attributes and totals over all ingested order lines."""
    totals = slv_order_items.groupBy("order_id").agg(
        decimal_sum_or_zero("sale_price").alias("order_revenue"),
        decimal_sum_or_zero("gross_margin").alias("order_gross_margin"),
        F.count("*").alias("num_line_items"),
        F.count_if("is_returned").alias("num_returned_items"),
    )
    measure_cols = totals.columns[1:]
    user_cols = ("is_subscriber", "customer_segment", "cohort_month")

    orders = slv_orders.join(
        cast_decimals_to_double(totals), "order_id", "left"
    ).fillna(0, measure_cols)
    users = dim_users.select("user_id", _dimension_match_marker("user_sk"), *user_cols)
    return lookup(orders, users, "user_id", spread_by="order_id").select(
        named_surrogate_key("order_sk"),
        "order_id",
        "user_id",
        named_surrogate_key("user_sk", F.col("_has_user_sk")),
        "status",
        "is_completed",
        "is_refunded",
        "created_at",
        "shipped_at",
        "delivered_at",
        "returned_at",
        F.col("created_date").alias("order_date"),
        "order_month",
        "num_of_item",
        "hours_to_ship",
        "hours_to_deliver",
        *measure_cols,
        *user_cols,
        F.col("order_month").alias("billing_month"),
    )


def recent_orders(
    slv_orders: DataFrame,
    slv_order_items: DataFrame,
    dim_users: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the order facts for the reload window, with totals over lines of any date."""
    orders = slv_orders.filter(F.col("created_date").between(*settings.window))
    return fct_orders(
        orders, filter_by_keys(slv_order_items, orders, "order_id"), dim_users
    )


def fct_order_items(
    slv_order_items: DataFrame, dim_users: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Return the latest version of each order line, with its dimension keys."""
    users = dim_users.select(
        "user_id",
        _dimension_match_marker("user_sk"),
        "customer_segment",
        "cohort_month",
    )
    products = dim_products.select("product_id", _dimension_match_marker("product_sk"))

    # Silver output is clustered by product, so the product text columns are cheap to shuffle here.
    order_lines = lookup(
        slv_order_items, products, "product_id", spread_by="order_item_id"
    )
    order_lines = get_latest_per_key(order_lines, ["order_item_id"], LINE_VERSION_ORDER)
    return lookup(order_lines, users, "user_id", spread_by="order_item_id").select(
        named_surrogate_key("order_item_sk"),
        "order_item_id",
        "order_id",
        "user_id",
        named_surrogate_key("user_sk", F.col("_has_user_sk")),
        "product_id",
        named_surrogate_key("product_sk", F.col("_has_product_sk")),
        "product_name",
        "category",
        "brand",
        "department",
        "status",
        "is_returned",
        "sale_price",
        "retail_price",
        "unit_cost",
        *line_margins(F.col("unit_cost")),
        "created_at",
        F.col("created_date").alias("order_date"),
        "customer_segment",
        "cohort_month",
    )


def recent_order_items(
    slv_order_items: DataFrame,
    dim_users: DataFrame,
    dim_products: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the order line facts for the reload window.

    Versions dated before the window are skipped because they cannot supersede one inside it.
    """
    start, end = settings.window
    order_lines = slv_order_items.filter(F.col("created_date") >= start)
    return fct_order_items(order_lines, dim_users, dim_products).filter(
        F.col("order_date") <= end
    )


def session_measures() -> list[Column]:
    """Return session start, end and event count aggregates. Expects a cleaned ``event_type``."""
    return [
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.count("*").alias("num_events"),
        *[
            F.count_if(F.col("event_type") == event_type).alias(counter)
            for counter, event_type in FUNNEL_COUNTERS.items()
        ],
    ]


def combined_session_measures() -> list[Column]:
    """Return expressions that merge partial ``session_measures`` into session totals."""
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[
            F.sum(counter).alias(counter)
            for counter in ("num_events", *FUNNEL_COUNTERS)
        ],
    ]


def with_session_outcome(sessions: DataFrame) -> DataFrame:
    """Add the date, duration and conversion flag derived from a session's measures."""
    return sessions.withColumns(
        {
            "session_date": utc_date("session_start"),
            "session_duration_sec": elapsed_seconds("session_start", "session_end"),
            "converted": F.col("purchases") > 0,
        }
    )


def fct_user_sessions(slv_events: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Compute duration, funnel counts and conversion per session and user.

    A visitor who signs in mid-session produces two rows. Channel, browser and location take
    their earliest non-null values, so rebuilds are deterministic.
    """
    return _sessions(slv_events, session_measures(), "created_at", dim_users)


def session_parts(slv_events: DataFrame) -> DataFrame:
    """Pre-aggregate events by session, user, date, channel, browser and location.

    Putting the string columns in the grouping key allows a hash aggregation instead of a sort.
    """
    return slv_events.groupBy(*SESSION_KEY, "event_date", *SESSION_CONTEXT).agg(
        *session_measures()
    )


def sessions_of_parts(partial_aggs: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Merge the partial aggregates from ``session_parts`` into session facts."""
    return _sessions(
        partial_aggs, combined_session_measures(), "session_start", dim_users
    )


def recent_sessions(
    partial_aggs: DataFrame, dim_users: DataFrame, settings: Settings
) -> DataFrame:
    """Rebuild sessions with an event in the reload window from all of their ``session_parts``."""
    affected = partial_aggs.filter(F.col("event_date").between(*settings.window))
    return sessions_of_parts(
        filter_by_keys(partial_aggs, affected, *SESSION_KEY), dim_users
    )


def _dimension_match_marker(key: str) -> Column:
    """Return a match flag to carry through a join in place of the dimension's surrogate key.

    ``named_surrogate_key`` recomputes the key from the id after the join.
    """
    return F.isnotnull(key).alias(f"_has_{key}")


def _sessions(
    df: DataFrame, measures: list[Column], timestamp_col: str, dim_users: DataFrame
) -> DataFrame:
    context_aggs = [
        F.min(F.when(F.col(name).isNotNull(), F.struct(timestamp_col, name)))[
            name
        ].alias(name)
        for name in SESSION_CONTEXT
    ]
    sessions = df.groupBy(*SESSION_KEY).agg(*measures, *context_aggs)

    user_cols = ("customer_segment", "is_subscriber", "cohort_month")
    users = dim_users.select("user_id", _dimension_match_marker("user_sk"), *user_cols)
    return with_session_outcome(
        lookup(sessions, users, "user_id", spread_by="session_id")
    ).select(
        named_surrogate_key("session_sk"),
        *SESSION_KEY,
        named_surrogate_key("user_sk", F.col("_has_user_sk")),
        "session_start",
        "session_end",
        "session_date",
        "session_duration_sec",
        "num_events",
        *SESSION_CONTEXT,
        *FUNNEL_COUNTERS,
        "converted",
        *user_cols,
    )
