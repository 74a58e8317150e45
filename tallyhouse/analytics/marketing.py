"""Marketing channel analytics: visitors, funnels, order attribution and acquisition cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import (
    decimal_sum_or_zero,
    cast_decimals_to_double,
    safe_divide,
)
from tallyhouse.operators.joins import spread_join
from tallyhouse.operators.running import (
    ROWS_PER_SLICE,
    running_max,
    running_min,
    row_position_salt,
    with_running_aggregates,
)
from tallyhouse.session import reliable_checkpoint

FUNNEL_STAGES = ("sessions", "viewed", "carted", "purchased", "converted")

# 2**14 registers give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def touch_attribution(
    fct_orders: DataFrame,
    slv_events: DataFrame,
    *,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Attribute each completed order to the channels of the buyer's first and last prior events.

    Events and orders are unioned into one timeline per user, and running aggregates track the first
    and last touch. This avoids joining each order to all of its buyer's events. Timelines of skewed
    users are split into slices. Orders with no touches are attributed to a null channel.
    """
    touches = slv_events.filter(F.col("user_id").isNotNull()).select(
        "user_id",
        "created_at",
        F.lit(False).alias("is_order"),
        row_position_salt(slv_events).alias("tie_break"),
        "event_id",
        "acquisition_channel",
    )
    orders = fct_orders.filter("is_completed").select(
        "user_id",
        "created_at",
        F.lit(True).alias("is_order"),
        F.col("order_id").alias("tie_break"),
        "billing_month",
        "order_revenue",
    )
    touch = F.when(
        ~F.col("is_order"), F.struct("created_at", "event_id", "acquisition_channel")
    )
    touch_models = {"first": running_min(touch), "last": running_max(touch)}
    timeline = with_running_aggregates(
        touches.unionByName(orders, allowMissingColumns=True),
        ["user_id"],
        ["created_at", "is_order", "tie_break"],
        touch_models,
        rows_per_slice,
    )

    attributions = timeline.filter("is_order").unpivot(
        ["billing_month", "order_revenue"],
        [F.col(model)["acquisition_channel"].alias(model) for model in touch_models],
        "way",
        "acquisition_channel",
    )
    is_model = {model: F.col("way") == model for model in touch_models}
    revenue = F.col("order_revenue")
    report = attributions.groupBy("billing_month", "acquisition_channel").agg(
        *[
            F.count_if(is_model[model]).alias(f"{model}_touch_orders")
            for model in touch_models
        ],
        *[
            decimal_sum_or_zero(F.when(is_model[model], revenue)).alias(
                f"{model}_touch_revenue"
            )
            for model in touch_models
        ],
    )
    return cast_decimals_to_double(report)


def session_funnel(slv_events: DataFrame) -> DataFrame:
    """Count sessions at each funnel stage (view, cart, purchase) by month and landing channel.

    Event order within a session is derived from min and max positions, which aggregate map-side,
    so no session is sorted or collected. Only the purchase stage needs a second pass, to check for
    a cart event between the first product view and the last purchase.
    """
    landing_cols = ("session_month", "acquisition_channel")
    position = F.col("place")
    events = slv_events.filter(F.col("session_id").isNotNull()).withColumns(
        {
            "place": F.struct("sequence_number", "event_id"),
            "session_month": month_start("event_date"),
        }
    )

    def position_if_type(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, position)

    sessions = reliable_checkpoint(
        events.groupBy("session_id")
        .agg(
            F.min_by(F.struct(*landing_cols), position).alias("landing"),
            F.min(position_if_type("product")).alias("first_view"),
            F.max(position_if_type("cart")).alias("last_cart"),
            F.max(position_if_type("purchase")).alias("last_purchase"),
        )
        .select("session_id", "landing.*", "first_view", "last_cart", "last_purchase")
    )
    first_view = F.col("first_view")
    last_purchase = F.col("last_purchase")
    cart_events = events.filter(F.col("event_type") == "cart").select(
        "session_id", position
    )
    purchase_counts = (
        spread_join(
            cart_events,
            sessions.filter(first_view < last_purchase),
            "session_id",
            "inner",
        )
        .filter((first_view < position) & (position < last_purchase))
        .groupBy(*landing_cols)
        .agg(F.count_distinct("session_id").alias("purchased"))
    )
    stage_counts = sessions.groupBy(*landing_cols).agg(
        F.count("*").alias("sessions"),
        F.count(first_view).alias("viewed"),
        F.count_if(first_view < F.col("last_cart")).alias("carted"),
        F.count(last_purchase).alias("converted"),
    )
    return (
        stage_counts.join(purchase_counts, list(landing_cols), "left")
        .fillna(0, "purchased")
        .select(
            *landing_cols,
            *FUNNEL_STAGES,
            safe_divide("converted", "sessions").alias("conversion_rate"),
        )
    )


def approximate_visitors(slv_events: DataFrame) -> DataFrame:
    """Estimate distinct sessions and signed-in users by month and channel; null marks a subtotal.

    One scan builds HyperLogLog sketches per month and channel, which are merged for the subtotals.
    """
    group_cols = ("activity_month", "acquisition_channel")
    distinct_cols = {
        "total_sessions": F.col("session_id"),
        "unique_visitors": F.col("user_id"),
    }
    # Hash values first because sketches ignore the empty string, which is a valid session id here.
    sketches = [
        F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), HLL_LG_CONFIG_K
        ).alias(name)
        for name, value in distinct_cols.items()
    ]
    return (
        slv_events.withColumn("activity_month", month_start("event_date"))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("num_events"), *sketches)
        .cube(*group_cols)
        .agg(
            F.sum("num_events").alias("num_events"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ],
        )
    )


def compute_cac_from_spend(rpt_customer_ltv: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute CAC, LTV-to-CAC ratio and payback period per month and channel from actual spend.

    ``spend`` has the columns ``cohort_month`` (any day of the month), ``acquisition_channel`` and
    ``spend``, with any number of rows per month and channel.
    """
    month_col = "cohort_month"
    monthly_spend = spend.groupBy(
        month_start(month_col).alias(month_col), "acquisition_channel"
    ).agg(decimal_sum_or_zero("spend").cast("double").alias("spend"))
    acquisitions = (
        rpt_customer_ltv.filter(F.col("first_order_month").isNotNull())
        .groupBy(F.col("first_order_month").alias(month_col), "acquisition_channel")
        .agg(
            F.count("*").alias("new_subscribers"),
            F.avg("predicted_12m_ltv").alias("value"),
            F.avg("avg_monthly_revenue").alias("monthly_revenue"),
        )
    )
    cac = safe_divide("spend", "new_subscribers")
    return (
        monthly_spend.join(acquisitions, [month_col, "acquisition_channel"], "full")
        .fillna(0, ["spend", "new_subscribers"])
        .select(
            *monthly_spend.columns,
            "new_subscribers",
            cac.alias("cac"),
            safe_divide("value", cac).alias("ltv_to_cac"),
            safe_divide(cac, "monthly_revenue").alias("payback_months"),
        )
    )
