"""Revenue model: each buyer's expected revenue over a future period.

The prediction is the expected number of completed orders times the buyer's smoothed order value.
The count is modelled as a multiple of past orders, so large accounts do not outweigh small ones.
"""

from datetime import datetime, timedelta

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import decimal_sum_or_zero
from tallyhouse.learning.features import (
    assemble_vector,
    filter_created_between,
    fit_regression,
    build_order_features,
    aggregate_order_history,
)
from tallyhouse.session import reliable_checkpoint

# Weight, in orders, of the mean across buyers when smoothing a buyer's average order value.
BASKET_PRIOR_WEIGHT = 2


def train(
    orders: DataFrame, cutoff: datetime, period: timedelta
) -> GeneralizedLinearRegressionModel:
    """Fit a Poisson regression on buyers as of ``cutoff - period``, labelled at ``cutoff``."""
    feature_cutoff = cutoff - period
    label_orders_by_user = (
        filter_created_between(orders, feature_cutoff, cutoff)
        .filter("is_completed")
        .groupBy("user_id")
    )
    training_data = (
        _get_buyers(orders, feature_cutoff)
        .join(label_orders_by_user.count(), "user_id", "left")
        .fillna(0, "count")
    )
    return fit_regression(
        training_data, build_order_features(), F.col("count") / _exposure(), "poisson"
    )


def score(
    model: GeneralizedLinearRegressionModel,
    orders: DataFrame,
    order_items: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Return ``predicted_revenue`` for each user with a completed order before the cutoff."""
    items_by_user = filter_created_between(order_items, None, cutoff).groupBy("user_id")
    order_count = F.col("orders")
    # Smooth order values on a log scale to limit the effect of a mistyped price.
    log_order_value = F.log1p(F.greatest(F.col("spent") / order_count, F.lit(0)))
    buyers = reliable_checkpoint(
        _get_buyers(orders, cutoff)
        .join(items_by_user.agg(F.sum("sale_price").alias("spent")), "user_id", "left")
        .withColumn("log_basket", log_order_value)
    )
    prior_mean = buyers.agg(F.avg("log_basket")).scalar()
    smoothed_order_value = F.expm1(
        (order_count * F.col("log_basket") + BASKET_PRIOR_WEIGHT * prior_mean)
        / (order_count + BASKET_PRIOR_WEIGHT)
    )
    return model.transform(
        buyers.withColumn("features", assemble_vector(build_order_features()))
    ).select(
        "user_id",
        (F.col("prediction") * _exposure() * smoothed_order_value).alias(
            "predicted_revenue"
        ),
    )


def add_actual_revenue(
    users: DataFrame, fct_orders: DataFrame, cutoff: datetime, period: timedelta
) -> DataFrame:
    """Add ``actual_revenue`` from completed orders in the period starting at the cutoff."""
    revenue_by_user = (
        filter_created_between(fct_orders, cutoff, cutoff + period)
        .filter("is_completed")
        .groupBy("user_id")
        .agg(
            decimal_sum_or_zero("order_revenue").cast("double").alias("actual_revenue")
        )
    )
    return users.join(revenue_by_user, "user_id", "left").fillna(0, "actual_revenue")


def _get_buyers(orders: DataFrame, cutoff: datetime) -> DataFrame:
    return aggregate_order_history(orders, cutoff).filter(F.col("completed_orders") > 0)


def _exposure() -> Column:
    return F.col("orders") + 1
