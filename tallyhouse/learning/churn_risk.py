"""Churn model: the probability that an active user places no order for a full inactivity period."""

from datetime import datetime, timedelta

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.learning.features import (
    BROWSING_WINDOW,
    assemble_vector,
    build_browsing_features,
    filter_created_between,
    fit_regression,
    build_order_features,
    aggregate_order_history,
    add_browsing_activity,
)


def train(
    orders: DataFrame,
    events: DataFrame,
    cutoff: datetime,
    period: timedelta,
    browsing_window: timedelta = BROWSING_WINDOW,
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression on users active at ``cutoff - period``, labelled at ``cutoff``."""
    feature_cutoff = cutoff - period
    users = _get_active_users(orders, events, feature_cutoff, period, browsing_window)
    training_data = add_churn_label(users, orders, feature_cutoff, period)
    return fit_regression(
        training_data, _build_features(), F.col("churned"), "binomial"
    )


def score(
    model: GeneralizedLinearRegressionModel,
    orders: DataFrame,
    events: DataFrame,
    cutoff: datetime,
    period: timedelta,
    browsing_window: timedelta = BROWSING_WINDOW,
) -> DataFrame:
    """Predict ``churn_probability`` for each user who ordered in the period before the cutoff."""
    users = _get_active_users(orders, events, cutoff, period, browsing_window)
    return model.transform(
        users.withColumn("features", assemble_vector(_build_features()))
    ).select(
        "user_id",
        "days_since_last_order",
        F.col("prediction").alias("churn_probability"),
    )


def add_churn_label(
    users: DataFrame, orders: DataFrame, cutoff: datetime, period: timedelta
) -> DataFrame:
    """Add ``churned``: whether the user placed no order in the period starting at the cutoff."""
    retained_users = (
        filter_created_between(orders, cutoff, cutoff + period)
        .select("user_id")
        .distinct()
    )
    joined = users.join(
        retained_users.withColumn("churned", F.lit(False)), "user_id", "left"
    )
    return joined.fillna(True, "churned")


def _get_active_users(
    orders: DataFrame,
    events: DataFrame,
    cutoff: datetime,
    period: timedelta,
    browsing_window: timedelta,
) -> DataFrame:
    is_active = (F.max("created_at") >= cutoff - period).alias("is_active")
    active_users = aggregate_order_history(orders, cutoff, is_active).filter(
        "is_active"
    )
    return add_browsing_activity(active_users, events, cutoff, browsing_window)


def _build_features() -> list[Column]:
    return build_order_features() + build_browsing_features()
