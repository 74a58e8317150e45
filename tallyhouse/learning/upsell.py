"""Upsell model: the probability that a buyer moves to a higher value segment within a period."""

from datetime import datetime, timedelta

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.learning.features import (
    get_models_as_of,
    assemble_vector,
    fit_regression,
    build_order_features,
    aggregate_order_history,
)
from tallyhouse.plans.warehouse import Models


def train(
    models: Models, cutoff: datetime, period: timedelta
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression on buyers as of ``cutoff - period``, labelled at ``cutoff``."""
    training_data = add_upgrade_label(
        _get_candidates(models, cutoff - period), models, cutoff
    )
    return fit_regression(
        training_data, _build_features(), F.col("upgraded"), "binomial"
    )


def score(
    model: GeneralizedLinearRegressionModel, models: Models, cutoff: datetime
) -> DataFrame:
    """Predict ``upsell_probability`` for each buyer below the top segment at the cutoff."""
    buyers = _get_candidates(models, cutoff).withColumn(
        "features", assemble_vector(_build_features())
    )
    return model.transform(buyers).select(
        "user_id",
        "customer_segment",
        "days_since_last_order",
        "revenue_gap",
        F.col("prediction").alias("upsell_probability"),
    )


def add_upgrade_label(buyers: DataFrame, models: Models, end: datetime) -> DataFrame:
    """Add ``upgraded``: whether the buyer is in a higher segment at ``end``."""
    users_at_end = get_models_as_of(models, end).lean["dim_users"]
    users_at_end = users_at_end.select(
        "user_id", F.col("customer_segment").alias("later_segment")
    )
    segment_changed = F.col("later_segment") != F.col("customer_segment")
    upgraded = segment_changed & (F.col("later_segment") != "low_value")
    return buyers.join(users_at_end, "user_id").select(
        *buyers.columns, upgraded.alias("upgraded")
    )


def _get_candidates(models: Models, cutoff: datetime) -> DataFrame:
    segment = F.col("customer_segment")
    settings = models.settings
    users = get_models_as_of(models, cutoff).lean["dim_users"]
    buyers = users.filter((F.col("completed_orders") > 0) & (segment != "high_value"))
    is_low_value = segment == "low_value"
    next_threshold = F.when(is_low_value, settings.standard_revenue).otherwise(
        settings.high_value_revenue
    )
    revenue_gap = (next_threshold - F.col("lifetime_revenue")).alias("revenue_gap")
    order_history = aggregate_order_history(models.lean["slv_orders"], cutoff)
    return buyers.select("user_id", segment, "lifetime_revenue", revenue_gap).join(
        order_history, "user_id"
    )


def _build_features() -> list[Column]:
    revenue_gap = F.greatest("revenue_gap", F.lit(0))
    avg_order_value = (
        F.greatest("lifetime_revenue", F.lit(0)) / F.col("completed_orders") + 1
    )
    gap_coverage = avg_order_value / (avg_order_value + revenue_gap)
    is_low_value = F.col("customer_segment") == "low_value"
    spending_features = [
        F.log1p(revenue_gap),
        F.sqrt(revenue_gap),
        F.log(avg_order_value),
        gap_coverage,
        is_low_value,
    ]
    return build_order_features() + spending_features
