"""Point-in-time user features and shared regression training."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.dates import calendar_days_between, utc_date
from tallyhouse.plans.warehouse import LiveModels, Models
from tallyhouse.session import reliable_checkpoint

BROWSING_WINDOW = timedelta(days=90)
RIDGE_PENALTY = 0.005
PRIOR_WEIGHT = 1e-3


def filter_created_between(
    df: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Keep rows with ``created_at`` in ``[start, end)``. Pass ``None`` for no lower bound."""
    before_end = df.filter(F.col("created_at") < end)
    return before_end.filter(F.col("created_at") >= start) if start else before_end


def get_models_as_of(models: Models, cutoff: datetime) -> Models:
    """Return the gold models as of the cutoff, using current users and only earlier orders."""
    historical_tables = {
        name: filter_created_between(models.lean[name], None, cutoff)
        for name in ("slv_orders", "slv_order_items")
    }
    overrides = {"snap_users": models.lean["snap_users"], **historical_tables}
    return LiveModels(
        models.spark, None, replace(models.settings, run_time=cutoff), overrides
    )


def aggregate_order_history(
    orders: DataFrame, cutoff: datetime, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each user's order recency, frequency and regularity before the cutoff."""
    age_days = _age_in_days(cutoff)
    # One bit for each of the last six 30-day periods.
    period_bit = F.when(
        age_days < 180, F.pow(2, F.floor(age_days / 30)).cast("int")
    ).otherwise(0)
    return (
        filter_created_between(orders, None, cutoff)
        .groupBy("user_id")
        .agg(
            F.min(age_days).alias("days_since_last_order"),
            F.max(age_days).alias("days_since_first_order"),
            F.count("*").alias("orders"),
            F.count_if("is_completed").alias("completed_orders"),
            F.count_if(age_days <= 90).alias("orders_in_90_days"),
            F.count_if(age_days <= 180).alias("orders_in_180_days"),
            F.bit_count(F.bit_or(period_bit)).alias("active_periods"),
            *extra_aggs,
        )
    )


def build_order_features() -> list[Column]:
    """Build feature expressions over the output of ``aggregate_order_history``."""
    recency, tenure, order_count = map(
        F.col, ("days_since_last_order", "days_since_first_order", "orders")
    )
    # Smooth with 60 days so that a user with a single order still has a non-zero interval.
    avg_order_interval = (tenure - recency + 60) / order_count
    return [
        recency / (recency + 365),
        F.log1p(recency),
        F.log1p(tenure),
        _dampen_count(recency / avg_order_interval),
        *map(_dampen_count, ("orders", "orders_in_90_days", "orders_in_180_days")),
        F.col("active_periods"),
        (F.col("completed_orders") + 1) / (order_count + 2),
    ]


def add_browsing_activity(
    users: DataFrame, events: DataFrame, cutoff: datetime, window: timedelta
) -> DataFrame:
    """Add each user's browsing recency and event counts for the ``window`` before the cutoff."""
    age_days = _age_in_days(cutoff)
    browsing_activity = (
        filter_created_between(events, cutoff - window, cutoff)
        .groupBy("user_id")
        .agg(
            F.min(age_days).alias("days_since_last_visit"),
            F.count_if(age_days <= window.days / 3).alias("events_lately"),
            F.count("*").alias("events_in_window"),
        )
    )
    defaults = {
        "days_since_last_visit": window.days,
        "events_lately": 0,
        "events_in_window": 0,
    }
    return users.join(browsing_activity, "user_id", "left").fillna(defaults)


def build_browsing_features() -> list[Column]:
    """Build feature expressions over the output of ``add_browsing_activity``."""
    return [
        F.log1p("days_since_last_visit"),
        *map(_dampen_count, ("events_lately", "events_in_window")),
    ]


def assemble_vector(features: list[Column]) -> Column:
    """Assemble the features into an ML vector column."""
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))


def fit_regression(
    training_data: DataFrame, features: list[Column], label: Column, family: str
) -> GeneralizedLinearRegressionModel:
    """Fit a generalised linear model on all training rows; each iteration is one aggregation.

    Two low-weight pseudo-observations act as a prior, keeping the coefficients finite when there
    is too little history or every label is the same.
    """
    observed = training_data.select(
        assemble_vector(features), label.cast("double"), F.lit(1.0)
    )
    prior = training_data.sparkSession.range(2, numPartitions=1).select(
        assemble_vector([F.lit(0)] * len(features)),
        F.col("id").cast("double"),
        F.lit(PRIOR_WEIGHT),
    )
    estimator = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, weightCol="weight", tol=1e-4
    )
    return estimator.fit(
        reliable_checkpoint(observed.union(prior).toDF("features", "label", "weight"))
    )


def _age_in_days(cutoff: datetime) -> Column:
    return calendar_days_between(
        utc_date("created_at"), F.lit(cutoff.astimezone(UTC).date())
    )


def _dampen_count(count: ColumnOrName) -> Column:
    """Apply ``log1p`` twice to limit the effect of outliers such as shared kiosk accounts."""
    return F.log1p(F.log1p(count))
