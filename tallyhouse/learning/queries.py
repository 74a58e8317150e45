"""Entry points for machine learning jobs over a built warehouse or a folder of raw tables.

The prediction jobs are backtests. They train and score on data as of a past cutoff, save the
model, and return predictions alongside actual outcomes. Use
``GeneralizedLinearRegressionModel.load`` to load a saved model for later scoring.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.learning import churn_risk, clusters, future_revenue, upsell
from tallyhouse.learning.features import BROWSING_WINDOW, get_models_as_of
from tallyhouse.models.customer_reports import filter_buyers
from tallyhouse.plans.warehouse import open_models
from tallyhouse.session import new_scratch_dir
from tallyhouse.settings import Settings

FORECAST_MONTHS = 6
UPSELL_PERIOD = timedelta(days=90)


def rfm_clusters(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Cluster buyers into five groups by their RFM scores."""
    return clusters.assign_rfm_clusters(
        open_models(spark, folder, settings)["rpt_customer_ltv"]
    )


def churn_risk_model(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    model_path: str | None = None,
    browsing: timedelta = BROWSING_WINDOW,
) -> DataFrame:
    """Backtest the churn model on users who were active one inactivity period ago."""
    models = open_models(spark, folder, settings)
    period = timedelta(days=models.settings.inactivity_days)
    cutoff = models.settings.run_time - period
    orders = models["slv_orders"]
    events = models["brz_events"]

    model = churn_risk.train(orders, events, cutoff, period, browsing)
    model.save(model_path or new_scratch_dir(spark))
    scores = churn_risk.score(model, orders, events, cutoff, period, browsing)
    current_user_scores = scores.join(models["brz_users"], "user_id", "left_semi")
    return churn_risk.add_churn_label(
        current_user_scores, orders, cutoff, period
    ).select("user_id", "days_since_last_order", "churned", "churn_probability")


def ltv_model(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Backtest the revenue model and the LTV formula baseline over the last six full months."""
    models = open_models(spark, folder, settings)
    end = _month_start(models.settings, months_ago=0)
    cutoff = _month_start(models.settings, months_ago=FORECAST_MONTHS)
    orders = models["slv_orders"]

    model = future_revenue.train(orders, cutoff, end - cutoff)
    model.save(model_path or new_scratch_dir(spark))
    scores = future_revenue.score(model, orders, models["brz_order_items"], cutoff)
    baseline = filter_buyers(
        get_models_as_of(models, cutoff)["rpt_customer_ltv"]
    ).select(
        "user_id",
        (F.col("predicted_12m_ltv") * (FORECAST_MONTHS / 12)).alias("formula_revenue"),
    )
    baseline_with_actuals = future_revenue.add_actual_revenue(
        baseline, models.lean["fct_orders"], cutoff, end - cutoff
    )
    return baseline_with_actuals.join(scores, "user_id")


def upsell_model(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Backtest the upsell model against actual value segment upgrades in the last 90 days."""
    models = open_models(spark, folder, settings)
    end = models.settings.run_time
    cutoff = end - UPSELL_PERIOD

    model = upsell.train(models, cutoff, UPSELL_PERIOD)
    model.save(model_path or new_scratch_dir(spark))
    scores = upsell.score(model, models, cutoff)
    return upsell.add_upgrade_label(scores, models, end).select(
        *scores.columns[:-1], "upgraded", "upsell_probability"
    )


def _month_start(settings: Settings, months_ago: int) -> datetime:
    year, month = divmod(
        settings.today.year * 12 + settings.today.month - 1 - months_ago, 12
    )
    return datetime(year, month + 1, 1, tzinfo=UTC)
