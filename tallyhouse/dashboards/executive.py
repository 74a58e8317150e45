"""Executive dashboard tables, built from the subscription health report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.dashboards.mrr import MRR_COMPONENTS
from tallyhouse.functions.money import to_percent, safe_divide

TILE_METRICS = (
    "total_mrr",
    "arr",
    "active_subscribers",
    "subscriber_churn_rate",
    "net_revenue_retention_rate",
    "arpu",
)

# Maps each output percentage column to its source rate column.
TREND_RATES = {
    "growth_pct": "mrr_growth_rate",
    "nrr_pct": "net_revenue_retention_rate",
    "subscriber_churn_pct": "subscriber_churn_rate",
    "revenue_churn_pct": "revenue_churn_rate",
    "conversion_pct": "session_conversion_rate",
}


def build_kpi_tiles(health: DataFrame) -> DataFrame:
    """Return six KPIs per month with their percent change from the previous available month.

    The first month is compared with itself. The change is null for ARR, which is a multiple of MRR.
    """
    metrics_df = health.unpivot(
        "revenue_month", list(TILE_METRICS), "metric", "current_value"
    )
    metric_window = Window.partitionBy("metric").orderBy("revenue_month")
    current = F.col("current_value")
    previous = F.first(current).over(metric_window.rowsBetween(-1, Window.currentRow))
    change_pct = to_percent(safe_divide(current - previous, F.abs(previous)))
    return metrics_df.withColumns(
        {
            "previous_value": previous,
            "change_pct": F.when(F.col("metric") != "arr", change_pct),
            "is_latest": F.lead("revenue_month").over(metric_window).isNull(),
        }
    )


def compute_trends(health: DataFrame) -> DataFrame:
    """Return monthly time series for revenue, growth, retention, churn and conversion."""
    return health.select(
        "revenue_month",
        "total_mrr",
        "arr",
        *[f"{movement}_mrr" for movement in MRR_COMPONENTS],
        "total_sessions",
        "converting_sessions",
        *[to_percent(rate).alias(name) for name, rate in TREND_RATES.items()],
    )
