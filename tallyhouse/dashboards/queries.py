"""Entry points for querying dashboard tables.

``folder`` is either a built warehouse, whose materialized reports are read, or a directory of raw
tables, from which reports are computed on demand.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dashboards import (
    acquisition,
    churn,
    executive,
    lifetime_value,
    mrr,
    products,
    retention,
    revenue_page,
    segments,
)
from tallyhouse.models.sales_reports import product_sales
from tallyhouse.plans.warehouse import Models, Warehouse, open_models
from tallyhouse.session import new_scratch_dir
from tallyhouse.settings import Settings
from tallyhouse.sources.tables import Table


def exec_kpis(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the six executive KPIs and their percent change for every month."""
    return executive.build_kpi_tiles(
        open_models(spark, folder, settings)["rpt_subscription_health"]
    )


def exec_trends(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the monthly time series for the executive charts."""
    return executive.compute_trends(
        open_models(spark, folder, settings)["rpt_subscription_health"]
    )


def mrr_components(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each month's MRR broken down by movement type."""
    return mrr.compute_components(open_models(spark, folder, settings)["rpt_mrr"])


def mrr_net_movement(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return monthly MRR changes, excluding users whose MRR is unchanged."""
    return mrr.compute_net_movement(open_models(spark, folder, settings)["rpt_mrr"])


def mrr_waterfall(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the MRR waterfall by month."""
    return mrr.build_waterfall(open_models(spark, folder, settings)["rpt_mrr"])


def mrr_movement_mix(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the absolute amount and share of each MRR movement type by month."""
    return mrr.compute_movement_mix(open_models(spark, folder, settings)["rpt_mrr"])


def retention_rollup(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    segment: str | None = None,
    last_period: int = 12,
) -> DataFrame:
    """Return retention by cohort and period, for one segment or across all segments."""
    report = open_models(spark, folder, settings)["rpt_cohort_retention"]
    return retention.rollup(report, segment, last_period)


def retention_matrix(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    segment: str | None = None,
    last_period: int = 12,
) -> DataFrame:
    """Return the cohort retention heatmap."""
    report = open_models(spark, folder, settings)["rpt_cohort_retention"]
    return retention.build_matrix(report, segment, last_period)


def retention_curves(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return retention curves for the latest 12 cohorts, overall and per segment."""
    return retention.build_curves(
        open_models(spark, folder, settings)["rpt_cohort_retention"]
    )


def cohort_sizes(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the size of each registration cohort."""
    return open_models(spark, folder, settings).compute(retention.cohort_sizes)


def churn_totals(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return monthly churn aggregated across all segments."""
    return churn.compute_monthly_totals(
        open_models(spark, folder, settings)["rpt_churn"]
    )


def churn_latest(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the latest month's churn KPIs."""
    return churn.get_latest_kpis(open_models(spark, folder, settings)["rpt_churn"])


def churn_recent_by_segment(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return subscriber churn by segment for the latest six months."""
    return churn.get_recent_churn_by_segment(
        open_models(spark, folder, settings)["rpt_churn"]
    )


def mrr_recent_summary(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return MRR and its main components for the latest six months."""
    return churn.get_recent_revenue(open_models(spark, folder, settings)["rpt_churn"])


def ltv_summary(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return summary statistics for buyer LTV."""
    return lifetime_value.summarize_ltv(
        open_models(spark, folder, settings)["rpt_customer_ltv"]
    )


def ltv_histogram(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the distribution of buyer LTV by segment."""
    return lifetime_value.build_histogram(
        open_models(spark, folder, settings)["rpt_customer_ltv"]
    )


def ltv_sample(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return a deterministic sample of up to 5,000 buyers with observed and predicted LTV."""
    return lifetime_value.sample(
        open_models(spark, folder, settings)["rpt_customer_ltv"]
    )


def approx_ltv_quantiles(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return approximate buyer LTV percentiles, per segment and overall."""
    report = open_models(spark, folder, settings)["rpt_customer_ltv"]
    return lifetime_value.estimate_quantiles(report)


def rfm_grid(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return buyer count and mean LTV by segment and recency, frequency and monetary score."""
    return lifetime_value.build_rfm_grid(
        open_models(spark, folder, settings)["rpt_customer_ltv"]
    )


def ltv_by_channel(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return mean predicted LTV by channel and segment."""
    return lifetime_value.aggregate_by_channel(
        open_models(spark, folder, settings)["rpt_customer_ltv"]
    )


def ltv_by_vintage(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return mean LTV by registration month."""
    return lifetime_value.aggregate_by_vintage(
        open_models(spark, folder, settings)["rpt_customer_ltv"]
    )


def cac_by_channel(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return payback period, LTV:CAC ratio and customer quality, per channel and overall."""
    return acquisition.compute_channel_scores(
        open_models(spark, folder, settings)["rpt_cac_and_payback"]
    )


def cac_overall(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the overall acquisition KPIs."""
    return acquisition.compute_overall_kpis(
        open_models(spark, folder, settings)["rpt_cac_and_payback"]
    )


def cac_quadrants(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Classify each cohort against the LTV:CAC and payback benchmarks."""
    return acquisition.assign_quadrants(
        open_models(spark, folder, settings)["rpt_cac_and_payback"]
    )


def channel_cohort_quality(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return each channel's predicted LTV and composite score across cohorts."""
    return acquisition.compute_cohort_quality(
        open_models(spark, folder, settings)["rpt_cac_and_payback"]
    )


def rfm_channel_matrix(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return a heatmap of the composite score by channel and cohort."""
    return acquisition.build_score_heatmap(
        open_models(spark, folder, settings)["rpt_cac_and_payback"]
    )


def filter_options(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the available segment and category filter values."""
    return segments.get_filter_options(
        open_models(spark, folder, settings)["rpt_revenue_by_segment"]
    )


def segment_revenue_trend(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    segment: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return monthly revenue by segment, overall and per category."""
    report = open_models(spark, folder, settings)["rpt_revenue_by_segment"]
    return segments.compute_revenue_trend(report, segment, category)


def margin_by_category(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    segment: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return gross margin and margin band by category."""
    report = open_models(spark, folder, settings)["rpt_revenue_by_segment"]
    return segments.compute_margin_by_category(report, segment, category)


def top_countries(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    segment: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the top 40 countries by revenue."""
    report = open_models(spark, folder, settings)["rpt_revenue_by_segment"]
    return segments.get_top_countries(report, segment, category)


def subscriber_order_mix(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    segment: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return monthly subscriber and non-subscriber order counts."""
    report = open_models(spark, folder, settings)["rpt_revenue_by_segment"]
    return segments.compute_subscriber_order_mix(report, segment, category)


def channel_revenue_matrix(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    segment: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return a dense matrix of revenue by channel and month."""
    report = open_models(spark, folder, settings)["rpt_revenue_by_segment"]
    return segments.build_channel_matrix(report, segment, category)


def revenue_page_extract(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    segment: str | None = None,
    category: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Materialize the revenue page for every filter combination at ``target``.

    Return the requested combination, or the full extract if neither filter is set.
    """
    report = open_models(spark, folder, settings)["rpt_revenue_by_segment"]
    table = Table(spark, target or new_scratch_dir(spark), revenue_page.LAYOUT)
    table.replace(revenue_page.build_all_panels(report))
    if segment is None and category is None:
        return table.read()
    return revenue_page.filter_panels(table.read(), segment, category)


def product_kpis(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the overall product KPIs."""
    return products.compute_kpis(
        _load_product_sales(open_models(spark, folder, settings))
    )


def category_tree(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the revenue treemap by category and department."""
    return products.build_category_treemap(
        _load_product_sales(open_models(spark, folder, settings))
    )


def margin_vs_returns(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return mean margin and mean return rate by category."""
    return products.compute_margin_vs_returns(
        _load_product_sales(open_models(spark, folder, settings))
    )


def top_products(
    spark: SparkSession,
    folder: str,
    settings: Settings | None = None,
    length: int | None = 20,
) -> DataFrame:
    """Return the top ``length`` products by revenue, or all ranked products if it is ``None``."""
    report = _load_product_sales(open_models(spark, folder, settings))
    return products.rank_by_revenue(report, length)


def product_table(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the full product performance table, ranked by revenue."""
    return products.rank_by_revenue(
        _load_product_sales(open_models(spark, folder, settings))
    )


def _load_product_sales(models: Models) -> DataFrame:
    """Read the stored product report, or compute its metrics without the costly catalog ranking."""
    if isinstance(models, Warehouse):
        return models["rpt_product_analytics"]
    return models.compute(product_sales)
