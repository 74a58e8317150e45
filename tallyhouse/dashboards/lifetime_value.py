"""Lifetime value (LTV) dashboard tables, built from buyers in the customer LTV report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.dashboards.retention import ALL_SEGMENTS
from tallyhouse.models.customer_reports import RFM_SCORES, filter_buyers
from tallyhouse.operators.ranking import exact_quantile
from tallyhouse.operators.sampling import fixed_size_sample
from tallyhouse.session import reliable_checkpoint

# Cap chart axes at this quantile so that high-value outliers do not distort the scale.
AXIS_QUANTILE = 0.99


def summarize_ltv(customer_ltv: DataFrame) -> DataFrame:
    """Return one row with the buyer count, mean and exact median LTV, and mean tenure."""
    buyers_df = reliable_checkpoint(
        filter_buyers(customer_ltv).select(
            "observed_ltv", "predicted_12m_ltv", "tenure_months"
        )
    )
    median = exact_quantile(buyers_df, "observed_ltv", 0.5)
    return buyers_df.agg(
        F.count("*").alias("customers"),
        F.avg("observed_ltv").alias("avg_observed_ltv"),
        F.lit(median).cast("double").alias("median_observed_ltv"),
        F.avg("predicted_12m_ltv").alias("avg_predicted_12m_ltv"),
        F.avg("tenure_months").alias("avg_tenure_months"),
    )


def build_histogram(customer_ltv: DataFrame, bins: int = 60) -> DataFrame:
    """Count buyers per segment in equal-width LTV bins from zero to the exact 99th percentile.

    Negative values fall in the first bin. The last bin includes its upper bound.
    """
    ltv = F.col("observed_ltv")
    bin_number = F.col("bin_number")
    buyers_df = reliable_checkpoint(
        filter_buyers(customer_ltv).select("customer_segment", ltv)
    )
    cap = F.lit(exact_quantile(buyers_df, "observed_ltv", AXIS_QUANTILE)).cast("double")
    bin_expr = F.when(ltv <= 0, 1).otherwise(
        F.least(F.floor(F.try_divide(ltv * bins, cap)) + 1, F.lit(bins))
    )
    return (
        buyers_df.filter(ltv <= cap)
        .groupBy("customer_segment", bin_expr.alias("bin_number"))
        .agg(F.count("*").alias("customers"))
        .select(
            "customer_segment",
            bin_number,
            (cap * (bin_number - 1) / bins).alias("bin_low"),
            (cap * bin_number / bins).alias("bin_high"),
            cap.alias("ltv_cap"),
            "customers",
        )
    )


def sample(customer_ltv: DataFrame, size: int = 5000, seed: int = 42) -> DataFrame:
    """Deterministically sample buyers with positive observed and predicted LTV for plotting."""
    ltv_cols = ("observed_ltv", "predicted_12m_ltv")
    eligible_df = filter_buyers(customer_ltv).filter(F.least(*ltv_cols) > 0)
    sampled_df = fixed_size_sample(
        eligible_df.select("user_id", "customer_segment", *ltv_cols),
        "user_id",
        size,
        seed,
    )
    axis_caps = [
        F.percentile(name, AXIS_QUANTILE).over(Window.partitionBy())
        for name in ltv_cols
    ]
    return sampled_df.withColumn("axis_cap", F.greatest(*axis_caps))


def estimate_quantiles(
    customer_ltv: DataFrame,
    levels: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate buyer LTV percentiles per segment and overall in one pass using mergeable sketches.

    The relative rank error of each estimate is at most ``1 / accuracy``.
    """
    total_label = F.when(F.grouping("customer_segment") == 1, ALL_SEGMENTS)
    rollup_df = (
        filter_buyers(customer_ltv)
        .rollup("customer_segment")
        .agg(
            total_label.otherwise(F.col("customer_segment")).alias("segment"),
            F.count("*").alias("customers"),
            F.percentile_approx(
                "observed_ltv", [level / 100 for level in levels], accuracy
            ).alias("estimates"),
        )
    )
    ltv_by_level = F.map_from_arrays(
        F.lit(list(levels)).cast("array<long>"), "estimates"
    )
    return rollup_df.select(
        "*", F.explode(ltv_by_level).alias("percentile_level", "ltv_estimate")
    ).select(
        F.col("segment").alias("customer_segment"),
        "percentile_level",
        "customers",
        "ltv_estimate",
    )


def build_rfm_grid(customer_ltv: DataFrame) -> DataFrame:
    """Return buyer count and mean observed LTV by RFM scores and segment."""
    return _mean_per_group(
        customer_ltv, "observed_ltv", "avg_ltv", *RFM_SCORES, "customer_segment"
    )


def aggregate_by_channel(customer_ltv: DataFrame) -> DataFrame:
    """Return buyer count and mean predicted LTV by acquisition channel and segment."""
    group_cols = ("acquisition_channel", "customer_segment")
    return _mean_per_group(
        customer_ltv, "predicted_12m_ltv", "avg_predicted_ltv", *group_cols
    )


def aggregate_by_vintage(customer_ltv: DataFrame) -> DataFrame:
    """Return buyer count and mean observed LTV by registration month."""
    return _mean_per_group(customer_ltv, "observed_ltv", "avg_ltv", "cohort_month")


def _mean_per_group(
    customer_ltv: DataFrame, value_col: str, output_col: str, *group_cols: str
) -> DataFrame:
    grouped = filter_buyers(customer_ltv).groupBy(*group_cols)
    return grouped.agg(
        F.count("*").alias("customers"), F.avg(value_col).alias(output_col)
    )
