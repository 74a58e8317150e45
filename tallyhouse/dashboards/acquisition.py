"""Acquisition dashboard datasets, built from the CAC and payback report.

Averages weight every report row equally.
"""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.bands import bucketize
from tallyhouse.functions.money import round_for_display
from tallyhouse.session import reliable_checkpoint

# A healthy cohort has an LTV-to-CAC ratio above 3 and a payback period under a year.
HEALTHY_LTV_CAC_RATIO = 3
HEALTHY_PAYBACK_MONTHS = 12
PAYBACK_MAX_MONTHS = {"fast": 6, "medium": HEALTHY_PAYBACK_MONTHS}


def compute_channel_scores(cac: DataFrame) -> DataFrame:
    """Aggregate payback, LTV ratio and RFM score per channel; the null channel is the total."""
    scores = cac.rollup("acquisition_channel").agg(
        F.sum("new_subscribers").alias("new_subscribers"),
        F.avg("estimated_payback_months").alias("avg_payback"),
        F.avg("ltv_to_first_order_ratio").alias("avg_ltv_cac"),
        F.avg("avg_predicted_12m_ltv").alias("avg_predicted_ltv"),
        F.avg("rfm_composite_score").alias("avg_rfm"),
    )
    payback_band = bucketize(
        round_for_display("avg_payback", 1), operator.le, PAYBACK_MAX_MONTHS, "slow"
    )
    return scores.withColumn("payback_band", payback_band)


def compute_overall_kpis(cac: DataFrame) -> DataFrame:
    """Compute the three headline KPIs across all channels."""
    overall = compute_channel_scores(cac).filter(F.col("acquisition_channel").isNull())
    return overall.select("avg_ltv_cac", "avg_payback", "avg_predicted_ltv")


def assign_quadrants(cac: DataFrame) -> DataFrame:
    """Flag whether each report row passes the LTV ratio and payback benchmarks.

    A value that equals the benchmark after display rounding fails.
    """
    ratio_col = "ltv_to_first_order_ratio"
    payback_col = "estimated_payback_months"
    return cac.select(
        "cohort_month",
        "acquisition_channel",
        "customer_segment",
        "new_subscribers",
        ratio_col,
        payback_col,
        (round_for_display(ratio_col, 2) > HEALTHY_LTV_CAC_RATIO).alias(
            "ratio_healthy"
        ),
        (round_for_display(payback_col, 1) < HEALTHY_PAYBACK_MONTHS).alias(
            "payback_healthy"
        ),
    )


def compute_cohort_quality(cac: DataFrame) -> DataFrame:
    """Compute average predicted LTV and composite RFM score per first-order month and channel."""
    averages = [
        F.avg(name).alias(name)
        for name in ("avg_predicted_12m_ltv", "rfm_composite_score")
    ]
    return cac.groupBy("cohort_month", "acquisition_channel").agg(*averages)


def build_score_heatmap(cac: DataFrame) -> DataFrame:
    """Pivot the average RFM score to one row per channel and one column per month, e.g. 2024-03."""
    cohort = F.date_format("cohort_month", "yyyy-MM").alias("cohort")
    scores = reliable_checkpoint(
        cac.select("acquisition_channel", cohort, "rfm_composite_score")
    )
    return (
        scores.groupBy("acquisition_channel").pivot("cohort").avg("rfm_composite_score")
    )
