"""Monthly recurring revenue (MRR) dashboard tables, built from the MRR report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    decimal_sum_or_zero,
    decimal_sums_or_zero,
    cast_decimals_to_double,
    safe_divide,
)
from tallyhouse.models.revenue_reports import is_movement

# MRR movement types in chart stacking order, followed by the subset that changes MRR.
MRR_COMPONENTS = ("new", "expansion", "retained", "contraction", "churned")
CHANGE_COMPONENTS = tuple(
    movement for movement in MRR_COMPONENTS if movement != "retained"
)


def compute_components(mrr: DataFrame) -> DataFrame:
    """Return monthly MRR components, total and net new MRR, and MRR of users whose MRR changed."""
    return cast_decimals_to_double(_aggregate_by_month(mrr).drop("has_moves"))


def compute_net_movement(mrr: DataFrame) -> DataFrame:
    """Return the four change components and net new MRR for each month with MRR movement."""
    change_cols = [f"{movement}_mrr" for movement in CHANGE_COMPONENTS]
    monthly_df = _aggregate_by_month(mrr).filter("has_moves")
    return cast_decimals_to_double(
        monthly_df.select("revenue_month", *change_cols, "moved_mrr", "net_new_mrr")
    )


def build_waterfall(mrr: DataFrame) -> DataFrame:
    """Build a six-step monthly waterfall (beginning to net new MRR) for users whose MRR changed."""
    amounts = {
        "beginning": F.col("moved_mrr") - F.col("net_new_mrr"),
        **{movement: F.col(f"{movement}_mrr") for movement in CHANGE_COMPONENTS},
        "net_new": F.col("net_new_mrr"),
    }
    steps = [
        F.struct(
            F.lit(step_number).cast("long").alias("step_number"),
            F.lit(step_name).alias("step_name"),
            amount.cast("double").alias("amount"),
        )
        for step_number, (step_name, amount) in enumerate(amounts.items(), start=1)
    ]
    is_latest = F.lead("revenue_month").over(Window.orderBy("revenue_month")).isNull()
    monthly_df = (
        _aggregate_by_month(mrr).filter("has_moves").withColumn("is_latest", is_latest)
    )
    return monthly_df.select("revenue_month", F.inline(F.array(*steps)), "is_latest")


def compute_movement_mix(mrr: DataFrame) -> DataFrame:
    """Return each component's absolute amount and share for each month with MRR movement."""
    abs_amounts = [
        F.abs(f"{movement}_mrr").alias(movement) for movement in MRR_COMPONENTS
    ]
    mix_df = (
        _aggregate_by_month(mrr)
        .filter("has_moves")
        .unpivot("revenue_month", abs_amounts, "movement", "amount")
    )
    monthly_total = F.sum("amount").over(Window.partitionBy("revenue_month"))
    return cast_decimals_to_double(
        mix_df.withColumn("share", safe_divide("amount", monthly_total))
    )


def _aggregate_by_month(mrr: DataFrame) -> DataFrame:
    has_mrr_change = ~is_movement("retained")
    monthly_df = mrr.groupBy("revenue_month").agg(
        *decimal_sums_or_zero(*[f"{movement}_mrr" for movement in MRR_COMPONENTS]),
        decimal_sum_or_zero("monthly_revenue").alias("total_mrr"),
        decimal_sum_or_zero(F.when(has_mrr_change, F.col("monthly_revenue"))).alias(
            "moved_mrr"
        ),
        F.bool_or(has_mrr_change).alias("has_moves"),
    )
    return monthly_df.withColumn(
        "net_new_mrr", sum(F.col(f"{movement}_mrr") for movement in CHANGE_COMPONENTS)
    )
