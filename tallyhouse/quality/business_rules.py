"""Business rule definitions and detection of the rows that violate them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.revenue_reports import CHURNED, is_movement
from tallyhouse.operators.joins import union_all
from tallyhouse.quality.checks import ERROR, WARN, Check, CheckReport
from tallyhouse.settings import Settings
from tallyhouse.sources import TableProvider

_EVIDENCE_TYPES = {
    "row_date": "date",
    "user_id": "bigint",
    "order_id": "bigint",
    "customer_segment": "string",
    "measure": "double",
}


@dataclass(frozen=True)
class BusinessRule:
    """A row-level check and the source columns to report for each violation."""

    check: Check
    evidence: dict[str, str]


def business_rules(settings: Settings) -> list[BusinessRule]:
    """Return the rules: non-negative MRR, churn rates in [0, 1] and no future order dates."""
    revenue_check = Check(
        "rpt_mrr",
        "monthly_revenue",
        "mrr_never_negative",
        ERROR,
        lambda revenue: (revenue < 0) & ~is_movement(CHURNED),
    )
    churn_rate_check = Check(
        "rpt_churn",
        "subscriber_churn_rate",
        "churn_rate_between_0_and_1",
        ERROR,
        lambda rate: ~rate.between(0, 1),
    )
    order_date_check = Check(
        "fct_orders",
        "order_date",
        "no_future_order_dates",
        WARN,
        lambda day: day > settings.today,
    )
    return [
        BusinessRule(
            revenue_check,
            {
                "row_date": "revenue_month",
                "user_id": "user_id",
                "measure": "monthly_revenue",
            },
        ),
        BusinessRule(
            churn_rate_check,
            {
                "row_date": "cohort_month",
                "customer_segment": "customer_segment",
                "measure": "subscriber_churn_rate",
            },
        ),
        BusinessRule(
            order_date_check,
            {"row_date": "order_date", "user_id": "user_id", "order_id": "order_id"},
        ),
    ]


def check_business_rules(models: TableProvider, settings: Settings) -> CheckReport:
    """Report every row that violates a business rule, along with the highest severity."""
    violation_dfs = (
        _find_rule_violations(models, rule) for rule in business_rules(settings)
    )
    return CheckReport.of_rows(union_all(violation_dfs), "severity")


def _find_rule_violations(models: TableProvider, rule: BusinessRule) -> DataFrame:
    check = rule.check
    source_cols = {name: F.col(column) for name, column in rule.evidence.items()}
    evidence_cols = [
        source_cols.get(name, F.lit(None)).cast(data_type).alias(name)
        for name, data_type in _EVIDENCE_TYPES.items()
    ]
    violations_df = models[check.table].filter(check.suspect(F.col(check.column)))
    return violations_df.select(
        F.lit(check.name).alias("assertion"),
        F.lit(check.severity).alias("severity"),
        *evidence_cols
    )
