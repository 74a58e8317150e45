"""Schema contracts for the models that downstream systems depend on."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import union_all
from tallyhouse.sources import TableProvider
from tallyhouse.sources.tables import find_drifted_columns


class ContractError(RuntimeError):
    """Raised before writing when a model's data violates its contract."""


@dataclass(frozen=True)
class Contract:
    """A model's exact schema as a DDL string, and its non-nullable columns."""

    columns: str
    required: tuple[str, ...]

    def enforce(self, model: str, df: DataFrame) -> None:
        """Raise ``ContractError`` on schema drift or nulls in required columns."""
        if drifted_cols := find_drifted_columns(
            StructType.fromDDL(self.columns), df.schema
        ):
            raise ContractError(
                f"{model} has missing, retyped or undeclared columns: {drifted_cols}"
            )
        if not df.filter(reduce(operator.or_, map(F.isnull, self.required))).isEmpty():
            raise ContractError(
                f"{model} has nulls in its required columns {list(self.required)}"
            )


_AUDIT_SCHEMA = "_loaded_at TIMESTAMP, _run_id STRING, _source_model STRING"

CONTRACTS = {
    "brz_users": Contract(
        f"""
        user_id BIGINT, first_name STRING, last_name STRING, email STRING, age BIGINT,
        gender STRING, state STRING, street_address STRING, postal_code STRING, city STRING,
        country STRING, latitude DOUBLE, longitude DOUBLE, traffic_source STRING,
        created_at TIMESTAMP, {_AUDIT_SCHEMA}
        """,
        required=("user_id", "email", "created_at", "_loaded_at"),
    ),
    "brz_products": Contract(
        f"""
        product_id BIGINT, product_name STRING, category STRING, brand STRING, department STRING,
        sku STRING, cost DOUBLE, retail_price DOUBLE, distribution_center_id BIGINT, {_AUDIT_SCHEMA}
        """,
        required=("product_id", "category"),
    ),
    "dim_users": Contract(
        """
        user_sk STRING, user_id BIGINT, email STRING, first_name STRING, last_name STRING,
        city STRING, state STRING, country STRING, acquisition_channel STRING, age_band STRING,
        cohort_month DATE, registered_at TIMESTAMP, total_orders BIGINT, completed_orders BIGINT,
        first_order_at TIMESTAMP, last_order_at TIMESTAMP, first_order_month DATE,
        last_order_month DATE, days_since_last_order BIGINT, lifetime_revenue DOUBLE,
        lifetime_gross_margin DOUBLE, avg_order_item_price DOUBLE, is_subscriber BOOLEAN,
        subscriber_status STRING, customer_segment STRING, scd_id STRING, updated_at TIMESTAMP,
        valid_from TIMESTAMP, valid_to TIMESTAMP
        """,
        required=("user_sk", "user_id"),
    ),
    "fct_orders": Contract(
        """
        order_sk STRING, order_id BIGINT, user_id BIGINT, user_sk STRING, status STRING,
        is_completed BOOLEAN, is_refunded BOOLEAN, created_at TIMESTAMP, shipped_at TIMESTAMP,
        delivered_at TIMESTAMP, returned_at TIMESTAMP, order_date DATE, order_month DATE,
        num_of_item BIGINT, hours_to_ship BIGINT, hours_to_deliver BIGINT, order_revenue DOUBLE,
        order_gross_margin DOUBLE, num_line_items BIGINT, num_returned_items BIGINT,
        is_subscriber BOOLEAN, customer_segment STRING, cohort_month DATE, billing_month DATE
        """,
        required=("order_sk", "order_id", "user_id", "order_date"),
    ),
}


def build_contract_report(
    models: TableProvider, contracts: Mapping[str, Contract] = CONTRACTS
) -> DataFrame:
    """Report each declared column's null count and whether it satisfies the contract.

    A column missing from the model counts as null in every row.
    """
    return union_all(
        _build_column_report(name, models[name], contract)
        for name, contract in contracts.items()
    )


def _build_column_report(model: str, df: DataFrame, contract: Contract) -> DataFrame:
    actual_types = dict(df.dtypes)
    column_results = []
    for field in StructType.fromDDL(contract.columns):
        expected_type = field.dataType.simpleString()
        is_required = field.name in contract.required
        null_count = F.count("*") - (
            F.count(field.name) if field.name in actual_types else 0
        )
        type_matches = F.lit(actual_types.get(field.name) == expected_type)
        column_results.append(
            F.struct(
                F.lit(model).alias("model"),
                F.lit(field.name).alias("column_name"),
                F.lit(expected_type).alias("data_type"),
                F.lit(is_required).alias("required"),
                null_count.alias("null_rows"),
                (
                    type_matches & (null_count == 0) if is_required else type_matches
                ).alias("passed"),
            )
        )
    return df.agg(F.array(*column_results).alias("findings")).select(
        F.inline("findings")
    )
