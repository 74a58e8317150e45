"""Exact monetary arithmetic and safe division.

Tables store monetary amounts as doubles, but floating-point sums depend on row order, and labels
such as "retained" or "high_value" are assigned by comparing sums. Amounts are therefore summed and
compared as decimals with a scale of 6, then cast back to double.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,6)"


def to_decimal(amount: ColumnOrName) -> Column:
    """Cast an amount to a decimal with a scale of 6."""
    return as_column(amount).cast(MONEY_TYPE)


def decimal_sum(amount: ColumnOrName) -> Column:
    """Sum amounts as decimals, returning null if there are no non-null values."""
    return F.sum(to_decimal(amount))


def decimal_sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum amounts as decimals, returning zero if there are no non-null values."""
    return F.coalesce(decimal_sum(amount), F.lit(0))


def decimal_sums_or_zero(*amount_cols: str) -> list[Column]:
    """Apply ``decimal_sum_or_zero`` to each column, preserving its name."""
    return [decimal_sum_or_zero(name).alias(name) for name in amount_cols]


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Call this after exact arithmetic is complete."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero or null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def to_percent(fraction: ColumnOrName) -> Column:
    """Convert a fraction to a percentage."""
    return as_column(fraction) * 100


def round_for_display(value: ColumnOrName, decimals: int) -> Column:
    """Round half to even (banker's rounding) to match the value displayed on dashboards."""
    return F.rint(as_column(value) * 10**decimals) / 10**decimals
