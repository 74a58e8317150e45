"""Bucket numeric values into labeled bands."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

Label = str | int


def bucketize(
    value: ColumnOrName,
    compare: Callable[[Column, float], Column],
    thresholds: Mapping[Label, float],
    default: Label,
) -> Column:
    """Return the label of the first matching threshold, or ``default`` for no match or null.

    Example: ``bucketize("age", operator.lt, {"child": 13, "teen": 20}, "adult")``
    """
    column = as_column(value)
    cases = [
        F.when(compare(column, threshold), label)
        for label, threshold in thresholds.items()
    ]
    return F.coalesce(*cases, F.lit(default))
