"""Manually maintained CSV lookup tables: the channel map and the churn thresholds."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.literal import create_local_dataframe
from tallyhouse.sources.schemas import LOOKUP_SCHEMAS

# (segment, days without an order before a user counts as churned, lifetime value target)
DEFAULT_CHURN_THRESHOLDS = (
    ("high_value", 120, 500),
    ("standard", 90, 150),
    ("low_value", 60, 50),
)


def read_lookup_csv(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a lookup table from a UTF-8 CSV file with a header row and RFC 4180 quoting.

    Strings are read verbatim, and empty string fields become ``""``. A header or type mismatch
    fails the read, because a typo in a lookup would otherwise silently change reports.
    """
    df = spark.read.csv(
        path,
        schema=LOOKUP_SCHEMAS[name],
        encoding="UTF-8",
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
    )
    return df.fillna("")


def default_churn_thresholds(spark: SparkSession) -> DataFrame:
    """Return the default churn thresholds, used until the lookup table is loaded."""
    return create_local_dataframe(
        spark, DEFAULT_CHURN_THRESHOLDS, LOOKUP_SCHEMAS["churn_thresholds"]
    )
