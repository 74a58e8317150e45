"""Map raw traffic sources to marketing channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.files import broadcast_if_small_files

UNKNOWN_CHANNEL = "unknown"


def with_channel(df: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Add ``acquisition_channel`` and ``is_paid_acquisition`` based on ``raw_traffic_source``.

    Matching is case-insensitive but does not trim whitespace. If the map has several case variants
    of a source, only the first in code point order is used, so the join never duplicates rows.
    """
    join_key = F.lower("raw_traffic_source")
    entry = F.min_by(F.struct("normalized_channel", "is_paid"), "raw_traffic_source")
    by_source = broadcast_if_small_files(channel_map).groupBy(join_key.alias("_source"))
    joined = df.join(
        by_source.agg(entry.alias("_entry")), join_key == F.col("_source"), "left"
    )
    return joined.withColumns(
        {
            "acquisition_channel": F.coalesce(
                "_entry.normalized_channel", F.lit(UNKNOWN_CHANNEL)
            ),
            "is_paid_acquisition": F.coalesce("_entry.is_paid", F.lit(False)),
        }
    ).drop("_source", "_entry")
