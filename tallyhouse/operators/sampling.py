"""Deterministic fixed-size sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import reliable_checkpoint


def fixed_size_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows with the lowest seeded hash of ``key``, or all rows if fewer exist.

    ``key`` must be unique. A plain top-k would send ``size`` rows from every partition to one task,
    so rows are prefiltered by a hash threshold, which is doubled until enough rows pass.
    """
    df = reliable_checkpoint(df)
    uniform_hash = F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5
    fraction = 1.5 * size / max(df.count(), 1)
    while fraction < 1 and df.filter(uniform_hash <= fraction).count() < size:
        fraction *= 2
    return df.filter(uniform_hash <= fraction).orderBy(uniform_hash, key).limit(size)
