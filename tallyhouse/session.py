"""Spark session defaults and the shared directory for checkpoints and scratch tables."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Applied only when not already set on the session. None of these affect query results.
SQL_DEFAULTS = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Shuffle files upstream of a checkpoint are never reread, so delete them to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sketches for every month and channel fit in memory, so avoid sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Arrow batches of long strings would otherwise use hundreds of megabytes of off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # The default INT96 encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# In local mode, per-file and per-task overhead dominates for tables with many daily partitions.
SINGLE_MACHINE_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}

# Applied only during a warehouse build, which scans date-partitioned tables dozens of times.
BUILD_DEFAULTS = {
    # The default 4 MB open cost per daily file leaves each task with very little data.
    "spark.sql.files.openCostInBytes": "512k",
}

# Applied only to sessions started by this library.
START_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming jobs checkpoint every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build plans and compiles hundreds of stages. These four settings reduce per-stage overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
}


def start_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=START_DEFAULTS | (conf or {})
    )
    if master:
        builder = builder.master(master)
    return apply_session_defaults(builder.getOrCreate())


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply the tuning defaults without overriding existing session settings."""
    defaults = SQL_DEFAULTS | (SINGLE_MACHINE_DEFAULTS if _is_local_mode(spark) else {})
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def build_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the warehouse build defaults without overriding existing settings."""
    missing_keys = [key for key in BUILD_DEFAULTS if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, BUILD_DEFAULTS[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may go without the setting. It gets a temporary folder, which
    goes when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tallyhouse-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently[Item, Outcome](
    spark: SparkSession, func: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Map ``func`` over ``items`` as concurrent Spark jobs and return results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
