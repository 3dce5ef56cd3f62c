"""Spark session tuned for the study's jobs. The library also runs in any other session."""

import math

from pyspark.sql import SparkSession

# Bound disk usage and Python worker memory in long-running jobs.
LOW_RESOURCE_CONF = {
    # Delete shuffle files when an action finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark and the worker each hold several copies of an Arrow batch, outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

RECOMMENDED_CONF = LOW_RESOURCE_CONF | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Some streams keep state per case file or movement indefinitely, so it must be off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One job generates several hundred classes, but the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of each column operator takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A task that repeatedly sorts this many extract rows needs a few hundred megabytes.
ROWS_PER_TASK = 250_000


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session; sizing and ``spark.checkpoint.dir`` are left to the cluster."""
    builder = SparkSession.builder.appName("sojourn").config(
        map=RECOMMENDED_CONF | (conf or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used as a proxy for data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_one_task(n_rows: int) -> bool:
    """Return whether a table fits in a single task, so its partitioning does not matter."""
    return n_rows <= ROWS_PER_TASK


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, raised if partitions would exceed ``ROWS_PER_TASK``."""
    return max(get_shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_TASK))
