"""Spark session setup for the CLI. The library itself works with any session."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# An Arrow batch of long strings is fully buffered off-heap in both the JVM and the Python worker.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

RECOMMENDED_SETTINGS = {
    **SMALL_ARROW_BATCHES,
    "spark.sql.session.timeZone": "UTC",
    # Joins and partitioned writes rely on adaptive query execution to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One build generates more classes than the default of 100, and evicted ones lose JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode inputs are small and directory listing is cheap, so use smaller partitions.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

# Streaming queries never drop late rows, so their state can outgrow the executor heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("courtmart")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    for name, value in (
        SINGLE_MACHINE_SETTINGS if is_local(spark) else CLUSTER_SETTINGS
    ).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, for actions run inside the block."""
    applied_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in applied_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in applied_keys:
            spark.conf.unset(name)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"
