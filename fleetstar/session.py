"""Session settings the jobs rely on, and where they may write.

Jobs never pick a machine-local folder. Intermediate and published tables go
under the shared folder the cluster names in `spark.checkpoint.dir`, or under a
root the caller passes explicitly.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings worth having on a large cluster: adaptive re-planning, splitting of
# skewed join partitions, coalescing of small shuffle partitions, and state of
# streaming de-duplication kept in RocksDB on local disk rather than the heap
# (set before a streaming query first starts; a checkpoint keeps its provider).
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Set when building the session (PySpark reads it once per process): without recording the
# Python call site of every column expression, building a report's plan takes a quarter of the
# round trips to the JVM. Only error messages lose the Python line they point to.
BUILD_TIME_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def recommended_builder(builder: SparkSession.Builder | None = None) -> SparkSession.Builder:
    """A session builder carrying the recommended and build-time settings."""
    builder = builder or SparkSession.builder
    for key, value in {**RECOMMENDED_CONF, **BUILD_TIME_CONF}.items():
        builder = builder.config(key, value)
    return builder


def apply_recommended(spark: SparkSession) -> None:
    """Set the recommended options on a running session (runtime SQL settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or set with `setCheckpointDir`); raises when none is."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, under the shared root."""
    return os.path.join(shared_root(spark), "fleetstar", f"{name}-{uuid.uuid4().hex[:12]}")
