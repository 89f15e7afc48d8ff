"""Spark session helpers.

``build_session`` gives the settings the jobs are tuned for; on a cluster the
session usually comes from ``spark-submit`` and only ``scratch_root`` matters.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_local_roots: dict[str, str] = {}

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (running totals per product and day) lives in RocksDB
    # off the JVM heap, so it can grow past executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "shoplens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables and stream checkpoints live below it, so every executor
    and a restarted driver see them.  A machine-local temporary folder would
    not survive the loss of that machine, so a cluster must name the folder; a
    session that runs on one machine alone gets a temporary one.
    """
    context = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
            or _local_roots.get(context.applicationId))
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", context.master):
        root = _local_roots[context.applicationId] = tempfile.mkdtemp(prefix="shoplens-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the scratch root for one run's files."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` once under the scratch root and read it back.

    Cuts the lineage: later actions read the columnar copy instead of
    recomputing the plan, and a lost executor costs a re-read, not a rerun.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
