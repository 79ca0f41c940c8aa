"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "wanderlog") -> SparkSession:
    """A session with AQE on and the web UI off; settings already made win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    The location comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). Only a local session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="wanderlog-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, "wanderlog", *parts)
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects read as VARIANT repeat a key; its last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpointed(df):
    """``df`` materialised in the shared checkpoint folder, its lineage cut.

    Used where a result is read more than once, or where recomputing it
    would repeat side effects such as model calls.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        shared_dir(spark)
    return df.checkpoint(eager=True)
