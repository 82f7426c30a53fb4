"""Spark session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "shelfwise") -> SparkSession:
    """A session with adaptive execution on, the UI off and state in RocksDB.

    On a cluster, pass the cluster's master and size `shuffle_partitions`
    so that one shuffle partition holds roughly 128-256 MB; adaptive
    execution then coalesces small partitions and splits skewed ones.
    """
    return (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by `spark.checkpoint.dir`.

    The setting is read from the session.  Only when it is unset and Spark
    runs in local mode is a private folder created and registered, so tests
    and single-machine runs work; a cluster without the setting is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def materialize(df, name: str = "stage"):
    """Write `df` once as Parquet under the shared checkpoint folder and read it back.

    Used for intermediates that several later stages read: they are computed
    once instead of once per consumer, and their lineage is cut, so a lost
    executor does not send the job back to the raw catalog.  (A reliable
    `checkpoint()` would compute its input twice: once to count, once to
    write.)
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
