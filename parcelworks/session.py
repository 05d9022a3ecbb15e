"""Session helpers: a tuned local session for development and the shared
work folder used for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "parcelworks", driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, pass the cluster master and size ``shuffle_partitions`` so
    that a shuffle partition holds roughly 128-256 MB; AQE then coalesces
    small partitions and splits skewed join partitions at run time.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (the folder the cluster names). When it
    is unset and the session is local, a fresh folder is created and set, so
    tests and laptop runs work; on a cluster an unset folder is an error,
    because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="parcelworks-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return sc.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared work folder; ``unique`` adds a fresh run folder."""
    base = work_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, *parts)
    if unique:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame
    reading it, cutting the lineage: later branches reuse the stored rows
    instead of recomputing the plan, and a lost executor recomputes nothing
    upstream of this point."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
