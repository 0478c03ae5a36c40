"""Session helpers: building a session and locating the shared work folder.

Jobs that cut lineage or write their results put files under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be shared by all
executors (HDFS, S3, a network mount).  Only a local-mode session without the
setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_PRIVATE_DIRS: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "tapekit",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution and skew handling on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Read from the session; a local-mode session without one gets a fresh
    private folder, while a cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    key = sc.applicationId
    if key not in _PRIVATE_DIRS:
        _PRIVATE_DIRS[key] = tempfile.mkdtemp(prefix="tapekit-")
    sc.setCheckpointDir(_PRIVATE_DIRS[key])
    return sc.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, job: str) -> str:
    """A fresh path for the output of one run of a job:
    ``<shared folder>/tapekit-out/<application id>/<job>-<run>``.

    No run writes where another has written, so the result of an earlier run
    can still be read, and a result never holds rows of another run."""
    app = spark.sparkContext.applicationId
    return "/".join([checkpoint_root(spark), "tapekit-out", app, f"{job}-{uuid.uuid4().hex}"])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the shared folder."""
    return "/".join([checkpoint_root(spark), "tapekit-scratch",
                     f"{name}-{uuid.uuid4().hex}"])


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder in the shared folder and read it back.

    Cuts lineage so a reused intermediate is computed once and survives the
    loss of the executors that computed it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
