"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "creaseline") -> SparkSession:
    """A local session with the settings the jobs assume.

    On a cluster, build the session with the cluster's own master and set
    ``spark.checkpoint.dir`` to shared storage; the jobs read it from there.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for stores, checkpoints and exports.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). A local
    session without one gets a private folder; a cluster session without one
    is an error, because a machine-local folder is not visible to executors.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="creaseline-")
    spark.sparkContext.setCheckpointDir(folder)
    return (spark.sparkContext.getCheckpointDir() or folder).rstrip("/")


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to a new Parquet folder under the work root and read back.

    For tables that several later steps read: each step reads only its columns.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work root for one run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
