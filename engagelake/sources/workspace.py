"""Working folders for jobs that write (lake, snapshots, stream sinks, checkpoints).

Everything a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so that a lost executor or a restarted driver finds it
again. Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When the setting is missing on a local master, a new folder is made and set
    as the checkpoint folder; on a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage; jobs keep their "
                "sinks, snapshots and stream checkpoints there"
            )
        configured = tempfile.mkdtemp(prefix="engagelake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` once as a Parquet table in the checkpoint folder and read it back.

    Used before a frame is read more than once (statistics, then a filter on
    them): the upstream scan and shuffle run exactly once, the lineage is cut, the
    copy on shared storage survives the loss of executors, and the planner sees
    its real size when choosing joins.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _filesystem(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path`` (any scheme the cluster supports)."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    hpath, fs = _filesystem(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def completed_subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``path`` starting with ``prefix`` that hold a ``_SUCCESS`` marker."""
    hpath, fs = _filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and name.startswith(prefix) and fs.exists(marker):
            names.append(name)
    return names


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``."""
    hpath, fs = _filesystem(spark, path)
    return fs.getContentSummary(hpath).getLength()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run (never a caller's path)."""
    hpath, fs = _filesystem(spark, path)
    fs.delete(hpath, True)
