"""Where jobs keep the tables, models and checkpoints they write.

Everything a job writes lives under the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster is a shared file system
(HDFS, S3, ...). Each job run takes a fresh sub-folder, so a run never
overwrites data it did not make itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables, models and stream checkpoints.

    Read from ``spark.checkpoint.dir``. When the setting is absent and the
    session runs in local mode, a fresh local folder is created and set as the
    checkpoint folder; on a cluster an absent setting is an error, because a
    machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
    folder = tempfile.mkdtemp(prefix="odometer-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder path for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/odometer/{job}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"
