"""Reading the landed tables and choosing where jobs write their outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, taken from ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder is made under the system
    temporary directory and registered as the checkpoint folder. On a cluster the
    setting is required, since executors cannot share a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="courtline-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one output of one run inside the shared folder."""
    return os.path.join(shared_dir(spark), "outputs", f"{name}-{uuid.uuid4().hex[:12]}")
