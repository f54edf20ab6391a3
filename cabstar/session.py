"""Session helpers: where a job may write its scratch and output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder this application may write into.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or the
    checkpoint directory already set on the SparkContext), which every
    executor can reach. Only when neither is set on a single-machine (local
    master) run, such as a unit test, a fresh local folder is created and
    registered as the checkpoint directory; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    local = tempfile.mkdtemp(prefix="cabstar-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder under the shared root for one run of a job."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return it with a cut lineage.

    The rows are cached while the checkpoint is written, so the plan runs once
    (an eager checkpoint alone computes it twice: to count, then to write).
    """
    shared_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
