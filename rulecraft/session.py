"""Session helpers: scratch space under the cluster checkpoint folder.

Jobs that cut lineage or publish tables write below the folder named by the
session's checkpoint directory (``spark.checkpoint.dir``), which a cluster
points at shared storage.  Only when it is unset (a local run or a test) is a
fresh local folder made and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session checkpoint directory, creating a local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rulecraft-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one job run, below the checkpoint directory."""
    base = checkpoint_dir(spark)
    return base.rstrip("/") + f"/rulecraft-{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
