"""Session-level helpers: shared output folders and lineage cuts.

Jobs that write reports put them under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage on a cluster).  Only when the
session has no checkpoint folder at all (a laptop or a test) is a fresh
local folder created and registered.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="riskframe-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/riskframe-output/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    Used where later steps must see exactly the same rows (for instance a
    partition id assigned after a range shuffle) even if tasks are retried.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def default_partitions(spark: SparkSession) -> int:
    """Shuffle width the session is tuned for."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
