"""Where jobs keep tables and checkpoints they create for themselves.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``, so
every executor can read what another wrote and a lost executor loses nothing.
Only a local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only in local mode."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Remote (Spark Connect) sessions expose only the configuration.
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        return root.rstrip("/")
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sessionflow-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not created yet)."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and return it read back.

    Used where one expensive intermediate result feeds several branches of a
    plan: it is computed once, and the lineage is cut at shared storage, so
    a lost executor does not force the whole computation to run again.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
