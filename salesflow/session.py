"""Where jobs keep the tables and folders they write.

Jobs write below the shared folder that the cluster names in
``spark.checkpoint.dir``; that folder is visible to every executor, so
checkpoints, landing copies and tables survive the loss of any executor.
Only when the setting is missing (a local session in a test) is a fresh
folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's work, creating one only if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="salesflow-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared root, unique to this call."""
    return f"{shared_root(spark)}/salesflow/{name}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame) -> DataFrame:
    """``rows`` as a Parquet table below the shared folder: like a checkpoint, but in a fraction of its space."""
    folder = new_work_dir(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def unique_suffix() -> str:
    return uuid.uuid4().hex[:8]
