"""Where jobs write their tables and files.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor sees the same files and a lost
executor never takes results with it.  A local session without that
setting gets a fresh folder of its own; a cluster session must set it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Shared folder for job output, read from ``spark.checkpoint.dir``."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for their tables"
        )
    # Local session only: every thread of the single JVM sees this folder.
    root = tempfile.mkdtemp(prefix="salarium-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    For small intermediate results that several branches of a plan read:
    they are computed once, and a lost executor never forces the work
    before them to run again.
    """
    spark = df.sparkSession
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return df.checkpoint(eager=True)


def new_dir(spark: SparkSession, name: str) -> str:
    """A folder path that no run has used before, under the work root."""
    return f"{work_root(spark)}/salarium/{name}/{uuid.uuid4().hex}"
