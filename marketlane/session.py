"""Session-level helpers: where a job may write its intermediate tables."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. A local session without the setting
    gets a fresh temporary folder; a cluster session without it is an error,
    because a machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        import tempfile

        folder = tempfile.mkdtemp(prefix="marketlane-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/marketlane/{purpose}-{uuid.uuid4().hex}"


def fixed(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed into the shared folder.

    An eager checkpoint runs one job to compute the rows and a second one to
    write them; keeping the rows cached in between stops the second job from
    recomputing the whole plan. The cache is released once the checkpoint
    files exist, and the lineage of the result starts at those files.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    result = cached.checkpoint(eager=True)
    cached.unpersist()
    return result


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as compressed columns in the shared folder.

    For large tables with several uses: it takes less room than a checkpoint,
    and each use reads only its own columns.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
