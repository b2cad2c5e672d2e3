"""Exactly-once micro-batch outputs for ``foreachBatch`` jobs.

Each micro-batch writes its rows under ``<table>/batch_id=<n>`` with overwrite,
so a batch that is re-run after a failure replaces only its own output. A
small ``progress`` table, written last, carries what later batches need to
know (the last key seen, the last id assigned).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def write_batch(df: DataFrame, output_path: str, table: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        f"{output_path}/{table}/batch_id={batch_id}"
    )


def read_table(spark: SparkSession, output_path: str, table: str, before: int | None = None) -> DataFrame | None:
    """All batches of one output table (only those before ``before`` if given), or None if none was written.

    Any other failure to read stops the batch, so that numbering never starts anew by mistake.
    """
    try:
        df = spark.read.option("basePath", f"{output_path}/{table}").parquet(f"{output_path}/{table}")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or an empty one
            raise
        return None
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def last_progress(spark: SparkSession, output_path: str, before: int) -> Row | None:
    """The progress row of the latest batch before ``before``, if any."""
    progress = read_table(spark, output_path, "progress", before)
    if progress is None:
        return None
    return progress.orderBy(F.col("batch_id").desc()).limit(1).first()


def start_compact(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query with about two state partitions for each core instead of the session's shuffle partitions.

    In every micro-batch each partition costs a task, often with a Python process of its own, and files of the
    state store, however few rows it has. A query keeps its first number of partitions for as long as its checkpoint lives.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, min(int(usual), max(24, 2 * spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()  # the query goes on with a copy of the session's settings
    finally:
        spark.conf.set(setting, usual)
