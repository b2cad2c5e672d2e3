"""Keep the product sales report current while lifecycle events change order statuses.

The report (quantity sold and waiting per product name) is computed once from
the stored tables. Afterwards every status change emitted by the lifecycle
judge moves that order's lines between buckets: a streaming aggregation sums
these moves per product name in Spark's state store, and each micro-batch
writes the names it changed. The current report is the base plus the latest
sums.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlane.functions.common import COMPLETE, CREATED, PENDING
from marketlane.operators.reports import product_statistics
from marketlane.streaming.batches import start_compact


def _sold(status: Column) -> Column:
    return F.when(status == COMPLETE, 1).otherwise(0)


def _waiting(status: Column) -> Column:
    return F.when(status.isin(CREATED, PENDING), 1).otherwise(0)


def report_moves(state_changes: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Streaming per-name sums of (sold, waiting) moves caused by status changes."""
    named = lines.select("order_id", "product_id", "quantity").join(
        products.select(F.col("id").alias("product_id"), "name"), "product_id"
    )
    new, old = F.col("status"), F.col("previous_status")
    moves = state_changes.filter(F.col("kind") == "state").join(named, "order_id").select(
        "name",
        (F.col("quantity") * (_sold(new) - _sold(old))).alias("d_sold"),
        (F.col("quantity") * (_waiting(new) - _waiting(old))).alias("d_waiting"),
    )
    return moves.groupBy("name").agg(F.sum("d_sold").alias("d_sold"), F.sum("d_waiting").alias("d_waiting"))


def start_report_updates(
    state_changes: DataFrame,
    products: DataFrame,
    lines: DataFrame,
    output_path: str,
    checkpoint_path: str,
) -> StreamingQuery:
    """Write each micro-batch's changed per-name sums under ``batch_id=``.

    A re-run of a batch after a failure overwrites its own folder only, so
    every batch lands exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{output_path}/batch_id={batch_id}"
        )

    writer = (
        report_moves(state_changes, products, lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write)
        .trigger(availableNow=True)
    )
    return start_compact(writer, state_changes.sparkSession)


def current_report(
    spark: SparkSession, products: DataFrame, orders: DataFrame, lines: DataFrame, output_path: str
) -> DataFrame:
    """The base report with the latest per-name sums of moves applied."""
    base = product_statistics(products, orders, lines)
    try:
        updates = spark.read.parquet(output_path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or an empty one
            raise
        return base
    latest = updates.groupBy("name").agg(
        F.max_by(F.struct("d_sold", "d_waiting"), "batch_id").alias("_d")
    )
    return base.join(latest, "name", "left").select(
        "name",
        (F.col("sold") + F.coalesce("_d.d_sold", F.lit(0))).cast("long").alias("sold"),
        (F.col("waiting") + F.coalesce("_d.d_waiting", F.lit(0))).cast("long").alias("waiting"),
    )
