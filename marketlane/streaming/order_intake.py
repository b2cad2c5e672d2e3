"""Judge order requests as they arrive and append accepted orders exactly once.

Each micro-batch is judged with the batch intake rules
(``operators.orders.intake_orders``). The last judged ``seq`` and the last
assigned order id are kept in the output's progress table, so numbering
continues across micro-batches and restarts, and a request repeated across a
batch boundary is judged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlane.operators.orders import intake_orders, order_lines_table
from marketlane.sources.tables import one_per_key
from marketlane.streaming.batches import last_progress, read_table, write_batch
from marketlane.session import fixed

VERDICT_COLUMNS = ["seq", "error", "accepted", "order_id", "price", "amount_due"]


def start_order_intake(
    requests_stream: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    order_product: DataFrame,
    output_path: str,
    checkpoint_path: str,
) -> StreamingQuery:
    """Start the intake query over a stream of API requests (any actions)."""
    spark = requests_stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        before = last_progress(spark, output_path, batch_id)
        last_seq = before.last_seq if before else None
        last_order = before.last_order_id if before else None
        last_line = before.last_line_id if before else None
        todo = batch.filter(F.col("action") == "order")
        if last_seq is not None:
            todo = todo.filter(F.col("seq") > last_seq)
        todo = fixed(one_per_key(todo, ["seq"]))
        known = orders.select("id")
        if last_order is not None:
            known = known.unionByName(spark.createDataFrame([(last_order,)], "id long"))
        intake = intake_orders(todo, products, known)
        lines_known = order_product.select("id", "quantity", "product_id", "order_id")
        if last_line is not None:
            lines_known = lines_known.unionByName(
                spark.createDataFrame([(last_line, 0, 0, 0)], "id long, quantity long, product_id long, order_id long")
            )
        new_lines = order_lines_table(intake, lines_known)
        write_batch(intake.verdicts.select(*VERDICT_COLUMNS), output_path, "verdicts", batch_id)
        write_batch(intake.orders, output_path, "orders", batch_id)
        write_batch(new_lines, output_path, "order_lines", batch_id)
        write_batch(intake.escrows, output_path, "escrows", batch_id)
        written = read_table(spark, output_path, "verdicts").filter(F.col("batch_id") == batch_id)
        lines_written = read_table(spark, output_path, "order_lines").filter(F.col("batch_id") == batch_id)
        progress = written.agg(
            F.max("seq").alias("_seq"), F.max("order_id").alias("_order")
        ).crossJoin(lines_written.agg(F.max("id").alias("_line"))).select(
            F.coalesce("_seq", F.lit(last_seq).cast("long")).alias("last_seq"),
            F.coalesce("_order", F.lit(last_order).cast("long")).alias("last_order_id"),
            F.coalesce("_line", F.lit(last_line).cast("long")).alias("last_line_id"),
        )
        write_batch(progress, output_path, "progress", batch_id)

    return (
        requests_stream.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )


def read_verdicts(spark, output_path: str) -> DataFrame:
    return read_table(spark, output_path, "verdicts").select(*VERDICT_COLUMNS)
