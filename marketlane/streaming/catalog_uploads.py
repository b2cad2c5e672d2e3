"""Validate and load catalog uploads as they arrive, one whole upload at a time.

Each micro-batch holds whole uploads. It is loaded with the batch rules
(``operators.catalog.load_uploads``) against the stored catalog plus
everything earlier batches added, so a later upload sees names and categories
of earlier accepted ones. The last loaded ``upload_id`` is kept in the output's
progress table; an upload at or below it is never loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlane.operators.catalog import load_uploads
from marketlane.streaming.batches import last_progress, read_table, write_batch
from marketlane.session import fixed

SUMMARY_COLUMNS = [
    "upload_id", "accepted", "error", "lines", "products_added", "categories_added", "links_added",
]


def _with_added(stored: DataFrame, added: DataFrame | None, columns: list[str]) -> DataFrame:
    return stored.select(*columns) if added is None else stored.select(*columns).unionByName(added.select(*columns))


def start_catalog_loading(
    lines_stream: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    links: DataFrame,
    output_path: str,
    checkpoint_path: str,
) -> StreamingQuery:
    """Start the loading query over a stream of catalog lines grouped in whole uploads."""
    spark = lines_stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        before = last_progress(spark, output_path, batch_id)
        todo = batch if before is None or before.last_upload is None else batch.filter(
            F.col("upload_id") > before.last_upload
        )
        todo = fixed(todo)
        load = load_uploads(
            todo,
            _with_added(products, read_table(spark, output_path, "products", batch_id), ["id", "name", "price"]),
            _with_added(categories, read_table(spark, output_path, "categories", batch_id), ["id", "name"]),
            _with_added(links, read_table(spark, output_path, "links", batch_id), ["id", "product_id", "category_id"]),
        )
        write_batch(load.uploads.select(*SUMMARY_COLUMNS), output_path, "uploads", batch_id)
        write_batch(load.new_products, output_path, "products", batch_id)
        write_batch(load.new_categories, output_path, "categories", batch_id)
        write_batch(load.new_links, output_path, "links", batch_id)
        last = before.last_upload if before else None
        progress = todo.agg(F.max("upload_id").alias("_u")).select(
            F.coalesce("_u", F.lit(last).cast("long")).alias("last_upload")
        )
        write_batch(progress, output_path, "progress", batch_id)

    return (
        lines_stream.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )


def read_uploads(spark, output_path: str) -> DataFrame:
    return read_table(spark, output_path, "uploads").select(*SUMMARY_COLUMNS)
