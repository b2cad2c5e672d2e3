"""Raw upload files: catalog uploads as delimited text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlane.functions.jsonbody import parse_body
from marketlane.functions.jsontext import member_text
from marketlane.functions.ordering import number_rows


def _file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(_file, _block, _at, line)``: lines of the files under ``path``, with ``_at`` rising within a block of a file."""
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    file, block = F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block")
    return text.select(file, block, F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"))


def _file_blocks(lines: DataFrame) -> DataFrame:
    """One row per block that a task reads: its first ``_at``, its lines and their bytes with a line feed each."""
    return lines.groupBy("_file", "_block").agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"), F.sum(F.octet_length("line") + 1).alias("_bytes")
    )


def _lines_before(window: WindowSpec) -> Column:
    return F.coalesce(F.sum("_lines").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def read_catalog_files(spark: SparkSession, path: str, first_upload_id: int = 1) -> DataFrame:
    """``(upload_id, line_no, line)`` for every line of every file under ``path``.

    Each uncompressed file is one upload: lines are split on ``\\n`` only, a
    trailing newline yields a final empty line, and nothing is trimmed, not even
    a byte order mark. Uploads are numbered in file-path order from
    ``first_upload_id``; Spark passes over empty files. A large file is read by
    many tasks; the lines in the blocks before give each block its first line
    number.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    files = number_rows(listing.select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size")), ["_file"], "upload_id", first_upload_id)
    lines = _file_lines(spark, path)
    blocks = _file_blocks(lines)
    # Spark drops a byte order mark of three bytes, and the last line may lack its line feed.
    sizes = blocks.groupBy("_file").agg(F.sum("_lines").alias("_all"), F.sum("_bytes").alias("_read"))
    unread = F.col("_size") - F.col("_read")
    files = files.join(sizes, "_file").select(
        "_file", "upload_id", "_all", (unread >= 2).alias("_marked"), unread.isin(0, 3).alias("_ended")
    )
    placed = blocks.join(files, "_file").withColumn("_before", _lines_before(Window.partitionBy("_file").orderBy("_block")))
    line_no = F.col("_before") + F.col("_at") - F.col("_first")
    text = F.when(F.col("_marked") & (line_no == 0), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line"))
    numbered = lines.join(placed, ["_file", "_block"]).select("upload_id", line_no.alias("line_no"), text.alias("line"))
    return numbered.unionByName(files.filter("_ended").select("upload_id", F.col("_all").alias("line_no"), F.lit("").alias("line")))


def read_joined_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of one text kept as parts that hold whole lines (see ``sinks.write_joined_lines``), in path order.

    One task numbers the blocks, of which there is one for some 100 MB of text.
    """
    lines = _file_lines(spark, path)
    blocks = _file_blocks(lines).withColumn("_before", _lines_before(Window.orderBy("_file", "_block")))
    return lines.join(blocks, ["_file", "_block"]).select((F.col("_before") + F.col("_at") - F.col("_first")).alias("line_no"), "line")


def read_request_log(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """API requests from JSON lines ``{seq, ts, action, email, role, body}``.

    ``body`` is kept as its raw JSON text whatever its shape (a string keeps its
    quotes), so the jobs can type every value themselves (see ``functions.jsonbody``).
    """
    from marketlane.sources.schemas import SCHEMAS

    typed = [f for f in SCHEMAS["api_requests"] if f.name != "body"]
    reader = spark.readStream if streaming else spark.read
    lines = reader.text(path).filter(F.trim("value") != "")
    row = F.from_json("value", StructType(typed), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"})
    valid = F.when(parse_body(F.col("value")).isNotNull(), F.col("value"))
    return lines.select(row.alias("_row"), member_text(valid, "body").alias("body")).select("_row.*", "body")
