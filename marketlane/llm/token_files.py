"""Tokenised documents as files of coded id blocks, in document order."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlane.llm import token_blocks
from marketlane.llm.tokens import word_ids

#: Ids after which a segment ends; a document is never split over two.
SEGMENT = 1 << 18
_SEGMENTS = "shard int, start_in_shard long, n_ids long, doc_ids array<bigint>, lengths array<bigint>, ids binary"


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1) -> None:
    """Encode every whole text of ``docs`` (doc_id, text), append ``end_id`` and write all ids to ``path``.

    Documents go in ascending ``doc_id``, null first, ties by their text's hash;
    null texts count as empty. Each task writes one range of documents as a
    shard: rows of a Parquet file, each a segment with its documents' ids,
    lengths and the token ids in coded blocks. Spark commits the files, so a
    lost executor's shards are written anew. Other columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", F.xxhash64("text")]
    ranged = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, *order).sortWithinPartitions(*order)
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, shard, written = word_ids(vocabulary), TaskContext.get().partitionId(), 0
        held: list[bytes] = []
        keys: list[int | None] = []

        def segment() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in held]
            ids = np.frombuffer(b"".join(held), "<u4")
            row = [shard], [written], [len(ids)], [keys], [lengths], [token_blocks.encode(ids)]
            types = pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(row, types, strict=True)],
                names=["shard", "start_in_shard", "n_ids", "doc_ids", "lengths", "ids"],
            )

        size = 0
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), ids_of.encode(batch.column(1)), strict=True):
                held.append(ids + end)
                keys.append(key)
                size += len(held[-1]) // 4
                if size >= SEGMENT:
                    yield segment()
                    written, size, held, keys = written + size, 0, [], []
        if held:
            yield segment()

    ranged.mapInArrow(encode, _SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments under ``path`` with ``start``: the number of ids in all segments before."""
    segments = spark.read.schema(_SEGMENTS).parquet(path)
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    # One row per shard, that is per writing task.
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("shard", F.coalesce(before, F.lit(0)).alias("_before"))
    return segments.join(F.broadcast(starts), "shard").withColumn("start", F.col("_before") + F.col("start_in_shard")).drop("_before")


def document_checksums(segments: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, from the ids decoded out of ``read_token_files``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, keys, lengths, data in zip(*(batch.column(i) for i in range(4)), strict=True):
                lengths = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(lengths)
                ids = memoryview(token_blocks.decode(data.as_py()).astype("<u4").tobytes())
                sums = [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.as_py(), pa.int64()), pa.array(start.as_py() + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return segments.select("start", "doc_ids", "lengths", "ids").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
