"""Helpers for Arrow batches of texts: raw bytes without a Python string per row, and bounded labelled samples."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.session import scratch_path


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the ``len + 1`` offsets between them; null reads as empty."""
    column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64)


def held_out(key: Column) -> Column:
    """True for the fifth of the keys that models never learn from."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(rows: DataFrame, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, at most twice as many for all labels together.

    ``rows`` has ``key`` and ``label``. Rows are chosen by a hash of the key, so
    a run repeats; those without a label are never chosen.
    """
    rows = rows.filter(F.col("label").isNotNull())
    counts = rows.groupBy("label").count().collect()
    place = F.pmod(F.xxhash64("key"), F.lit(1 << 30))
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col("label") == row["label"], F.lit(per_label / row["count"])).otherwise(share)
    return rows.filter(place < share * (1 << 30)).orderBy(place, "key", "label").limit(2 * per_label * len(counts))


SUMS = "line long, sums array<double>"


def line_sums(parts: DataFrame) -> np.ndarray:
    """Rows of the task results ``parts`` (see ``SUMS``) added up by ``line``, as a matrix in the order of the lines.

    Each line is added up in one place, one summand in memory at a time.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for line, row in zip(batch.column(0).to_pylist(), matrix(batch.column(1)), strict=True):
                totals[line] = totals[line] + row
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals)), pa.array(list(totals.values()))], names=["line", "sums"])

    return np.array([row["sums"] for row in sorted(parts.repartition("line").mapInArrow(add_up, SUMS).collect())])


def matrix(arrays: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """``df`` written once as Parquet into the shared folder and read back, for rows with whole texts that several steps read.

    ``options`` are those of Spark's Parquet writer.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
