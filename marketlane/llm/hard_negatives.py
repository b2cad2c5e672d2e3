"""Hard negatives for training pairs: near vectors of another label, found by scanning dimension by dimension.

Vectors lie in blocks, one column per dimension. For each anchor the columns
are read from its largest component to its smallest. What the dimensions not
yet read can add to a score lies between bounds that follow from each column's
smallest and largest value; vectors that can no longer matter leave the scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, and the fewest for which another block is worth its copies of the anchors.
BLOCK, LEAST_BLOCK = 1 << 17, 1 << 12
#: Largest absolute value of a component. Scores are then exact for up to 2^13 dimensions.
LARGEST = 1 << 20
#: Dimensions read between two looks at the bounds.
_STRIP = 8


class VerticalBlock:
    """Vectors of whole numbers stored by dimension, those of one label side by side."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        _, first = np.unique(ids, return_index=True)  # a repeated row counts once
        first = first[np.argsort(labels[first], kind="stable")]
        self.ids, self.labels = ids[first], labels[first]
        self._dimensions, self._largest = rows.shape[1], int(np.abs(rows).max(initial=1))
        self.columns = np.ascontiguousarray(rows[first].T, self._exact_type(self._largest))
        self.low, self.high = self.columns.min(1), self.columns.max(1)

    def _exact_type(self, largest: int) -> type:
        """The smallest type that holds every sum of products with components up to ``largest``."""
        return np.float32 if self._dimensions * largest * self._largest < 1 << 24 else np.float64

    def same_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]).tolist())

    def scan(self, anchor: np.ndarray, columns: np.ndarray, live: np.ndarray, count: int, least: float, most: float, full_below: float) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``columns`` and exact scores of all vectors that may be among the answers.

        ``live`` marks the vectors to look at. Answers score from ``least`` to
        ``most``; once ``count`` of them are sure to score at most
        ``full_below``, vectors below all of these are left out.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        weights = anchor[order].astype(np.float64)
        reach = np.sort(np.stack([weights * self.low[order], weights * self.high[order]]), axis=0)
        left = reach.sum(1)
        kind = self._exact_type(int(np.abs(anchor).max(initial=1)))
        places, scores = np.arange(columns.shape[1]), np.zeros(columns.shape[1], kind)
        product = np.empty_like(scores)
        for k, dimension in enumerate(order.tolist()):
            np.multiply(columns[dimension], kind(weights[k]), out=product)
            scores += product
            left = left - reach[:, k]
            if (k + 1) % _STRIP and k + 1 < len(order):
                continue
            if k + 1 == len(order):
                left = np.zeros(2)
            sure = scores[live & (scores <= full_below - left[1])]
            bar = max(least, np.partition(sure, len(sure) - count)[len(sure) - count] + left[0]) if len(sure) >= count else least
            live = live & (scores >= bar - left[1]) & (scores <= most - left[0])
            if 4 * np.count_nonzero(live) < len(live):
                columns, places, scores = columns[:, live], places[live], scores[live]
                live, product = np.ones(len(places), bool), np.empty_like(scores)
        return places[live], scores[live].astype(np.int64)

    def positives(self, anchor_id: int, anchor: np.ndarray, label: int, count: int) -> list[tuple[int, int]]:
        """(id, score) of the ``count`` best other vectors of the label."""
        own = self.same_label(label)
        ids = self.ids[own]
        places, scores = self.scan(anchor, self.columns[:, own], ids != anchor_id, count, -np.inf, np.inf, np.inf)
        return _best(ids[places], scores, count)

    def negatives(self, anchor: np.ndarray, label: int, windows: list[tuple[int, int]], count: int) -> list[list[tuple[int, int]]]:
        """For each (least, most) window of scores (id, score) of the ``count`` best vectors of other labels in it."""
        other = np.ones(len(self.ids), bool)
        other[self.same_label(label)] = False
        lowest, highest, first_full = min(a for a, _ in windows), max(b for _, b in windows), min(b for _, b in windows)
        places, scores = self.scan(anchor, self.columns, other, count, lowest, highest, first_full)
        inside = [(scores >= least) & (scores <= most) for least, most in windows]
        return [_best(self.ids[places[x]], scores[x], count) for x in inside]


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> list[tuple[int, int]]:
    """Highest scores first, ties by the smaller id."""
    order = np.lexsort((ids, -scores))[:count]
    return list(zip(ids[order].tolist(), scores[order].tolist(), strict=True))


def _padded(arrays: pa.Array, width: int) -> np.ndarray:
    """Arrays as the rows of a matrix of at least ``width`` columns; missing entries are 0."""
    lengths = arrays.value_lengths().to_numpy().astype(np.int64)
    out = np.zeros((len(arrays), max(width, int(lengths.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = arrays.flatten().to_numpy()
    return out


def _scans(rows: Iterator[pa.RecordBatch], answer) -> Iterator[pa.RecordBatch]:
    """Hold the vectors of one block, let its anchors stream past and yield ``answer(block, anchors, their matrix)``."""
    part, held, block = None, [], None
    for batch in rows:
        parts, is_anchor = batch["part"].to_numpy(), batch["is_anchor"].to_numpy(zero_copy_only=False)
        cuts = (np.flatnonzero((np.diff(parts) != 0) | (np.diff(is_anchor.astype(np.int8)) != 0)) + 1).tolist()
        for start, end in pairwise([0, *cuts, len(parts)]):
            some = batch.slice(start, end - start)
            if start == end:
                continue
            if parts[start] != part:
                part, held, block = parts[start], [], None
            if not is_anchor[start]:
                held.append(some)
                continue
            if block is None and held:
                vectors = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                block = VerticalBlock(vectors["id"].to_numpy(), vectors["label"].to_numpy(), _padded(vectors["vector"], 0))
                held = []
            if block is not None:
                width = len(block.columns)
                yield answer(block, some, _padded(some["vector"], width)[:, :width])


def _meet(vectors: DataFrame, anchors: DataFrame, answer, schema: str) -> DataFrame:
    """Deal the vectors into blocks, send every anchor to each block, and collect what ``answer`` finds there.

    Vectors are shuffled once and stay; only anchors are copied, once per
    ``BLOCK`` vectors. A task holds one block and one batch of anchors.
    """
    spark = vectors.sparkSession
    n = vectors.count()
    blocks = max(-(-n // BLOCK), min(spark.sparkContext.defaultParallelism, -(-n // LEAST_BLOCK)), 1)
    extra = [c for c in anchors.columns if c not in vectors.columns]
    dealt = vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("part"), F.lit(False).alias("is_anchor"), "*")
    copied = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")).alias("part"), F.lit(True).alias("is_anchor"), "*")
    both = dealt.select("*", *[F.lit(None).cast(anchors.schema[c].dataType).alias(c) for c in extra]).unionByName(copied)
    return both.repartition(blocks, "part").sortWithinPartitions("part", "is_anchor", "id", "vector", "label").mapInArrow(lambda rows: _scans(rows, answer), schema)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for every anchor of ``vectors``.

    ``vectors`` has ``id`` and ``label`` (whole numbers) and ``vector`` (an array
    of whole numbers). Scores are inner products; higher ones come first, ties by
    the smaller id. An anchor's positives are its best ``positives`` other rows of
    the same label. For each, the best ``negatives`` rows of another label that
    score from ``least`` to ``most`` percent of the positive's score are returned.

    Rows with a null in any of the three columns or inside the vector, or with a
    component beyond ``LARGEST``, take no part. Entries that a shorter vector
    lacks count as 0. Repeated rows count once; of rows that share only their id,
    the one with the smallest vector counts. Other columns are ignored.
    """
    fits = lambda x: x.isNotNull() & x.between(-LARGEST, LARGEST)
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("vector", fits), F.lit(False))
    kept = vectors.filter(usable).select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<int>"))
    one = kept.filter(is_anchor).groupBy("id").agg(F.min(F.struct("vector", "label")).alias("_one"))
    anchors = one.select("id", "_one.label", "_one.vector")

    def near(block: VerticalBlock, rows: pa.RecordBatch, matrix: np.ndarray) -> pa.RecordBatch:
        found = [
            (anchor, other, score)
            for anchor, label, vector in zip(rows["id"].to_pylist(), rows["label"].to_pylist(), matrix, strict=True)
            for other, score in block.positives(anchor, vector, label, positives)
        ]
        return _batch(found, ["id", "positive_id", "positive_score"])

    best = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = _meet(kept, anchors, near, "id long, positive_id long, positive_score long")
    pairs = pairs.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") <= positives)
    pairs = pairs.groupBy("id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))

    def hard(block: VerticalBlock, rows: pa.RecordBatch, matrix: np.ndarray) -> pa.RecordBatch:
        found = []
        columns = [rows[c].to_pylist() for c in ("id", "label", "positive_ids", "positive_scores")]
        for anchor, label, others, scores, vector in zip(*columns, matrix, strict=True):
            windows = [(-(-least * score // 100), most * score // 100) for score in scores]
            for other, score, inside in zip(others, scores, block.negatives(vector, label, windows, negatives), strict=True):
                found += [(anchor, other, score, negative, near_score) for negative, near_score in inside]
        return _batch(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    window = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = _meet(kept, anchors.join(pairs, "id"), hard, schema).withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _batch(rows: list[tuple[int, ...]], names: list[str]) -> pa.RecordBatch:
    table = np.array(rows, np.int64).reshape(-1, len(names))
    return pa.RecordBatch.from_arrays([pa.array(column) for column in table.T.copy()], names=names)
