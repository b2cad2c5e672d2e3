"""Quality scores by nearest-neighbour voting among labelled latent-semantic vectors."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.llm.textbatch import labelled_sample, text_bytes

_TERMS = 8192
_BLOCK = 256


def term_weights(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: log counts of its byte pairs, hashed to ``_TERMS`` columns, with the row's length 1.

    The last column weighs how far a text repeats itself: the log of the bytes that
    compression saves beyond what running prose saves.
    """
    lengths = np.diff(offsets)
    out = np.zeros((len(lengths), _TERMS), np.float32)
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if end > start + 1:
            text = data[start:end]
            pairs = (text[:-1].astype(np.int32) * 67 + text[1:] * np.int32(259)) % (_TERMS - 1)
            out[i, : _TERMS - 1] = np.bincount(pairs, minlength=_TERMS - 1)
            saved = 0.4 * len(text) - len(zlib.compress(text, 1))
            out[i, -1] = max(0.0, saved)
    np.log1p(out, out=out)
    out[:, -1] *= 3
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourVote:
    """Labelled vectors in the latent space that ``projection`` maps term weights to."""

    projection: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    prior: float
    neighbours: int

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Share of good labels among each text's nearest labelled texts, weighted by cosine."""
        out = np.full(len(offsets) - 1, self.prior)
        for at in range(0, len(out), _BLOCK):
            part = offsets[at : at + _BLOCK + 1]
            near = _unit(term_weights(data, part) @ self.projection) @ self.vectors.T
            k = min(self.neighbours, near.shape[1])
            top = np.argpartition(near, near.shape[1] - k, axis=1)[:, near.shape[1] - k :]
            weight = np.maximum(np.take_along_axis(near, top, 1), 0).astype(np.float64) ** 8
            total = weight.sum(1)
            voted = (weight * self.good[top]).sum(1) / np.maximum(total, 1e-12)
            out[at : at + _BLOCK] = np.where((total > 1e-12) & (np.diff(part) > 1), voted, self.prior)
        return out.clip(0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def train(terms: np.ndarray, good: np.ndarray, dimensions: int = 48, neighbours: int = 9) -> NeighbourVote | None:
    """Latent-semantic vectors of texts with the term weights ``terms``; ``good`` is 1 or 0 for each. None without texts."""
    if not len(terms):
        return None
    # Singular vectors of the weights, from the smaller of the two Gram matrices.
    values, left = np.linalg.eigh(terms @ terms.T)
    order = np.argsort(-values)[:dimensions]
    order = order[values[order] > 1e-6 * values.max()] if values.max() > 0 else order[:1]
    projection = terms.T @ (left[:, order] / np.sqrt(np.maximum(values[order], 1e-9)))
    # Even weights of the directions: the first ones mostly tell languages apart.
    projection = (projection / np.maximum(values[order], 1e-9) ** 0.25).astype(np.float32)
    return NeighbourVote(projection, _unit(terms @ projection), good, float(good.mean()), neighbours)


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column, per_label: int = 1200) -> NeighbourVote | None:
    """Learn from the whole texts of at most ``2 * per_label`` documents of each ``labels.quality`` where ``learn_from`` holds.

    The documents are chosen from the labels alone; only their texts are then
    looked up, and only their term weights leave the tasks.
    """
    known = labels.filter(learn_from & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("label"))
    chosen = labelled_sample(known.withColumnRenamed("doc_id", "key"), per_label)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch.column(0)), _BLOCK):
                terms = term_weights(*text_bytes(batch.column(2).slice(at, _BLOCK)))
                used = [np.flatnonzero(row) for row in terms]
                columns = [pa.array(used), pa.array([row[u] for row, u in zip(terms, used, strict=True)])]
                yield pa.RecordBatch.from_arrays([*(c.slice(at, _BLOCK) for c in batch.columns[:2]), *columns], names=["key", "label", "used", "weights"])

    texts = docs.select(F.col("doc_id").alias("key"), "text").filter(F.col("text").isNotNull()).join(F.broadcast(chosen), "key")
    key = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.select("key", "label", "text").mapInArrow(weigh, f"key {key}, label int, used array<long>, weights array<float>").collect()
    terms = np.zeros((len(rows), _TERMS), np.float32)
    for row, weights in zip(sorted(rows), terms, strict=True):
        weights[row["used"]] = row["weights"]
    return train(terms, np.array([float(row["label"]) for row in sorted(rows)]))


def score(docs: DataFrame, model: NeighbourVote | None) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``; higher means that a good label is likelier.

    Whole texts count. Null, empty and one-byte texts, and all texts when there
    was nothing to learn from, get the share of good labels learned (or 0.5).
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            scores = np.full(len(texts), 0.5) if model is None else model.scores(*text_bytes(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    return docs.select("doc_id", "text").mapInArrow(vote, schema)
