"""Nearest vectors by cosine, found by counting collisions in sorted random projections."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 24
#: Share of the projections in which a vector must lie in the query's window to be verified.
COLLISIONS = 0.5
#: Half-widths that a query's windows grow through; no two unit vectors are more than 2 apart.
_RADII = 0.3 * 1.25 ** np.arange(9)
_BLOCK = 1 << 16
_ASKED_AT_ONCE = 256


class ProjectionIndex:
    """A block of vectors, sorted along each of ``PROJECTIONS`` random directions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(1))
        unit = vectors / self.norms[:, None]
        self.unit = unit.astype(np.float32)
        self.directions = np.random.default_rng(7).normal(size=(PROJECTIONS, vectors.shape[1]))
        along = self.directions @ unit.T
        self.order = np.argsort(along, axis=1).astype(np.int32)
        self.sorted = np.take_along_axis(along, self.order, 1)

    def windows(self, queries: np.ndarray) -> np.ndarray:
        """For each query, direction and radius, where the window begins and ends in the sorted block."""
        centres = queries @ self.directions.T
        edges = centres[:, :, None, None] + _RADII[:, None] * np.array([-1.0, 1.0])
        return np.stack([np.searchsorted(line, edges[:, j]) for j, line in enumerate(self.sorted)], axis=1)

    def nearest(self, own: int, query: np.ndarray, windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest vectors but ``own``, nearest first, ties by id.

        Two unit vectors at distance r lie within r of each other along a random
        direction two times out of three. So windows of half-width r collide
        with them in most directions, and with farther vectors in fewer. The
        windows grow, counting only what is new in them, until the k-th best
        verified vector lies within the radius; after the last radius, every
        vector is verified.
        """
        norm = np.sqrt((query * query).sum())
        unit = (query / norm).astype(np.float32)
        collisions = np.zeros(len(self.ids), np.int8)
        open_ = self.ids != own
        found, near = np.zeros(0, np.int64), np.zeros(0, np.float32)
        inner = np.repeat(windows[:, :1, :1], 2, axis=2)[:, 0]  # nothing counted yet
        for step, radius in enumerate([*_RADII, 2.0]):
            if step < len(_RADII):
                for order, (a, b), (low, high) in zip(self.order, inner.tolist(), windows[:, step].tolist(), strict=True):
                    collisions[order[low:a]] += 1
                    collisions[order[b:high]] += 1
                inner = windows[:, step]
                new = np.flatnonzero((collisions >= COLLISIONS * PROJECTIONS) & open_)
            else:
                new = np.flatnonzero(open_)
            open_[new] = False
            found, near = np.concatenate([found, new]), np.concatenate([near, self.unit[new] @ unit])
            if len(found) > k:  # keep the k best and what single precision cannot tell from them
                close = near >= np.partition(near, len(near) - k)[len(near) - k] - 1e-5
                found, near = found[close], near[close]
            if len(found) >= k and 2 - 2 * near.min() <= radius * radius:
                break
        scores = (self.vectors[found] * query).sum(1) / (self.norms[found] * norm)
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found][best], scores[best]


def _search(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    out: list[tuple[int, int, float]] = []
    if len(vectors) and len(queries):
        index = ProjectionIndex(vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"].to_list()).astype(np.float64))
        asked = np.stack(queries["embedding"].to_list()).astype(np.float64)
        for at in range(0, len(asked), _ASKED_AT_ONCE):
            some = asked[at : at + _ASKED_AT_ONCE]
            windows = index.windows(some / np.sqrt((some * some).sum(1, keepdims=True)))
            for own, query, window in zip(queries["vec_id"][at:], some, windows, strict=False):
                ids, scores = index.nearest(own, query, window, k)
                out += [(own, i, s) for i, s in zip(ids.tolist(), scores.tolist(), strict=True)]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest of all ``vectors`` (vec_id, embedding) for each query row.

    Vectors of all rows are indexed in blocks of bounded size, and each block of
    queries is searched in each block of vectors. Vectors that are null, zero or
    hold a null or non-finite component take no part, nor do null ids; vectors
    are compared with those of their own length. A row is never its own
    neighbour, and repeated ids count once. Of many equal vectors only the
    ``k + 1`` smallest ids can be among the nearest, so only these are indexed.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    same = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = usable.withColumn("_n", F.dense_rank().over(same)).filter(F.col("_n") <= k + 1).select("vec_id", "embedding").distinct()
    queries = usable.filter(is_query).dropDuplicates(["vec_id"])
    rows, asked = usable.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    # Small tables are cut further, down to a few thousand vectors, so that every core has a block.
    cores = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-rows // _BLOCK), min(cores, rows // 4096))
    query_blocks = max(1, -(-asked // (_BLOCK // 4)))

    def place(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    key = ["_size", "_block", "_queries"]
    left = indexed.select("*", F.size("embedding").alias("_size"), place(blocks).alias("_block"), each(query_blocks).alias("_queries"))
    right = queries.select("*", F.size("embedding").alias("_size"), place(query_blocks).alias("_queries"), each(blocks).alias("_block"))
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(
        lambda v, q: _search(v, q, k), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
