"""Connected components of an edge list of any size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from marketlane.session import fixed


def _contract(edges: DataFrame, slices: int) -> DataFrame:
    """Each slice of ``edges`` (a, b) as stars: every node it holds with the smallest node that the slice links it to."""
    kind = to_arrow_type(edges.schema["a"].dataType)

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}

        def root(x):
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                small, large = sorted((root(a), root(b)))
                parent[large] = small
        nodes = [x for x in parent if root(x) != x]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array([root(x) for x in nodes], kind)], names=["a", "b"])

    return edges.coalesce(slices).mapInArrow(stars, edges.schema)


def _star_round(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, then its smaller ones, to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    lower = large.groupBy("a").agg(F.min("b").alias("m"))
    return large.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").unionByName(
        lower.select("a", F.col("m").alias("b"))
    ).distinct()


def connected_components(edges: DataFrame, slice_edges: int = 1_000_000) -> DataFrame:
    """``(node, component)`` of every node in ``edges`` (a, b: of one type); component is its smallest node.

    Tasks first contract slices of ``slice_edges`` edges to stars. While more than
    one slice is left, large-star and small-star steps (Kiveris et al., 2014)
    join the stars of different slices and the result is sliced again, until it
    fits one slice or a round changes nothing. Grouped minimums and joins carry
    these steps, so a node with very many neighbours is reduced before it is
    shuffled. Edges with a null end are ignored.
    """
    current = fixed(edges.select("a", "b").filter("a is not null and b is not null"))
    rows, before = current.count(), None
    while True:
        slices = max(1, -(-rows // slice_edges))
        contracted = fixed(_contract(current, slices))
        if slices == 1:
            break
        current = fixed(_star_round(contracted))
        rows, state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            contracted = current
            break
        before = state
    roots = contracted.select(F.col("b").alias("a"), "b").distinct()
    return contracted.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
