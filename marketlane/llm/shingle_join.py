"""Documents linked by the Jaccard similarity of their word shingles, searched by T-occurrence.

1. Every text becomes a set of shingle hashes. The hashes are dealt into
   segments, more of them than a linked text can differ in (up to a chance below
   one in a million), so linked texts have an equal segment. Small sets would
   leave too many segments empty for that; of these, the smallest hashes are
   taken, as many as it needs for linked texts to have one in common. Texts that
   share a segment or such a hash are grouped, without comparing anything.
2. Within groups, an inverted index finds the texts that reach the required
   overlap: short lists are merged, long ones probed (DivideSkip).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlane.functions.graph import connected_components
from marketlane.session import fixed

_TEXTS_AT_ONCE = 2048
#: Shingles that one search task holds; larger groups are cut into blocks that meet in pairs.
_BLOCK = 1 << 21
#: Groups of several blocks are listed to every task up to this many, and joined by a shuffle beyond.
_LISTED_GROUPS = 100_000
#: Sets up to this size, and those that can link with them, are grouped by their smallest hashes.
_SMALL = 32
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _A
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts end to end, and the ``len + 1`` offsets between them.

    Words are runs without ASCII white space, A-Z in lower case. A text with
    fewer than ``words`` words has one shingle, all of them; one without has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    coded = split.flatten().filter(pc.not_equal(split.flatten(), "")).dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w.encode()) for w in coded.dictionary.to_pylist()], np.uint64)
    hashes = hashes[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64)
    empty = pc.equal(split.flatten(), "").to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())])
    ends = ends - np.concatenate([[0], np.cumsum(empty)])[ends]
    rolled = hashes[: max(0, len(hashes) - words + 1)]
    for j in range(1, words):
        rolled = _mixed(rolled) + hashes[j : j + len(rolled)]
    rolled = _mixed(rolled)
    sets = []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(rolled[a : b - words + 1]))
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[a:b].tobytes(), seed=1)] if b > a else [], np.uint64))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


@lru_cache(maxsize=4)
def _classes(threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Smallest set size of each size class, and the segments that its sets are dealt into.

    Linked sizes lie in one class or in neighbouring ones. With d differing
    hashes, d + 3 segments leave three untouched; large sets need fewer, as
    several differences fall into one segment: m segments leave about
    m * exp(-d / m) untouched, and 16 of these suffice.
    """
    lows, segments = [1], []
    while lows[-1] < 1 << 40:
        lows.append(int(lows[-1] / threshold + 1e-9) + 1)
        largest = lows[-1] - 1
        differing = int(largest * (1 + 1 / threshold) * (1 - threshold) / (1 + threshold) + 1e-9)
        m = 16
        while m * math.exp(-differing / m) < 16:
            m += max(1, m // 32)
        segments.append(min(differing + 3, m))
    return np.array(lows[:-1]), np.array(segments)


def segment_hashes(sets: np.ndarray, offsets: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(owner, hash) of what groups the sets, which are sorted: linked sets have a hash in common.

    Large sets give every non-empty segment, dealt for their own size class and
    the one below. A small set must share ``threshold`` of its shingles with a
    linked one, so the smallest that both have is among its first ones.
    """
    lows, segments = _classes(threshold)
    sizes = np.diff(offsets)
    own = np.searchsorted(lows, sizes, side="right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    large = int(np.searchsorted(lows, _SMALL, side="right"))
    firsts = np.where(own <= large, sizes - np.ceil(threshold * sizes - 1e-9).astype(np.int64) + 1, 0)
    taken = np.arange(len(sets)) - offsets[owner] < firsts[owner]
    found = [(owner[taken], _mixed(sets[taken] ^ _A))]
    for level in (own, own - 1):
        count = np.where(level >= large, segments[np.maximum(level, 0)], 0)
        first = np.cumsum(count) - count
        usable = count[owner] > 0
        which = owner[usable]
        members = sets[usable]
        place = first[which] + (members % np.maximum(count, 1).astype(np.uint64)[which]).astype(np.int64)
        total = np.zeros(int(count.sum()), np.uint64)
        np.add.at(total, place, _mixed(members ^ _B))
        of = np.repeat(np.arange(len(sizes)), count)
        label = (np.arange(len(total)) - first[of] + (level[of] << 32)).astype(np.uint64)
        full = total != 0
        found.append((of[full], _mixed(total[full] + label[full] * _B)))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _shared_segments(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """``(a, b)``: documents to group, as each document with the smallest id that shares a segment with it.

    Each batch of texts first groups its own documents and passes on one of
    them for each segment, so thousands of copies do not meet at one key.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _TEXTS_AT_ONCE):
                batch = whole.slice(at, _TEXTS_AT_ONCE)
                ids = batch.column(0).to_numpy()
                order = np.argsort(ids, kind="stable")
                ids = ids[order]
                sets, offsets = shingle_sets(batch.column(1).take(pa.array(order)), words)
                equal = [xxhash.xxh3_64_intdigest(sets[a:b].tobytes()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                equal = np.array(equal, np.uint64)
                _, first, back = np.unique(equal, return_index=True, return_inverse=True)
                again = (first[back] != np.arange(len(ids))) & (np.diff(offsets) > 0)
                sizes = np.where(again, 0, np.diff(offsets))
                kept = np.repeat(~again, np.diff(offsets))
                owner, hashes = segment_hashes(sets[kept], np.concatenate([[0], np.cumsum(sizes)]), threshold)
                alone = np.flatnonzero(sizes > 0)
                owner, hashes = np.concatenate([owner, alone]), np.concatenate([hashes, equal[alone]])
                by_hash = np.lexsort((owner, hashes))
                owner, hashes = owner[by_hash], hashes[by_hash]
                starts = np.concatenate([[True], hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
                leader = owner[np.flatnonzero(starts)][np.cumsum(starts) - 1] if len(hashes) else owner
                pairs = np.stack([np.concatenate([owner[~starts], np.flatnonzero(again)]), np.concatenate([leader[~starts], first[back][again]])])
                pairs = np.unique(pairs, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([hashes[starts].view(np.int64), ids[pairs[0]]])),
                        pa.array(np.concatenate([ids[owner[starts]], ids[pairs[0]]])),
                        pa.concat_arrays([pa.nulls(int(starts.sum()), pa.int64()), pa.array(ids[pairs[1]])]),
                    ],
                    names=["segment", "a", "b"],
                )

    dealt = docs.select("doc_id", "text").mapInArrow(deal, "segment long, a long, b long")
    # Pairs found within a batch carry b and pass through; the others get the smallest id of their segment.
    smallest = F.min(F.when(F.col("b").isNull(), F.col("a"))).over(Window.partitionBy("segment"))
    return dealt.select("a", F.coalesce("b", smallest).alias("b")).filter("a != b").distinct()


def search_links(sets: list[np.ndarray], groups: np.ndarray, threshold: float) -> np.ndarray:
    """For each set the number of a set that stands for its component of links; ``groups`` holds all links of a set.

    Sets are searched until every link between two components would have been
    seen: first those that no earlier search has linked, then those outside the
    largest component of their group.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    _, token, count = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int32)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count), dtype=np.int32)
    token = rank[token]  # rare shingles first: a set's short lists are its first ones
    sets = [np.sort(token[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    postings = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[np.argsort(token, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.sort(count, kind="stable"))])
    part = np.arange(len(sets))
    members = {i: [i] for i in range(len(sets))}

    def search(x: int) -> None:
        size = sizes[x]
        needed = math.ceil(threshold * size - 1e-9)
        short, long = sets[x][: size - needed + 1], sets[x][size - needed + 1 :]
        merged = np.concatenate([postings[starts[t] : starts[t + 1]] for t in short.tolist()])
        merged = merged[part[merged] != part[x]]
        candidates, overlap = np.unique(merged, return_counts=True)
        # Even if all long lists held a candidate, the short ones must make up the rest of the overlap.
        required = threshold / (1 + threshold) * (size + sizes[candidates])
        likely = overlap + len(long) >= required - 1e-9
        candidates, overlap = candidates[likely], overlap[likely]
        for y, common in zip(candidates.tolist(), overlap.tolist(), strict=True):
            other = sets[y]
            if part[y] == part[x] or min(size, len(other)) < threshold * max(size, len(other)) - 1e-9:
                continue
            at = np.searchsorted(other, long)
            common += int((other[np.minimum(at, len(other) - 1)] == long).sum())
            if common >= threshold * (size + len(other) - common) - 1e-9:
                small, large = sorted((part[x], part[y]), key=lambda p: len(members[p]))
                part[members[small]] = large
                members[large] += members.pop(small)

    searched = np.zeros(len(sets), bool)
    for x in range(len(sets)):
        if sizes[x] and len(members[part[x]]) == 1:
            searched[x] = True
            search(x)
    groups = groups.copy()
    for x in range(len(sets)):
        if groups[x] != groups[part[x]]:  # a link between two groups makes them one
            groups[groups == groups[x]] = groups[part[x]]
    largest: dict[int, int] = {}
    for p, own in members.items():
        group = groups[p]
        if group not in largest or len(own) > len(members[largest[group]]):
            largest[group] = p
    outside = [x for x in range(len(sets)) if sizes[x] and not searched[x] and part[x] != largest[groups[x]]]
    for x in outside:
        search(x)
    return part


def link_documents(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs`` (doc_id, text).

    Documents link when the Jaccard similarity of their distinct ``words``-word
    shingles is ``threshold`` or more; ``component_id`` is the smallest id that
    links reach, the document's own if none. Texts that are null or have no
    word link with nothing. Rows that share an id are one document with several
    texts; a null id links with nothing. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    groups = connected_components(_shared_segments(rows.filter("doc_id is not null"), words, threshold))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _TEXTS_AT_ONCE):
                batch = whole.slice(at, _TEXTS_AT_ONCE)
                sets, offsets = shingle_sets(batch.column(1), words)
                grouped = np.asarray(batch.column(2).is_valid())
                kept = [sets[a:b].tobytes() if g else None for a, b, g in zip(offsets[:-1], offsets[1:], grouped, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(np.diff(offsets)), pa.array(kept, pa.binary())],
                    names=["doc_id", "component", "n_shingles", "shingles"],
                )

    # The groups grow with the corpus, so they are never broadcast.
    texts = rows.join(groups.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left").select("doc_id", "text", "component")
    measured = fixed(texts.mapInArrow(measure, "doc_id long, component long, n_shingles long, shingles binary"))

    # Equal sets are linked at once; one document of each goes on to the search.
    grouped = measured.filter("component is not null and n_shingles > 0")
    distinct = grouped.groupBy("component", F.sha2("shingles", 256).alias("same")).agg(
        F.min("doc_id").alias("doc_id"), F.first("shingles").alias("shingles"), F.first("n_shingles").alias("n_shingles")
    )
    copies = grouped.select("component", F.sha2("shingles", 256).alias("same"), F.col("doc_id").alias("a")).join(
        distinct.select("component", "same", F.col("doc_id").alias("b")), ["component", "same"]
    ).select("a", "b").filter("a != b")
    sizes = grouped.select("component", F.sha2("shingles", 256).alias("same"), "n_shingles").distinct()
    blocks = F.ceil(F.sum("n_shingles") / _BLOCK).cast("int").alias("blocks")
    large = fixed(sizes.groupBy("component").agg(blocks).filter("blocks > 1"))
    if large.count() <= _LISTED_GROUPS:
        large = F.broadcast(large)  # so the shingles are not shuffled for the few groups that it holds
    total = grouped.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * total // _BLOCK + 1)
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = distinct.join(large, "component", "left").fillna(1, ["blocks"]).withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    key = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(
        F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    )

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        order = np.argsort(ids)
        shingles = table.column("shingles").take(pa.array(order)).to_pylist()
        part = search_links([np.frombuffer(s, np.uint64) for s in shingles], table.column("component").to_numpy()[order], threshold)
        linked = np.flatnonzero(part != np.arange(len(part)))
        return pa.table({"a": ids[order][linked], "b": ids[order][part[linked]]})

    found = placed.select(key.alias("key"), "component", "doc_id", "shingles").groupBy("key").applyInArrow(search, "a long, b long")
    components = connected_components(found.unionByName(copies)).withColumnsRenamed({"node": "doc_id", "component": "component_id"})
    return measured.select("doc_id", "n_shingles").join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
