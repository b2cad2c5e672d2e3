"""Mixing a corpus to target shares of its tokens by source, language and topic."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.llm.textbatch import SUMS, line_sums, matrix, text_bytes

OTHER = "other"
_TERMS = 128
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _term_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: roots of its byte pairs' shares, hashed to ``_TERMS`` columns."""
    out = np.zeros((len(offsets) - 1, _TERMS), np.float32)
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if end > start + 1:
            text = data[start:end]
            out[i] = np.bincount((text[:-1].astype(np.int32) * 67 + text[1:] * np.int32(259)) % _TERMS, minlength=_TERMS)
    return np.sqrt(out / np.maximum(out.sum(1, keepdims=True), 1))


@dataclass(frozen=True)
class Targets:
    """Shares of the tokens by value of each column; values that are not named share what remains.

    Where the named shares leave nothing, they are proportions among the named
    values, and all others, null included, keep their present share of the tokens.
    ``keep`` is the share of all tokens to keep. ``topics`` is the number of
    topics; their targets are the roots of their present shares, scaled to one,
    so that small topics gain and large ones lose.
    """

    source: Mapping[str, float]
    lang: Mapping[str, float]
    topics: int = 6
    keep: float = 0.5


def described(docs: DataFrame, targets: Targets, extra: Sequence[str] = ()) -> DataFrame:
    """``extra`` columns of ``docs`` with each document's source and language, words (``_tokens``), byte pairs and place in [0, 1).

    Whole texts count; documents without text have no tokens. ``with_topics``
    and later steps read the result several times, so it should be stored.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("_text"))
            terms = pa.array(list(_term_shares(data, offsets)), pa.list_(pa.float32()))
            space = _SPACES[data]
            starts = ~space
            starts[1:] &= space[:-1]
            starts[offsets[:-1][np.diff(offsets) > 0]] = ~space[offsets[:-1][np.diff(offsets) > 0]]
            words = np.concatenate([[0], np.cumsum(starts)])
            kept = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "_text"]
            yield pa.RecordBatch.from_arrays(
                [*kept, terms, pa.array(words[offsets[1:]] - words[offsets[:-1]])],
                names=[*(n for n in batch.schema.names if n != "_text"), "_terms", "_tokens"],
            )

    def named(column: str, shares: Mapping[str, float]) -> Column:
        return F.when(F.col(column).isin(*shares), F.col(column)).otherwise(OTHER)

    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)
    rows = docs.select(
        *[F.col(c) for c in extra],
        named("source", targets.source).alias("_source"), named("lang", targets.lang).alias("_lang"), place.alias("_place"),
        F.col("text").alias("_text"),
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")
    return rows.mapInArrow(measure, f"{schema}, _terms array<float>, _tokens long")


def topic_centres(measured: DataFrame, topics: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``topics`` groups of alike texts, by k-means over all rows of ``measured``; fewer if there are fewer texts.

    The texts with the lowest places are the first centres. In each round every
    task adds up its own texts by centre.
    """
    texts = measured.filter("_tokens > 0").select("_terms")
    first = measured.filter("_tokens > 0").groupBy("_terms").agg(F.min("_place").alias("place")).orderBy("place", "_terms").limit(topics)
    centres = np.array([row["_terms"] for row in first.collect()])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(centres)
        for batch in batches:
            rows = matrix(batch.column(0))
            np.add.at(total, (rows @ centres.T).argmax(1), rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], names=["line", "sums"])

    for _ in range(rounds if len(centres) else 0):
        sums = line_sums(texts.mapInArrow(add_up, SUMS))
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-9), centres)
    return centres


def with_topics(measured: DataFrame, targets: Targets) -> DataFrame:
    """Add ``_topic``, the nearest of the corpus's topic centres; 0 for documents without text."""
    centres = topic_centres(measured, targets.topics)
    if not len(centres):
        return measured.withColumn("_topic", F.lit(0))
    nearness = lambda centre: F.aggregate(F.zip_with("_terms", centre, lambda x, c: x * c), F.lit(0.0), lambda total, x: total + x)
    given = F.array(*[F.array(*[F.lit(float(x)) for x in centre]) for centre in centres])
    best = F.array_max(F.transform(given, lambda centre, i: F.struct(nearness(centre).alias("near"), (-i).alias("place"))))
    return measured.withColumn("_topic", F.when(F.col("_tokens") > 0, -best["place"]).otherwise(0))


def rake(tokens: np.ndarray, targets: Sequence[np.ndarray], keep: float, rounds: int = 50) -> np.ndarray:
    """Tokens to keep of each cell so that the sums along each axis near ``targets``, by proportional fitting.

    No cell keeps more than it has. Where that makes a target unreachable, the
    other values of its axis keep their proportions.
    """
    total = tokens.sum() * keep
    kept = tokens * keep
    for _ in range(rounds):
        for axis, target in sorted(enumerate(targets), reverse=True):  # the first axis has the last word
            others = tuple(i for i in range(tokens.ndim) if i != axis)
            have = kept.sum(axis=others, keepdims=True)
            want = (target * total).reshape(have.shape)
            kept = np.minimum(tokens, kept * np.divide(want, have, out=np.zeros_like(have), where=have > 0))
    return kept


def keep_chances(measured: DataFrame, targets: Targets) -> DataFrame:
    """``(_source, _lang, _topic, chance)``: the share of tokens to keep in each cell.

    Token counts of all documents are summed by cell first. There is one cell for
    each combination of named values, so their number depends on ``targets`` only.
    """
    cells = measured.groupBy("_source", "_lang", "_topic").agg(F.sum("_tokens").alias("n")).collect()
    axes = [[*targets.source, OTHER], [*targets.lang, OTHER], list(range(targets.topics))]
    tokens = np.zeros([len(a) for a in axes])
    at = [tuple(a.index(v) for a, v in zip(axes, cell[:3], strict=True)) for cell in cells]
    for place, cell in zip(at, cells, strict=True):
        tokens[place] = cell["n"]

    def shares(given: Mapping[str, float], present: np.ndarray) -> np.ndarray:
        named = np.array(list(given.values()), float)
        rest = 1 - named.sum()
        if rest < 1e-9:
            rest = present[-1] / max(present.sum(), 1)
            named *= (1 - rest) / named.sum()
        return np.array([*named, rest])

    topics = np.sqrt(tokens.sum(axis=(0, 1)))
    by_axis = [
        shares(targets.source, tokens.sum(axis=(1, 2))), shares(targets.lang, tokens.sum(axis=(0, 2))), topics / max(topics.sum(), 1)
    ]
    kept = rake(tokens, by_axis, targets.keep)
    chance = np.divide(kept, tokens, out=np.full_like(kept, targets.keep), where=tokens > 0)
    rows = [(*cell[:3], float(chance[place])) for place, cell in zip(at, cells, strict=True)]
    return measured.sparkSession.createDataFrame(rows, "_source string, _lang string, _topic int, chance double")


def with_choice(measured: DataFrame, chances: DataFrame) -> DataFrame:
    """Add ``chance`` and ``chosen``: a document is chosen if its place, a hash of its id and text, lies below the chance."""
    joined = measured.join(F.broadcast(chances), ["_source", "_lang", "_topic"])
    return joined.withColumn("chosen", F.col("_place") < F.col("chance"))
