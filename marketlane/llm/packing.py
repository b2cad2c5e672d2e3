"""Packing tokenised documents into training windows by solving for length combinations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.llm.textbatch import stored
from marketlane.llm.tokens import CACHED_WORDS, word_ids

#: Length classes that a window is divided into.
CLASSES = 64
#: Tokens that a task holds back for later batches; beyond these, it cuts documents to fill windows.
_HELD_BACK = 1 << 22
#: A stretch of a document: its id, where the stretch starts, its token ids and the tokens of the whole document.
Piece = tuple[int, int, bytes, int]
_PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def combinations() -> np.ndarray:
    """One column per combination: how many pieces of each length class fill a window.

    Shallow ones only: one class repeated, or two classes each repeated.
    """
    found = []
    for a in range(1, CLASSES + 1):
        for times in range(1, CLASSES // a + 1):
            rest = CLASSES - a * times
            column = np.zeros(CLASSES)
            column[a - 1] = times
            if not rest:
                found.append(column)
            for b in range(a + 1, rest + 1):
                if rest % b == 0:
                    both = column.copy()
                    both[b - 1] = rest // b
                    found.append(both)
    return np.array(found).T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 400) -> np.ndarray:
    """x >= 0 that brings ``a @ x`` near ``b``, by accelerated projected gradient steps."""
    step = 1 / np.linalg.norm(a, 2) ** 2
    x = y = np.zeros(a.shape[1])
    momentum = 1.0
    for _ in range(rounds):
        new = np.maximum(0, y - step * (a.T @ (a @ y - b)))
        after = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        y = new + (momentum - 1) / after * (new - x)
        x, momentum = new, after
    return x


def repeat_rates(remainders: dict[int, int]) -> np.ndarray:
    """How often each combination is to be filled per document, for the corpus's number of remainders in each length class."""
    total = sum(remainders.values())
    counts = np.array([remainders.get(c + 1, 0) for c in range(CLASSES)], float)
    return non_negative_least_squares(combinations(), counts / max(total, 1))


class Packer:
    """Packs the documents that one task reads, by the combinations that suit the whole corpus.

    Whole windows are cut off long documents first. The remainders wait on a
    shelf for their length class. With every batch the task may fill its share
    of each combination; fractions carry over, and they start at random so that
    small tasks together fill as many as one large task would. A class is as
    long as its longest member, so windows filled this way have a little room
    left: it goes to waiting documents, whole ones if they fit.
    """

    def __init__(self, rates: np.ndarray, window: int, seed: int) -> None:
        self._rates, self._window = rates, window
        self._due = np.random.default_rng(seed).random(len(rates)) * (rates > 0)
        self._needed = [[(c, int(column[c])) for c in np.flatnonzero(column)] for column in combinations().T]
        self._shelves: list[list[Piece]] = [[] for _ in range(CLASSES)]
        self._waiting = 0

    def _shelve(self, piece: Piece) -> None:
        tokens = len(piece[2]) // 4
        if tokens:
            self._shelves[-(-tokens * CLASSES // self._window) - 1].append(piece)
            self._waiting += tokens

    def _take(self, shelf: int) -> Piece:
        piece = self._shelves[shelf].pop()
        self._waiting -= len(piece[2]) // 4
        return piece

    def _filler(self, room: int) -> Piece:
        """The longest waiting piece that surely fits into ``room`` tokens, else the start of the longest of all."""
        filled = [c for c in range(CLASSES) if self._shelves[c]]
        fitting = [c for c in filled if (c + 1) * self._window <= room * CLASSES]
        doc, start, ids, tokens = self._take(fitting[-1] if fitting else filled[-1])
        self._shelve((doc, start + room, ids[4 * room :], tokens))
        return doc, start, ids[: 4 * room], tokens

    def _combined(self, most: np.ndarray) -> list[list[Piece]]:
        """Windows for as many of each combination as ``most`` allows and the shelves hold."""
        windows = []
        for k in np.argsort(-most, kind="stable")[: np.count_nonzero(most >= 1)].tolist():
            times = min(int(most[k]), *(len(self._shelves[c]) // n for c, n in self._needed[k]))
            windows += [[self._take(c) for c, n in self._needed[k] for _ in range(n)] for _ in range(times)]
            self._due[k] -= times
        return windows

    def _full(self, windows: list[list[Piece]]) -> Iterator[list[Piece]]:
        """``windows`` without any room left. Where nothing waits any more, some are taken apart to fill the others."""
        while windows:
            pieces = windows.pop()
            room = self._window - sum(len(ids) // 4 for _, _, ids, _ in pieces)
            while room and (self._waiting or windows):
                if not self._waiting:
                    for piece in windows.pop():
                        self._shelve(piece)
                pieces.append(self._filler(room))
                room -= len(pieces[-1][2]) // 4
            if room:
                for piece in pieces:
                    self._shelve(piece)
            else:
                yield pieces

    def add(self, documents: Iterable[tuple[int, bytes]]) -> Iterator[list[Piece]]:
        """Take in a batch of (id, token ids); full windows come out."""
        for doc, ids in documents:
            tokens, whole = len(ids) // 4, len(ids) // 4 // self._window * self._window
            for start in range(0, whole, self._window):
                yield [(doc, start, ids[4 * start : 4 * (start + self._window)], tokens)]
            self._shelve((doc, whole, ids[4 * whole :], tokens))
            self._due += self._rates
        yield from self._full(self._combined(self._due))
        while self._waiting > _HELD_BACK:
            yield from self._full([[]])

    def finish(self) -> Iterator[list[Piece]]:
        """All that still waits: by any combination of the solution, then cut; the last sequences are as long as powers of two."""
        yield from self._full(self._combined(1e9 * self._rates))
        while self._waiting:
            pieces, room = [], min(self._window, 1 << (self._waiting.bit_length() - 1))
            while room:
                pieces.append(self._filler(room))
                room -= len(pieces[-1][2]) // 4
            yield pieces


def _rows(sequences: Iterable[list[Piece]], first_id: int) -> pa.RecordBatch:
    rows = [(*piece, first_id + s) for s, pieces in enumerate(sequences) for piece in pieces]
    doc, start, ids, tokens, sequence = zip(*rows, strict=True) if rows else ([],) * 5
    length, sequence = np.array([len(x) // 4 for x in ids], np.int64), np.array(sequence, np.int64)
    filled = np.cumsum(length) - length
    offset = filled - filled[np.searchsorted(sequence, sequence)] if rows else filled
    columns = [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(length), pa.array(ids, pa.binary()), pa.array(tokens, pa.int64())]
    return pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)], names=[c.split()[0] for c in _PACKED.split(", ")])


def pack(docs: DataFrame, vocabulary: str, window: int = 4096, end_id: int = 2, remembered: int = CACHED_WORDS) -> DataFrame:
    """Pieces of all documents of ``docs`` (doc_id, text), packed into sequences of at most ``window`` tokens.

    Returns (doc_id, start, length, ids, doc_tokens, sequence_id, offset):
    ``ids`` are the piece's token ids as little-endian unsigned 32-bit integers,
    ``start`` is its place in the document, ``offset`` its place in the sequence.
    Each document ends with ``end_id``; null texts count as empty, repeated rows
    are packed each, other columns are ignored. Token ids are written once; the
    lengths of all documents decide which combinations fill windows, and each
    task packs the documents it reads, so nothing is shuffled or gathered.
    ``window`` is a power of two, ``CLASSES`` or more. ``remembered`` is the number of words whose ids a
    process keeps; fewer take less memory and more time.
    """
    end = end_id.to_bytes(4, "little")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x + end for x in word_ids(vocabulary, remembered).encode(batch.column(1))]
            tokens = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens, pa.array(ids, pa.binary())], names=["doc_id", "tokens", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    coded = stored(texts.mapInArrow(encoded, "doc_id long, tokens long, ids binary"), "token-ids", compression="zstd")
    length_class = F.ceil(F.col("tokens") % window * CLASSES / window)
    rates = repeat_rates({row["c"]: row["count"] for row in coded.groupBy(length_class.alias("c")).count().collect() if row["c"]})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids.cache_clear()  # a worker that has encoded texts before still holds their words
        task = TaskContext.get().partitionId()
        packer, next_id = Packer(rates, window, task), task << 33
        for batch in batches:
            sequences = list(packer.add(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)))
            yield _rows(sequences, next_id)
            next_id += len(sequences)
        yield _rows(packer.finish(), next_id)

    return coded.select("doc_id", "ids").mapInArrow(packed, _PACKED)
