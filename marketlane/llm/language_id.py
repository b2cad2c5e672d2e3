"""Language identification with a byte convolutional network trained in numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.llm.textbatch import labelled_sample, text_bytes

UNKNOWN = "und"
WIDTHS = (2, 3, 4)
WINDOW = 256
_CHUNK = 64
#: Bytes as the network sees them: A-Z as a-z, digits as 0, white space as a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[48:58] = 48
_FOLD[9:14] = 32
_LETTERS = np.isin(np.arange(256), [32, *range(97, 123), *range(128, 256)])
#: A text with a smaller share of common letter sequences than this is in none of the languages learned.
LEAST_FAMILIAR = 0.6


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and text numbers of the windows that cover every byte of every text."""
    lengths = np.diff(offsets)
    count = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), count)
    order = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    starts = offsets[owner] + order * WINDOW
    return starts, np.minimum(WINDOW, offsets[owner + 1] - starts), owner


def _cut(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Windows as rows of ``WINDOW`` folded bytes, filled up with spaces."""
    at = np.arange(WINDOW)
    rows = _FOLD[data[np.minimum(starts[:, None] + at, len(data) - 1)]]
    rows[at >= lengths[:, None]] = 32
    return rows


def _triples(rows: np.ndarray) -> np.ndarray:
    """Each three neighbouring bytes of a row as one number."""
    rows = rows.astype(np.int32)
    return rows[:, :-2] << 16 | rows[:, 1:-1] << 8 | rows[:, 2:]


def _common_triples(rows: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Byte triples that occur in a fiftieth or more of the texts; ``owner`` is the text of each window."""
    in_text = np.unique(_triples(rows) + (owner[:, None].astype(np.int64) << 24))
    triples, texts = np.unique(in_text & 0xFFFFFF, return_counts=True)
    return triples[50 * texts >= len(np.unique(owner))]


@dataclass
class ByteNetwork:
    """One filter bank per width over one-hot bytes, max pooling over the window, then softmax.

    ``banks[i][j]`` holds what byte b at offset j adds to each filter of width
    ``WIDTHS[i]``, so a convolution is a sum of table rows. The network always
    names one of its labels; ``common``, the byte triples usual in any of the
    languages, tells the texts that are in none of them.
    """

    labels: list[str]
    banks: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray
    common: np.ndarray

    def __post_init__(self) -> None:
        self._pairs = self._kinds = None

    def familiar(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Share of each text's triples of letters and spaces that are common; 0 without any."""
        if self._kinds is None:  # 0 for triples that do not count, 1 for rare and 2 for common ones
            self._kinds = (_LETTERS[:, None, None] & _LETTERS[:, None] & _LETTERS).astype(np.uint8).ravel()
            self._kinds[self.common] *= 2
        starts, lengths, owner = _windows(data, offsets)
        counted, common = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for at in range(0, len(starts), _CHUNK):
            part = slice(at, at + _CHUNK)
            kinds = self._kinds.take(_triples(_cut(data, starts[part], lengths[part])))
            kinds[np.arange(WINDOW - 2) >= lengths[part, None]] = 0
            np.add.at(counted, owner[part], (kinds > 0).sum(1))
            np.add.at(common, owner[part], (kinds == 2).sum(1))
        return common / np.maximum(counted, 1)

    def _pooled(self, rows: np.ndarray) -> np.ndarray:
        """Filter maxima of each window; neighbouring bytes share one look-up in a table of byte pairs."""
        if self._pairs is None:
            pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(65536, -1)
            two, three, four = self.banks
            self._pairs = pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1]), pair(four[2], four[3])
        rows = np.ascontiguousarray(rows.T)  # positions first: the maximum then runs over whole rows of memory
        pairs = rows[:-1].astype(np.intp) * 256 + rows[1:]
        two, three, four_a, four_b = self._pairs
        third = three.take(pairs[:-1], 0)
        third += self.banks[1][2].take(rows[2:], 0)
        fourth = four_a.take(pairs[:-2], 0)
        fourth += four_b.take(pairs[2:], 0)
        return np.maximum(np.hstack([two.take(pairs, 0).max(0), third.max(0), fourth.max(0)]), 0)

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean of the windows' label probabilities, weighted by their bytes; zeros for an empty text."""
        starts, lengths, owner = _windows(data, offsets)
        total = np.zeros((len(offsets) - 1, len(self.labels)))
        for at in range(0, len(starts), _CHUNK):
            part = slice(at, at + _CHUNK)
            scores = _softmax(self._pooled(_cut(data, starts[part], lengths[part])) @ self.dense + self.bias)
            np.add.at(total, owner[part], scores * lengths[part, None])
        return total / np.maximum(np.diff(offsets), 1)[:, None]


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(examples: Sequence[tuple[str, str]], filters: int = 8, steps: int = 900, batch: int = 64) -> ByteNetwork | None:
    """A network fitted to (text, label) pairs with Adam; None without examples.

    Every label is drawn equally often, so rare languages are learned as well.
    """
    examples = [(text, label) for text, label in examples if text]
    if not examples:
        return None
    labels = sorted({label for _, label in examples})
    rng = np.random.default_rng(0)
    data, offsets = text_bytes(pa.array([text for text, _ in examples]))
    starts, lengths, owner = _windows(data, offsets)
    rows = _cut(data, starts, lengths)
    target = np.searchsorted(labels, [label for _, label in examples])[owner]
    of_label = [np.flatnonzero(target == k) for k in range(len(labels))]

    size = filters * len(WIDTHS)
    banks = [rng.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
    dense, bias = rng.normal(0, 0.1, (size, len(labels))).astype(np.float32), np.zeros(len(labels), np.float32)
    weights = [*banks, dense, bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = np.array([rng.choice(of_label[k]) for k in rng.integers(0, len(labels), batch)])
        x, y = rows[chosen], target[chosen]
        across = np.ascontiguousarray(x.T)
        peaks, pooled = [], []
        for w, bank in zip(WIDTHS, banks, strict=True):
            out = sum(bank[j].take(across[j : WINDOW - w + 1 + j], 0) for j in range(w))
            peaks.append(out.argmax(0))
            pooled.append(out.max(0))
        hidden = np.hstack(pooled)
        active = np.maximum(hidden, 0)
        error = _softmax(active @ dense + bias)
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ dense.T) * (hidden > 0)
        grads = []
        for i, w in enumerate(WIDTHS):
            grad, part = np.zeros_like(banks[i]), back[:, i * filters : (i + 1) * filters]
            for j in range(w):
                seen = np.take_along_axis(x, peaks[i] + j, 1)
                np.add.at(grad[j], (seen, np.arange(filters)), part)
            grads.append(grad)
        grads += [active.T @ error, error.sum(0)]
        for weight, grad, mean, square in zip(weights, grads, means, squares, strict=True):
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            weight -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    common = np.unique(np.concatenate([_common_triples(rows[of], owner[of]) for of in of_label]))
    return ByteNetwork(labels, banks, dense, bias, common)


def fit(docs: DataFrame, learn_from: Column, per_language: int = 500) -> ByteNetwork | None:
    """Train on the whole texts of at most ``2 * per_language`` documents a language among the rows where ``learn_from`` holds."""
    rows = docs.filter(learn_from & F.col("text").isNotNull()).select(F.col("doc_id").alias("key"), F.col("lang").alias("label"), "text")
    return train([(row["text"], row["label"]) for row in labelled_sample(rows, per_language).collect()])


def identify(docs: DataFrame, model: ByteNetwork | None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``lang_pred``, ``score`` and ``familiar`` for every row of ``docs``.

    Whole texts are read, in windows. A text that is null or has no letter, and
    every text when there was nothing to learn from, gets ``und`` with score 0.
    ``familiar`` is the share of a text's letter sequences that are common in
    the languages learned: below ``LEAST_FAMILIAR`` it is probably in none of
    them. Repeated rows are answered each; other columns are ignored.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_has_letter")
    sent = list(dict.fromkeys([*keep, "text"]))
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, known = batch.column(sent.index("text")), batch.column(len(sent)).to_numpy(zero_copy_only=False)
            if model is None or not len(texts):
                names, scores, familiar = np.full(len(texts), UNKNOWN), np.zeros(len(texts)), np.zeros(len(texts))
            else:
                chances, familiar = model.probabilities(*text_bytes(texts)), model.familiar(*text_bytes(texts))
                names = np.where(known, np.array(model.labels)[chances.argmax(1)], UNKNOWN)
                scores = np.where(known, chances.max(1).clip(0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(names.tolist(), pa.string()), pa.array(scores), pa.array(familiar)],
                names=[*keep, "lang_pred", "score", "familiar"],
            )

    return docs.select(*sent, has_letter).mapInArrow(predict, f"{schema}, lang_pred string, score double, familiar double")
