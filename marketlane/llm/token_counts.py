"""Token counts of whole texts, encoded in batches of even size without keeping any ids."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: UTF-8 bytes of the texts handled at once, and characters handed to the tokenizer at once.
_BYTES_AT_ONCE = 1 << 22
_CHARACTERS_AT_ONCE = 1 << 17
#: Words whose counts a process remembers: those of late and, until as many new ones have come, those before.
_KNOWN_WORDS = 500_000
_SPACE = r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\p{Z}]"
#: White space inside or at the end of a run of it, where a cut could change the tokens. Special tokens end a run.
_UNSAFE_SPACE = rf"{_SPACE}[ \n](?:{_SPACE}|<\||\z)"
#: Between a word and the white space after it. Tokens never cross this place.
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
#: What may not stand beside a line feed without changing how that is encoded.
_NOT_PLAIN = re.compile(r"\s|<\|")


def safe_parts(text: str, size: int) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only where tokens end; a longer word stays whole."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class TokenCounter:
    """Counts what a byte-level tokenizer gives for whole texts.

    Such a tokenizer starts a new token at the white space after a word, so a
    text's count is the sum of its words' counts, each word with the space or
    line feed before it. Words come back often and are encoded once.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._line_feed = self._tokenizer.encode("\n", add_special_tokens=False).ids
        self._known: dict[str, int] = {}
        self._older: dict[str, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        """Tokens of each text, encoded one by one in batches that hold about the same number of characters."""
        encode = lambda batch: map(len, self._tokenizer.encode_batch_fast(batch, add_special_tokens=False))
        return [count for batch in _even_lists(texts) for count in encode(batch)]

    def _encoded_lines(self, words: list[str]) -> list[int]:
        """Tokens of each word, encoded as the lines of one text; words are not empty and hold no white space but a first space."""
        counts: list[int] = []
        for batch in _even_lists(words):
            ids = np.array(self._tokenizer.encode_batch_fast(["\n".join(batch)], add_special_tokens=False)[0].ids)
            ends = np.flatnonzero(ids == self._line_feed[0])
            counts += (np.diff(ends, prepend=-1, append=len(ids)) - 1).tolist()
        return counts

    def _learn(self, words: set[str]) -> None:
        """Remember the tokens of each word together with the space before it, or with the line feed that it begins with."""
        if len(self._known) > _KNOWN_WORDS:
            self._known, self._older = {}, self._known
        new = [w for w in words if w not in self._known]
        self._known.update((w, self._older[w]) for w in new if w in self._older)
        new = [w for w in new if w not in self._older]
        plain = [w for w in new if w.strip("\n") and len(self._line_feed) == 1 and not _NOT_PLAIN.search(w, w[0] == "\n")]
        counts = self._encoded_lines([w[1:] if w[0] == "\n" else " " + w for w in plain])
        self._known.update((w, n + (w[0] == "\n")) for w, n in zip(plain, counts, strict=True))
        others = [w for w in new if w not in self._known]
        self._known.update(zip(others, self._encoded([w if w[:1] == "\n" else " " + w for w in others]), strict=True))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; the texts together should be of moderate size."""
        unsafe = np.flatnonzero(pc.match_substring_regex(texts, _UNSAFE_SPACE).to_numpy(zero_copy_only=False))
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        words = split.flatten().dictionary_encode()
        if not len(words):
            return np.zeros(len(texts), np.int64)
        distinct = words.dictionary.to_pylist()
        # A stop or comma right after a letter is a token of its own, so such words are learned without it.
        bare = [w[:-1] if w[-1:] in (".", ",") and w[-2:-1].isalpha() else w for w in distinct]
        self._learn(set(bare))
        known = self._known
        tokens = np.fromiter((known[b] + (len(b) < len(w)) for b, w in zip(bare, distinct, strict=True)), np.int64, len(bare))
        ends = np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())])
        running = np.concatenate([[0], np.cumsum(tokens[words.indices.to_numpy()])])
        first = words.take(pa.array(ends[:-1])).cast(pa.string()).to_pylist()  # no space before these
        counts = running[ends[1:]] - running[ends[:-1] + 1] + np.array(self._encoded(first))
        for i in unsafe.tolist():
            counts[i] = sum(self._encoded(list(safe_parts(texts[i].as_py(), 4096))))
        return counts


def _even_lists(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in lists of about ``_CHARACTERS_AT_ONCE`` characters."""
    group = np.cumsum([len(text) + 8 for text in texts]) // _CHARACTERS_AT_ONCE
    cuts = (np.flatnonzero(np.diff(group)) + 1).tolist()
    yield from (texts[a:b] for a, b in pairwise([0, *cuts, len(texts)]) if a < b)


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    """The process's counter for the vocabulary file ``path``."""
    return TokenCounter(path)


def _even_batches(texts: pa.Array, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """(text numbers, texts) of about ``_BYTES_AT_ONCE`` each; a longer text comes in parts that share its number."""
    group = (np.cumsum(sizes) - sizes) // _BYTES_AT_ONCE
    for which in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
        short = which[sizes[which] <= _BYTES_AT_ONCE]
        if len(short):
            yield short, texts.take(pa.array(short))
        for i in which[sizes[which] > _BYTES_AT_ONCE].tolist():
            for part in safe_parts(texts[i].as_py(), _BYTES_AT_ONCE):
                yield np.array([i]), pa.array([part])


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """``(key, n_bytes, n_tokens)`` of every row of ``docs``: the size of its whole ``text`` in UTF-8 and in tokens.

    ``vocabulary`` is the file of a byte-level BPE tokenizer. Special tokens
    inside texts count as one; none are added. Null and empty texts have 0
    tokens, repeated rows are counted each, and other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
            tokens = np.zeros(len(texts), np.int64)
            for which, part in _even_batches(texts, sizes) if len(texts) else ():
                tokens[which] += counter.count(part)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(tokens)], names=[key, "n_bytes", "n_tokens"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long"
    return docs.select(key, "text").mapInArrow(count, schema)
