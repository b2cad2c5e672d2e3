"""Token ids of whole texts with the word-piece tokenizer of a vocabulary file."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words that a process remembers; twice as many at most.
CACHED_WORDS = 600_000
_TEXTS_AT_ONCE = 1024
#: Special tokens begin so. They are matched before the tokenizer lowers the case, so only their exact spelling counts.
_SPECIAL = "<|"


class WordIds:
    """Encodes batches of texts by their distinct words.

    The vocabulary drops white space and never joins across it, so a text's ids
    are those of its words in order. Each distinct word is encoded once and
    kept: the last ``remembered`` or so and, until these are as many again,
    those before them.
    """

    def __init__(self, path: str, remembered: int = CACHED_WORDS) -> None:
        self._remembered = remembered
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode new words. A stop or comma after a letter is a token of its own, so the word before it is kept once.

        The tokenizer sees lower-case words, and a few capitals become a letter and a mark.
        """
        known = self._known
        ended = [w for w in words if w[-1] in ".," and w[-2:-1].lower()[-1:].isalpha()]
        new = list({w for w in [*words, ".", ","] if w not in known}.difference(ended).union(w[:-1] for w in ended if w[:-1] not in known))
        for word, coded in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[word] = array("I", coded.ids).tobytes()
        for word in ended:
            known[word] = known[word[:-1]] + known[word[-1]]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers; null reads as empty."""
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            part = texts.slice(at, _TEXTS_AT_ONCE).fill_null("")
            split = pc.ascii_split_whitespace(part)
            words = pc.ascii_lower(split.flatten())
            if pc.any(pc.match_substring(part, _SPECIAL)).as_py():
                words = pc.if_else(pc.match_substring(words, _SPECIAL), split.flatten(), words)
            words = words.dictionary_encode()
            distinct = words.dictionary.to_pylist()
            if len(self._known) > self._remembered:
                self._known, self._older = {"": b""}, self._known
            new = [word for word in distinct if word not in self._known]
            self._known.update((word, self._older[word]) for word in new if word in self._older)
            if new := [word for word in new if word not in self._known]:
                self._learn(new)
            coded = [self._known[word] for word in distinct]
            table = np.frombuffer(b"".join(coded), "<u4")
            sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
            which = words.indices.to_numpy()
            lengths = sizes[which]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
            ids = memoryview(table[np.repeat(shift, lengths) + np.arange(ends[-1])].tobytes())
            bounds = 4 * ends[np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())])]
            yield from (bytes(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))


@lru_cache(maxsize=2)
def word_ids(path: str, remembered: int = CACHED_WORDS) -> WordIds:
    """The process's encoder for the vocabulary file ``path``."""
    return WordIds(path, remembered)


def vocabulary(name: str) -> str:
    """The vocabulary file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_vocabulary() -> str:
    """The word-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return vocabulary("word_bpe_49k.json")
