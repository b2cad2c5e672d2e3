"""Token counts against the tokenizer's own."""

import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from marketlane.llm import jobs, token_counts
from marketlane.llm.tokens import vocabulary
from tests.llm.corpus import documents, odd_texts, prose

#: Pieces that join into odd runs of white space, contractions and special tokens.
PIECES = [" ", "  ", "\n", "\t", "a", "b's", "Zx", "1", "23", ".", ",", "!?", "é", "字", " ", "　", "\x1c", "\x85", "'", "'ll", "<|endoftext|>", "<|", "İ", "²", "\r\n", "\x0b"]


def library():
    return Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))


def test_random_texts_count_as_the_library_does():
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 16))) for _ in range(20_000)]
    expected = [len(x) for x in library().encode_batch(texts, add_special_tokens=False)]
    counter = token_counts.TokenCounter(vocabulary("byte_bpe_50k.json"))
    assert counter.count(pa.array(texts)).tolist() == expected
    parts = [sum(len(library_part) for library_part in library().encode_batch(list(token_counts.safe_parts(t, 4)), add_special_tokens=False)) for t in texts[:300]]
    assert parts == expected[:300]


def test_remembered_words_give_way_to_new_ones(monkeypatch):
    monkeypatch.setattr(token_counts, "_KNOWN_WORDS", 50)
    counter = token_counts.TokenCounter(vocabulary("byte_bpe_50k.json"))
    texts = [prose("en", 60, i % 7) for i in range(40)]
    got = [int(counter.count(pa.array([t]))[0]) for t in texts]
    assert got == [len(x) for x in library().encode_batch(texts, add_special_tokens=False)]


def test_documents_with_odd_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_counts, "_BYTES_AT_ONCE", 5000)  # long texts are then cut
    rows = [*odd_texts(), (90, "x" * 20_000), (91, "one  <|endoftext|> \n\n\n two   "), (92, "<|endoftext|>")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in jobs.document_token_counts(spark, str(tmp_path)).collect())
    counts = [len(x) for x in library().encode_batch([t or "" for _, t in rows], add_special_tokens=False)]
    assert got == sorted((i, len((t or "").encode()), n, n > 512) for (i, t), n in zip(rows, counts))


def test_sample_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    counts = [len(x) for x in library().encode_batch([r.text or "" for r in rows], add_special_tokens=False)]
    assert {r.doc_id: r.n_tokens for r in jobs.document_token_counts(spark, folder).collect()} == {r.doc_id: n for r, n in zip(rows, counts)}
