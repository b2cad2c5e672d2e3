"""Token blocks, files and packing: exact round trips against the tokenizer run on whole texts."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlane.llm import packing, token_blocks, token_files, tokens
from marketlane.llm.tokens import default_vocabulary, word_ids
from marketlane.session import scratch_path
from tests.llm import corpus


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 50), max_size=700), st.integers(0, 700), st.integers(0, 700))
@settings(max_examples=60, deadline=None)
def test_blocks_give_back_any_range(ids, start, stop):
    ids = np.array(ids, np.uint32)
    coded = token_blocks.encode(ids)
    assert (token_blocks.decode(coded) == ids).all()
    assert (token_blocks.decode(coded, start, stop) == ids[start:stop]).all()


def _ids(text, end):
    whole = Tokenizer.from_file(default_vocabulary()).encode(text or "", add_special_tokens=False).ids
    return np.array([*whole, end], "<u4").tobytes()


def test_special_tokens_count_only_in_their_exact_spelling():
    # Made up for the test.
    texts = ["A <|EndOfText|> B", "A <|endoftext|> B", "x<|ENDOFTEXT|>,Word <|StartOfText|>.", "Word<|endoftext|>WORD. <|", None, "Plain Words.", "BİRLİĞİ, İ. Ünİ, ẞ. ok,"]
    found = list(word_ids(default_vocabulary()).encode(pa.array(texts)))
    assert [ids + (2).to_bytes(4, "little") for ids in found] == [_ids(text, 2) for text in texts]


def test_files_hold_whole_texts_in_order(spark):
    rows = corpus.odd_texts()
    path = scratch_path(spark, "test-files")
    token_files.write_token_files(corpus.documents(spark, rows), path, default_vocabulary())
    found = sorted(token_files.document_checksums(token_files.read_token_files(spark, path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(i for i, _ in rows)
    at, texts = 0, dict(rows)
    for r in found:
        ids = _ids(texts[r.doc_id], 1)
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids) // 4, zlib.crc32(ids))
        at += r.n_tokens


def test_packing_places_every_token_once_with_little_padding(spark):
    rows = [r for r in dict(corpus.odd_texts()).items()]
    found = packing.pack(corpus.documents(spark, rows), default_vocabulary(), window=512).collect()
    texts, sequences, pieces = dict(rows), defaultdict(list), defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
    for i, text in texts.items():
        assert b"".join(ids for _, ids in sorted(pieces[i])) == _ids(text, 2)
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 512
    sizes = [sum(n for _, n in placed) for placed in sequences.values()]
    assert sum(512 - n for n in sizes if not corpus.is_power_of_two(n)) < 0.02 * sum(sizes)


def test_least_squares_solution_is_non_negative_and_close():
    columns = packing.combinations()
    wanted = columns @ np.random.default_rng(1).integers(0, 3, columns.shape[1])
    found = packing.non_negative_least_squares(columns, wanted)
    assert (found >= 0).all() and np.linalg.norm(columns @ found - wanted) == pytest.approx(0, abs=0.05 * np.linalg.norm(wanted))


@pytest.mark.parametrize("per_task", [200, 1000])
def test_small_tasks_pack_most_documents_uncut(per_task):
    sizes = np.maximum(1, np.random.default_rng(3).lognormal(5.5, 1.2, 4000).astype(int))
    classes = -(-(sizes % 4096) * packing.CLASSES // 4096)
    rates = packing.repeat_rates({c: int((classes == c).sum()) for c in range(1, packing.CLASSES + 1)})
    pieces = defaultdict(list)
    for task in range(0, len(sizes), per_task):
        packer = packing.Packer(rates, 4096, task)
        documents = [(i, bytes(4 * int(sizes[i]))) for i in range(task, task + per_task)]
        for sequence in [*packer.add(documents[:150]), *packer.add(documents[150:]), *packer.finish()]:
            held = sum(len(ids) // 4 for _, _, ids, _ in sequence)
            assert held == 4096 or corpus.is_power_of_two(held)
            for doc, start, ids, _ in sequence:
                pieces[doc].append((start, len(ids) // 4))
    assert all(sum(n for _, n in pieces[i]) == size for i, size in enumerate(sizes))
    assert sum(len(pieces[i]) == 1 for i in range(len(sizes))) > 0.85 * len(sizes)


def test_empty_tables_give_empty_results(spark):
    none = corpus.documents(spark, [])
    path = scratch_path(spark, "test-files")
    token_files.write_token_files(none, path, default_vocabulary())
    assert token_files.document_checksums(token_files.read_token_files(spark, path)).count() == 0
    assert packing.pack(none, default_vocabulary()).agg(F.count(F.lit(1))).first()[0] == 0


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens, "_TEXTS_AT_ONCE", 2)
    encoder = tokens.WordIds(default_vocabulary(), 40)
    texts = [corpus.prose("en", 30, i % 7) for i in range(40)]
    assert [ids + (2).to_bytes(4, "little") for ids in encoder.encode(pa.array(texts))] == [_ids(text, 2) for text in texts]
