"""Shingle joins and vector search against comparing every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlane.llm import shingle_join, vector_search
from tests.llm import corpus


@pytest.mark.parametrize(("words", "threshold"), [(3, 0.9), (5, 0.8)])
def test_links_match_all_pairs(spark, words, threshold):
    rows = corpus.odd_texts()
    base = corpus.prose("fr", 120, 5).split()
    for i in range(40):  # a chain of small changes: its ends are alike only through the others
        base[(7 * i) % 120] = f"new{i}"
        rows.append((300 + i, " ".join(base)))
    rows += [(400 + i, corpus.prose("en", 60, 1000) + " " + corpus.prose("en", 60, i)) for i in range(20)]  # a shared passage
    found = shingle_join.link_documents(corpus.documents(spark, rows), words, threshold).collect()
    expected = corpus.components(rows, words, threshold)
    assert len(found) == len(rows) and {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


@pytest.mark.parametrize(("common", "only_a", "only_b"), [(5, 0, 1), (9, 1, 1), (12, 0, 3), (32, 4, 4)])
def test_small_linked_sets_always_meet(common, only_a, only_b):
    rng = np.random.default_rng(0)
    pairs = rng.integers(0, 2**64, (20_000, common + only_a + only_b), np.uint64)
    sets = [np.sort(s) for p in pairs for s in (p[: common + only_a], np.concatenate([p[:common], p[common + only_a :]]))]
    owner, hashes = shingle_join.segment_hashes(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]), 0.8)
    found = np.unique(np.stack([hashes, owner.astype(np.uint64)]), axis=1)
    met = (found[0, 1:] == found[0, :-1]) & (found[1, 1:] // 2 == found[1, :-1] // 2)
    assert len(np.unique(found[1, 1:][met] // 2)) == len(pairs)


def test_links_between_groups_join_them():
    base = np.arange(40, dtype=np.uint64)
    sets = [base, base[1:], base[:-1], base + np.uint64(100), base[1:] + np.uint64(100)]
    part = shingle_join.search_links(sets, np.array([7, 7, 8, 9, 9]), 0.8)
    assert part[0] == part[1] == part[2] != part[3] == part[4]


@pytest.mark.parametrize("listed", [0, 1000])
def test_groups_cut_into_blocks_keep_their_links(spark, monkeypatch, listed):
    monkeypatch.setattr(shingle_join, "_BLOCK", 300)
    monkeypatch.setattr(shingle_join, "_LISTED_GROUPS", listed)
    words = corpus.prose("en", 100, 3).split()
    rows = [(i, " ".join(words[:i] + ["other"] + words[i + 1 :])) for i in range(30)]
    found = shingle_join.link_documents(corpus.documents(spark, rows), 3, 0.9).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == corpus.components(rows, 3, 0.9)


def test_nearest_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 800)] + 0.4 * rng.normal(size=(800, 16))).astype(np.float32)
    vectors[100:140] = vectors[100]  # many equal ones: ties go to the smaller id
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1050, [0.0] * 16, "x"), (1100, [float("nan")] * 16, "x"), (1150, [1.0, None] * 8, "x"), (None, [1.0] * 16, "x"), (3, rows[3][1], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0, 5).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 800, 50):
        near = unit @ unit[q]
        near[q] = -2
        best = np.lexsort((np.arange(800), -np.round(near, 12)))[:5]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, *_ in mine] == [1, 2, 3, 4, 5] and all(s == pytest.approx(near[i], abs=1e-12) for _, i, s in mine)
        hits += len({i for _, i, _ in mine} & set(best.tolist()))
        if q == 100:
            assert [i for _, i, _ in mine] == [101, 102, 103, 104, 105]
    assert len(found) == 80 and hits >= 72


def test_repeated_rows_take_no_neighbour_away(spark):
    rows = [(i, [1.0, 2.0, 0.5]) for i in range(8)] * 7 + [(100 + i, [0.1 * i, 1.0, 2.0]) for i in range(20)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 3, 7).collect()
    assert sorted(r.vec_id for r in found) == [0, 1, 2, 4, 5, 6, 7]


def test_empty_tables_give_empty_results(spark):
    assert shingle_join.link_documents(corpus.documents(spark, [])).count() == 0
    assert vector_search.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
