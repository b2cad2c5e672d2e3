"""Whitening and hard negatives against plain versions, with odd rows."""

import math
import os

import numpy as np
import pytest

from marketlane.llm import hard_negatives, jobs, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, score double, part string, whitened int"


def embeddings(rows=400, size=12, seed=3):
    """Made-up vectors: copies, ties, zeros and unusable rows among ordinary ones."""
    rng = np.random.default_rng(seed)
    mixed = rng.normal(size=(rows, size)) @ rng.normal(size=(size, size)) / 4
    out = [(i, v.astype(np.float32).tolist(), int(rng.integers(0, 4))) for i, v in enumerate(mixed)]
    out += [(rows + i, out[50][1], i % 3) for i in range(40)]
    odd = [None, [None] * size, [math.nan, *[0.5] * (size - 1)], [math.inf, *[0.5] * (size - 1)], [0.0] * size]
    out += [(rows + 50 + i, v, 1) for i, v in enumerate(odd)] + [(rows + 70, out[0][1], None)]
    return [(*row, 0.5, "x", 1) for row in out]


def usable(rows):
    return [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]


@pytest.fixture()
def tables(spark, tmp_path):
    def write(rows):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
        return str(tmp_path)

    return write


def check_whitening(got, rows):
    x = np.array([[math.floor(64 * float(c)) + 1_000_000 for c in r[1]] for r in rows])
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    k = min(32, x.shape[1])
    assert len(got) == n * k
    by_row = {(r.vec_id, r.component): r for r in got}
    expected = centred @ vectors[:, :k] / np.sqrt(values[:k])
    for c in range(k):
        sign = np.sign(sum(by_row[r[0], c + 1].whitened * e for r, e in zip(rows, expected[:, c])))
        for r, e in zip(rows, expected[:, c]):
            assert by_row[r[0], c + 1].whitened == pytest.approx(sign * e, abs=1e-6)
    for r, row in zip(rows, x.tolist()):
        one = by_row[r[0], 1]
        assert one.deviation == sum((n * a - int(s)) ** 2 for a, s in zip(row, sums))
        assert one.n == n and one.identity_error < 1e-9
        assert one.explained == pytest.approx(values[0] / values.sum(), rel=1e-9)


def test_whitened_vectors_equal_an_eigendecomposition(spark, tables):
    rows = embeddings()
    check_whitening(jobs.embedding_whitening(spark, tables(rows)).collect(), usable(rows))


def test_whitened_sample_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    check_whitening(jobs.embedding_whitening(spark, folder).collect(), usable(rows))


def test_whitening_of_flat_and_missing_vectors(spark, tables):
    same = [(i, [1.0, float(i % 2)], 0, 0.5, "x", 1) for i in range(6)]
    got = jobs.embedding_whitening(spark, tables(same)).collect()
    assert {(r.component, round(abs(r.whitened), 9)) for r in got} == {(1, 1.0)}  # the first entry never varies
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0]), (3, None), (4, []), (5, [2.0, 5.0])], "id long, v array<double>")
    model = whitening.fit(vectors, "v")
    assert model.rows == 2
    assert {r.id: r.w is None for r in whitening.whiten(vectors, "v", model, ["id"], "w").collect()} == {1: False, 2: True, 3: True, 4: True, 5: False}


def test_whitening_an_empty_table(spark, tables):
    assert jobs.embedding_whitening(spark, tables([])).collect() == []


def test_factor_of_a_matrix_without_full_rank():
    rng = np.random.default_rng(0)
    thin = rng.normal(size=(40, 9))
    scatter = thin @ thin.T
    factor = whitening.pivoted_cholesky(scatter)
    turned = whitening.orthogonal_columns(factor)
    assert factor.shape == (40, 9)
    assert np.allclose(turned @ turned.T, scatter)
    assert np.allclose(np.sort((turned**2).sum(0)), np.linalg.eigvalsh(scatter)[-9:])


def plain_negatives(rows, step):
    """Every pair compared."""
    items = []
    for i, vector, label, *_ in usable(rows):
        if label is not None:
            items.append((i, (label + 1) % 10 if i % 7 == 0 else label, np.array([math.floor(256 * float(x)) for x in vector])))
    out = set()
    for i, label, vector in items:
        if i % step:
            continue
        scored = sorted((-int(vector @ other), j, kind) for j, kind, other in items if j != i)
        for score, j, _ in [x for x in scored if x[2] == label][:5]:
            hard = [(-s, k) for s, k, kind in scored if kind != label and 50 * -score <= 100 * -s <= 95 * -score][:3]
            out |= {(i, j, rank + 1, k, -score, s) for rank, (s, k) in enumerate(hard)}
    return out


def test_hard_negatives_equal_comparing_all(spark, tables, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST_BLOCK", 100)  # several blocks
    rows = embeddings()
    got = [tuple(r) for r in jobs.embedding_hard_negatives(spark, tables(rows + rows[:30])).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, 50)


def test_hard_negatives_of_the_sample_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert {tuple(r) for r in jobs.embedding_hard_negatives(spark, folder).collect()} == plain_negatives(rows, 50)


def test_hard_negatives_of_large_components_and_uneven_vectors(spark):
    rows = [(0, 1, [9000, 1, 7]), (1, 1, [9000, 2]), (2, 2, [8000, 5, 1]), (3, 2, [8000, 5, 2]), (4, 2, None), (5, 2, [1 << 40, 0, 0]), (6, None, [8000, 1, 1])]
    got = hard_negatives.mine(spark.createDataFrame(rows, "id long, label int, vector array<long>"), rows_are_zero()).collect()
    assert [(r.positive_id, r.rank, r.negative_id, r.negative_score) for r in got] == [(1, 1, 3, 72_000_019), (1, 2, 2, 72_000_012)]


def rows_are_zero():
    from pyspark.sql import functions as F

    return F.col("id") == 0


def test_hard_negatives_of_an_empty_table(spark, tables):
    assert jobs.embedding_hard_negatives(spark, tables([])).collect() == []
