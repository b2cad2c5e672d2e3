"""Uploads that share names with each other, decided as if one after another."""

import random

import pytest

from marketlane.operators import catalog


def _one_by_one(uploads):
    taken, accepted = set(), set()
    for upload, names in sorted(uploads.items()):
        if taken.isdisjoint(names):
            accepted.add(upload)
            taken |= names
    return accepted


def _decide(spark, uploads):
    rows = [(upload, name) for upload, names in uploads.items() for name in names]
    parsed = spark.createDataFrame(rows, "upload_id long, name string")
    intrinsic = spark.createDataFrame([(upload, None) for upload in uploads], "upload_id long, error string")
    return {r.upload_id for r in catalog._accepted_uploads(parsed, intrinsic).collect()}


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    # Made-up uploads, each with a name of the next.
    uploads = {i: {f"n{i}", f"n{i + 1}"} for i in range(50)}
    written = []
    keep = catalog.fixed
    monkeypatch.setattr(catalog, "fixed", lambda df: written.append(1) or keep(df))
    assert _decide(spark, uploads) == set(range(0, 50, 2))
    assert len(written) <= 6


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_many_slices_and_large_uploads(spark, monkeypatch, seed):
    # Made-up uploads; a few have more names than a slice may hold.
    monkeypatch.setattr(catalog, "SLICE_NAMES", 40)
    pick = random.Random(seed)
    uploads = {i: {f"n{pick.randrange(i, i + 60)}" for _ in range(80 if i % 31 == 7 else pick.randint(1, 5))} for i in range(120)}
    assert _decide(spark, uploads) == _one_by_one(uploads)
