"""Running sums and maxima over ranges, checked against a plain loop."""

import random

from pyspark.sql import functions as F

from marketlane.functions.ordering import in_ranges, previous_max, running, unranged, within_key_rank


def _rows():
    rng = random.Random(3)
    keys = ["busy"] * 3 + ["a", "b", None]
    return [(i, rng.choice(keys), rng.choice([None, rng.randrange(1000)])) for i in rng.sample(range(5000), 700)]


def test_running_values_carry_across_ranges(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    got = unranged(
        running(in_ranges(df, ["key", "seq"]), ["key"], ["seq"], sums={"total": F.col("v")}, maxima={"top": F.col("v")})
    )
    want = set()
    for seq, key, v in rows:
        earlier = [x for s, k, x in rows if k == key and s < seq and x is not None]
        want.add((seq, key, v, sum(earlier), max(earlier, default=None)))
    assert {tuple(r) for r in got.collect()} == want


def test_previous_max_and_rank(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    got = {r.seq: r.high for r in previous_max(df, "seq", "v", "high").collect()}
    assert got == {s: max((x for t, _, x in rows if t < s and x is not None), default=None) for s, _, _ in rows}
    ranks = {r.seq: r.place for r in within_key_rank(df, ["key"], ["seq"], "place").collect()}
    assert ranks == {s: sum(1 for t, k, _ in rows if k == key and t <= s) for s, key, _ in rows}


def test_no_rows(spark):
    df = spark.createDataFrame([], "seq long, key string, v long")
    assert previous_max(df, "seq", "v", "high").collect() == []
