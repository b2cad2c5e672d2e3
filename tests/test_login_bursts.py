"""Failed-login bursts on made-up attempts, checked against a direct count."""

from datetime import datetime, timedelta

from marketlane.operators.accounts import failure_bursts


def test_bursts_count_the_ten_minutes_up_to_each_failure(spark):
    # Made-up failures: five inside ten minutes (one arriving late), a sixth
    # exactly ten minutes after the first, and another email with four.
    t0 = datetime(2024, 3, 1, 12, 0, 0)
    rows = [
        (1, "a@x.example", t0),
        (2, "a@x.example", t0 + timedelta(minutes=2)),
        (3, "a@x.example", t0 + timedelta(minutes=4)),
        (5, "a@x.example", t0 + timedelta(minutes=9, seconds=59)),
        (6, "a@x.example", t0 + timedelta(minutes=6)),
        (7, "a@x.example", t0 + timedelta(minutes=10)),
        (8, "b@x.example", t0),
        (9, "b@x.example", t0 + timedelta(minutes=1)),
        (10, "b@x.example", t0 + timedelta(minutes=2)),
        (11, "b@x.example", t0 + timedelta(minutes=3)),
        (12, "a@x.example", t0 + timedelta(minutes=6)),
    ]
    df = spark.createDataFrame(rows, "seq long, email_key string, ts timestamp_ntz")
    got = {r.seq: r.failures_in_window for r in failure_bursts(df).collect()}
    want = {}
    for seq, key, ts in rows:
        n = sum(1 for _, k, t in rows if k == key and ts - timedelta(minutes=10) < t <= ts)
        if n >= 5:
            want[seq] = n
    assert got == want


def test_bursts_with_one_flooded_email(spark):
    # Made-up failures: one email holds a third of them, times repeat, seqs arrive out of time order.
    import random

    rng = random.Random(5)
    t0 = datetime(2024, 3, 1)
    rows = []
    for seq in range(1, 601):
        key = "flood@x.example" if seq % 3 == 0 else f"user{rng.randrange(40)}@x.example"
        rows.append((seq, key, t0 + timedelta(seconds=rng.randrange(0, 3600) // 30 * 30)))
    df = spark.createDataFrame(rows, "seq long, email_key string, ts timestamp_ntz").repartition(7)
    got = {r.seq: r.failures_in_window for r in failure_bursts(df).collect()}
    want = {}
    for seq, key, ts in rows:
        n = sum(1 for _, k, t in rows if k == key and ts - timedelta(minutes=10) < t <= ts)
        if n >= 5:
            want[seq] = n
    assert got == want
