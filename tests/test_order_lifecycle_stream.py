"""Orders followed in a stream: against a sequential model and the batch replay, however the feeds are cut."""

import os

import pytest
from pyspark.sql import functions as F

from marketlane.operators import lifecycle
from marketlane.session import scratch_path
from marketlane.sources.schemas import SCHEMAS
from marketlane.sources.tables import Store
from marketlane.streaming import order_events, order_lifecycle as follow

A, B, COURIER = "0x" + "a" * 40, "0x" + "B" * 40, "C" * 40


def run_streams(spark, path, cuts):
    """Append each (openings, events) pair to the feeds and let both queries catch up, as after a restart."""
    for openings, events in cuts:
        openings.coalesce(1).write.mode("append").parquet(f"{path}/openings")
        events.coalesce(1).write.mode("append").parquet(f"{path}/events")
        stream = spark.readStream.schema(SCHEMAS["order_events"]).parquet(f"{path}/events")
        follow.start_clock(stream, f"{path}/out", f"{path}/clock").awaitTermination()
        entering = spark.readStream.schema(follow.OPENING_SCHEMA).parquet(f"{path}/openings")
        follow.start_following(entering, follow.dated_requests(spark, f"{path}/out"), f"{path}/out", f"{path}/state").awaitTermination()


def made_up_log(spark):
    """Two orders on different days, one without a payer's match, and requests before, between and after them."""
    orders = spark.sql(f"""select id, 'COMPLETE' as status, 1D as price, t as time, 'x' as email, c as contract from values
        (1L, timestamp_ntz'2024-01-01', 'c1'), (2L, timestamp_ntz'2024-01-05', 'c2'), (3L, timestamp_ntz'2030-01-01', 'c3'), (4L, timestamp_ntz'2024-01-01', 'none') as v(id, t, c)""")
    escrows = spark.sql(f"""select c as contract, p as customer, '{COURIER}' as courier, due as amount_due, true as paid, true as closed, timestamp_ntz'2024-01-01' as opened_at
        from values ('c1', '{A}', 179L), ('c2', '{B}', 9007199254740993L), ('c3', '{A}', 0L) as v(c, p, due)""")
    rows = [
        (1, 2, "pay", "customer", "2", None, B, None), (2, 2, "pay", "customer", "1", None, A.upper().replace("0X", "0x"), 179),
        (3, 1, "pick_up_order", "courier", "1", COURIER, None, None), (4, 5, "delivered", "customer", "1", None, B, None),
        (5, 3, "pay", "customer", "2", None, B.lower(), 9007199254740992), (6, 3, "pay", "customer", "2", None, B.lower(), 9007199254740993),
        (7, 6, "delivered", "customer", "1", None, A, None), (8, 6, "pay", "courier", "1", None, A, None), (9, 6, "pay", "customer", "77", None, A, None),
        (10, 6, "pay", "customer", "x", None, A, None), (10, 6, "pay", "customer", "x", None, A, None), (11, 6, "pick_up_order", "courier", "4", COURIER, None, None),
    ]
    keys = "case when action = 'pick_up_order' then null else true end"
    events = spark.createDataFrame(rows, "seq long, day int, action string, role string, order_ref string, address string, sender string, amount long").selectExpr(
        "seq", "timestampadd(day, day - 1, timestamp_ntz'2024-01-01') as ts", "action", "'x' as email", "role", "order_ref", "address",
        f"{keys} as has_keys", f"{keys} as has_passphrase", "sender", "amount")
    return orders, escrows, events


@pytest.mark.parametrize("late_orders", [False, True])
def test_new_orders_enter_by_the_clock(spark, late_orders):
    orders, escrows, events = made_up_log(spark)
    openings = follow.new_orders(orders, escrows)
    early, none = openings.filter("order_id = 1"), openings.filter("false")
    cuts = [(none if late_orders else early, events.filter("seq <= 4")), (none, events.filter("seq between 4 and 7")), (openings, events.filter("seq > 6"))]
    path = scratch_path(spark, "test-lifecycle")
    run_streams(spark, path, cuts)
    got = {r.order_id: tuple(r)[1:] for r in follow.followed_orders(spark, f"{path}/out").collect()}
    assert got == {
        1: ("COMPLETE", True, "0x" + "c" * 40, True, 3, 2, 35, 115),
        2: ("CREATED", True, None, False, 1, 2, None, None),
        3: ("CREATED", True, None, False, 0, 0, None, None),
    }
    errors = {r.seq: r.error for r in follow.verdicts(spark, f"{path}/out").collect()}
    invalid = "Invalid order id."
    assert errors == {1: invalid, 2: None, 3: None, 4: "Invalid customer account.", 5: "Insufficient funds.", 6: None, 7: None,
                      8: "Missing Authorization Header", 9: invalid, 10: invalid, 11: invalid}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_lead_to_the_state_of_the_batch_replay(spark, data_dir, folder):
    s = Store(spark, os.path.join(data_dir, folder))
    path = scratch_path(spark, "test-lifecycle")
    stored, middle = follow.stored_orders(s.shop_orders, s.escrows), s.order_events.agg(F.avg("seq")).first()[0]
    run_streams(spark, path, [(stored, s.order_events.filter(F.col("seq") <= middle)), (stored.filter("false"), s.order_events.filter(F.col("seq") > middle))])
    replay = lifecycle.replay_events(s.events(), s.shop_orders, s.escrows)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(follow.verdicts(spark, f"{path}/out")) == rows(lifecycle.order_event_verdicts(replay))
    changes = follow.state_changes(spark, f"{path}/out").collect()
    last = {}
    for c in sorted(changes):
        last[c.order_id] = (c.status, c.paid, c.courier, c.closed, last.get(c.order_id, (0,) * 5)[4] + 1)
    expected = {r.order_id: tuple(r)[1:] for r in lifecycle.order_lifecycle_replay(replay).collect() if r.accepted_events}
    assert last == expected


def state_partitions(spark, checkpoint):
    """The number of state partitions that a query's checkpoint has settled on."""
    offsets = "".join(r.value for r in spark.read.text(f"{checkpoint}/offsets/0").collect())
    return int(offsets.split('"spark.sql.shuffle.partitions":"')[1].split('"')[0])


@pytest.fixture
def many_partitions(spark):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    yield max(24, 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_repeated_requests_are_judged_once_in_few_state_partitions(spark, many_partitions):
    orders, escrows, events = made_up_log(spark)
    path = scratch_path(spark, "test-judging")
    for part in (events.filter("seq <= 8"), events.filter("seq > 4")):
        part.coalesce(1).write.mode("append").parquet(f"{path}/events")
        stream = spark.readStream.schema(SCHEMAS["order_events"]).parquet(f"{path}/events")
        order_events.start_event_judging(stream, orders, escrows, f"{path}/out", f"{path}/checkpoint").awaitTermination()
    assert state_partitions(spark, f"{path}/checkpoint") <= many_partitions
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1000"
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(order_events.read_verdicts(spark, f"{path}/out")) == rows(
        lifecycle.order_event_verdicts(lifecycle.replay_events(events.distinct(), orders, escrows)))


def test_orders_are_followed_in_few_state_partitions(spark, many_partitions):
    orders, escrows, events = made_up_log(spark)
    path = scratch_path(spark, "test-lifecycle")
    run_streams(spark, path, [(follow.new_orders(orders, escrows), events)])
    assert max(state_partitions(spark, f"{path}/{query}") for query in ("clock", "state")) <= many_partitions
