"""Reminders of unpaid orders: against a sequential model, however the requests are cut into micro-batches."""

import os
from datetime import datetime, timedelta

import pytest

from marketlane.operators import lifecycle
from marketlane.session import scratch_path
from marketlane.sources.schemas import SCHEMAS
from marketlane.sources.tables import Store
from marketlane.streaming import order_lifecycle, payment_reminders

WAIT = timedelta(days=3)


def expected_reminders(events, accepted, orders, escrows):
    """Walk through the log: ``accepted`` holds the seq of every accepted request."""
    state = {e.contract: [e.paid, e.closed, e.amount_due] for e in escrows}
    by_id = {o.id: o for o in orders}
    waiting = sorted((o for o in orders if o.contract in state), key=lambda o: o.time, reverse=True)
    clock, found = datetime.min, []
    for e in sorted({e.seq: e for e in events}.values(), key=lambda e: e.seq):
        clock = max(clock, e.ts)
        if e.seq in accepted and e.action != "pick_up_order":
            state[by_id[int(e.order_ref)].contract][0 if e.action == "pay" else 1] = True
        while waiting and waiting[-1].time + WAIT <= clock:
            order = waiting.pop()
            paid, closed, due = state[order.contract]
            if not paid and not closed:
                found.append((order.id, order.email, due, e.seq))
    return sorted(found)


@pytest.mark.parametrize(("folder", "cuts"), [("sf0.001", [0.1, 0.5]), ("odd", [0.7])])
def test_reminders_match_a_walk_through_the_log(spark, data_dir, folder, cuts):
    s = Store(spark, os.path.join(data_dir, folder))
    path = scratch_path(spark, "test-reminders")
    order_lifecycle.stored_orders(s.shop_orders, s.escrows).write.parquet(f"{path}/openings")
    last = s.order_events.agg({"seq": "max"}).first()[0]
    edges = [-1, *[int(cut * last) for cut in cuts], last]
    for low, high in zip(edges, edges[1:], strict=False):
        s.order_events.filter(f"seq > {low} and seq <= {high}").coalesce(1).write.mode("append").parquet(f"{path}/events")
        events = spark.readStream.schema(SCHEMAS["order_events"]).parquet(f"{path}/events")
        openings = spark.readStream.schema(order_lifecycle.OPENING_SCHEMA).parquet(f"{path}/openings")
        payment_reminders.start_reminding(events, openings, s.shop_orders, f"{path}/out", f"{path}/checkpoint", WAIT)
    verdicts = lifecycle.order_event_verdicts(lifecycle.replay_events(s.events(), s.shop_orders, s.escrows))
    accepted = {r.seq for r in verdicts.filter("error is null").collect()}
    found = sorted(map(tuple, payment_reminders.reminders(spark, f"{path}/out").collect()))
    assert found and found == expected_reminders(s.order_events.collect(), accepted, s.shop_orders.collect(), s.escrows.collect())
