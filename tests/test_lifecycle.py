"""Lifecycle replay compared with an event-by-event model of the escrow rules."""

import json
import math
import os
import re
from datetime import datetime, timedelta

import pandas as pd
import pytest

from marketlane.operators import lifecycle
from marketlane.sources.schemas import SCHEMAS

ADDRESS = re.compile(r"(0[xX])?[0-9a-fA-F]{40}")
ZERO = "0x" + "0" * 40
ROLE = {"pay": "customer", "delivered": "customer", "pick_up_order": "courier"}


def _norm(a):
    a = a.lower()
    return a if a.startswith("0x") else "0x" + a


def _order_id(ref):
    if ref is None:
        return None
    try:
        v = json.loads(ref)
    except ValueError:
        return None
    if isinstance(v, bool) or not isinstance(v, int) or not -(2**63) <= v < 2**63:
        return None
    return v


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA else v


def model(events, orders, escrows):
    esc = {r.contract: dict(r._asdict()) for r in escrows.itertuples(index=False)}
    state = {}
    for o in orders.itertuples(index=False):
        e = esc.get(o.contract)
        state[o.id] = {"status": o.status, "escrow": dict(e) if e else None, "accepted": 0}
    verdicts = {}
    for ev in events.drop_duplicates("seq").sort_values("seq").itertuples(index=False):
        a = ev.action
        oid = _order_id(_none(ev.order_ref))
        sender = _none(ev.sender)
        sender = sender.lower() if sender else None
        if _none(ev.role) != ROLE.get(a):
            verdicts[ev.seq] = (oid, a, "Missing Authorization Header")
            continue
        if _none(ev.order_ref) is None:
            verdicts[ev.seq] = (oid, a, "Missing order id.")
            continue
        st = state.get(oid)
        if st is None or st["escrow"] is None:
            verdicts[ev.seq] = (oid, a, "Invalid order id.")
            continue
        e = st["escrow"]
        err = None
        keys = None
        if _none(ev.has_keys) is False:
            keys = "Missing keys."
        elif _none(ev.has_passphrase) is False:
            keys = "Missing passphrase."
        elif sender is None:
            keys = "Invalid credentials."
        if a == "pay":
            amount = _none(ev.amount)
            amount = e["amount_due"] if amount is None else amount
            if keys:
                err = keys
            elif e["closed"] or sender != e["customer"].lower() or amount != e["amount_due"]:
                err = "Insufficient funds."
            elif e["paid"]:
                err = "Transfer already complete."
            else:
                e["paid"] = True
        elif a == "pick_up_order":
            addr = _none(ev.address)
            if st["status"] != "CREATED":
                err = "Invalid order id."
            elif not addr:
                err = "Missing address."
            elif not ADDRESS.fullmatch(addr):
                err = "Invalid address."
            elif not e["paid"]:
                err = "Transfer not complete."
            else:
                e["courier"] = _norm(addr)
                st["status"] = "PENDING"
        else:
            courier = _none(e["courier"])
            if st["status"] != "PENDING":
                err = "Invalid order id."
            elif keys:
                err = keys
            elif sender != e["customer"].lower():
                err = "Invalid customer account."
            elif courier is None or _norm(courier) == ZERO:
                err = "Delivery not complete."
            else:
                e["closed"] = True
                st["status"] = "COMPLETE"
        if err is None:
            st["accepted"] += 1
        verdicts[ev.seq] = (oid, a, err)
    final = {}
    for oid, st in state.items():
        e = st["escrow"]
        final[oid] = (
            st["status"],
            None if e is None else bool(e["paid"]),
            None if e is None else _none(e["courier"]),
            None if e is None else bool(e["closed"]),
            st["accepted"],
        )
    return verdicts, final


def _df(spark, pdf, name):
    rows = [tuple(_none(x.to_pydatetime() if isinstance(x, pd.Timestamp) else x) for x in r)
            for r in pdf.itertuples(index=False)]
    return spark.createDataFrame(rows, SCHEMAS[name])


def _check(spark, events, orders, escrows):
    ev = _df(spark, events, "order_events").dropDuplicates(["seq"])
    replay = lifecycle.replay_events(ev, _df(spark, orders, "shop_orders"), _df(spark, escrows, "escrows"))
    want_v, want_o = model(events, orders, escrows)
    got_v = {r.seq: (r.order_id, r.action, r.error) for r in lifecycle.order_event_verdicts(replay).collect()}
    assert got_v == want_v
    got_o = {r.order_id: (r.status, r.paid, r.courier, r.closed, r.accepted_events)
             for r in lifecycle.order_lifecycle_replay(replay).collect()}
    assert got_o == want_o


C = "0x" + "c" * 40  # made-up customer wallet
K = "0x" + "a" * 40  # made-up courier wallet


def _orders(*rows):
    t = datetime(2024, 1, 1)
    return pd.DataFrame([(i, s, 10.0, t, "buyer@shop.example", f"0x{i:040x}") for i, s in rows],
                        columns=["id", "status", "price", "time", "email", "contract"])


def _escrows(*rows):
    t = datetime(2024, 1, 1)
    return pd.DataFrame([(f"0x{i:040x}", C, courier, due, paid, closed, t) for i, courier, due, paid, closed in rows],
                        columns=["contract", "customer", "courier", "amount_due", "paid", "closed", "opened_at"])


def _events(*rows):
    t = datetime(2024, 1, 2)
    out = []
    for seq, action, ref, extra in rows:
        role = ROLE[action]
        base = dict(seq=seq, ts=t + timedelta(minutes=seq), action=action, email="x@shop.example", role=role,
                    order_ref=ref, address=None, has_keys=None, has_passphrase=None, sender=None, amount=None)
        if action != "pick_up_order":
            base.update(has_keys=True, has_passphrase=True, sender=C.upper().replace("0X", "0x"))
        base.update(extra)
        out.append(base)
    return pd.DataFrame(out, columns=SCHEMAS["order_events"].fieldNames(), dtype=object)


def test_scenario_of_one_order(spark):
    # Made-up lifecycle of one order, then odd requests on others.
    orders = _orders((1, "CREATED"), (2, "PENDING"), (3, "CREATED"), (4, "COMPLETE"), (5, "CREATED"))
    escrows = _escrows((1, None, 179, False, False), (2, None, 5, True, False), (3, K, 7, False, False),
                       (4, None, 9, False, False), (6, None, 1, False, False))
    events = _events(
        (1, "pick_up_order", "1", {"address": K}),
        (2, "delivered", "1", {}),
        (3, "pay", "1", {"amount": 178}),
        (4, "pay", "1", {}),
        (5, "pay", "1", {}),
        (6, "pick_up_order", "1", {"address": K[2:].upper()}),
        (7, "delivered", "1", {"sender": K}),
        (8, "pick_up_order", "1", {"address": K}),
        (9, "delivered", "1", {}),
        (10, "pick_up_order", "1", {"address": K}),
        (11, "pay", "1", {}),
        (12, "delivered", "2", {}),
        (13, "pay", "3", {"has_keys": False}),
        (14, "pay", "3", {}),
        (15, "pick_up_order", "3", {"address": ZERO}),
        (16, "delivered", "3", {}),
        (17, "pay", "4", {}),
        (18, "pay", '"4"', {}),
        (19, "pay", None, {}),
        (20, "pay", "1.0", {}),
        (21, "pay", "6", {}),
        (22, "pick_up_order", "5", {"role": None, "address": K}),
        (23, "pick_up_order", "5", {"address": "0x123"}),
        (24, "pick_up_order", "5", {"address": ""}),
        (25, "pay", "99999999999999999999", {}),
    )
    _check(spark, events, orders, escrows)


def test_lead_times_follow_accepted_events(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")

    def read(t):
        df = pd.read_parquet(os.path.join(root, f"{t}.parquet"), dtype_backend="numpy_nullable")
        return df.astype(object).where(df.notna(), None)

    events, orders, escrows = read("order_events"), read("shop_orders"), read("escrows")
    verdicts, _ = model(events, orders, escrows)
    ts = dict(zip(events.seq, events.ts))
    first = {}
    for seq in sorted(verdicts):
        oid, action, error = verdicts[seq]
        if error is None:
            first.setdefault((oid, action), seq)
    order_time = dict(zip(orders.id, orders.time))
    want = {}
    for (oid, action), seq in first.items():
        if action == "delivered":
            paid, picked = first.get((oid, "pay")), first.get((oid, "pick_up_order"))
            delivered = ts[seq]
            hours = (delivered - order_time[oid]).total_seconds() / 3600
            want[oid] = (ts[paid] if paid else None, ts[picked] if picked else None, delivered, round(hours, 6))
    ev = _df(spark, events, "order_events").dropDuplicates(["seq"])
    replay = lifecycle.replay_events(ev, _df(spark, orders, "shop_orders"), _df(spark, escrows, "escrows"))
    got = {r.order_id: (r.paid_at, r.picked_up_at, r.delivered_at, round(r.hours_to_delivery, 6))
           for r in lifecycle.delivery_lead_times(replay).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_event_log(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    def read(t):
        df = pd.read_parquet(os.path.join(root, f"{t}.parquet"), dtype_backend="numpy_nullable")
        return df.astype(object).where(df.notna(), None)

    _check(spark, read("order_events"), read("shop_orders"), read("escrows"))


def test_replayed_escrows_and_payouts_agree_with_the_model(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")

    def read(t):
        df = pd.read_parquet(os.path.join(root, f"{t}.parquet"), dtype_backend="numpy_nullable")
        return df.astype(object).where(df.notna(), None)

    events, orders, escrows = read("order_events"), read("shop_orders"), read("escrows")
    _, final = model(events, orders, escrows)
    contract_of = dict(zip(orders.id, orders.contract))
    ev = _df(spark, events, "order_events").dropDuplicates(["seq"])
    replay = lifecycle.replay_events(ev, _df(spark, orders, "shop_orders"), _df(spark, escrows, "escrows"))
    after = {r.contract: r for r in lifecycle.replayed_escrows(_df(spark, escrows, "escrows"), replay).collect()}
    for oid, (status, paid, courier, closed, _) in final.items():
        if paid is None:
            continue
        row = after[contract_of[oid]]
        assert (row.paid, row.courier, row.closed) == (paid, courier, closed)
    was_closed = {c for c, x in zip(escrows.contract, escrows.closed) if x}
    payouts = lifecycle.new_payouts(replay).collect()
    newly = {contract_of[oid] for oid, v in final.items() if v[3] and contract_of[oid] not in was_closed}
    assert {r.contract for r in payouts} == newly
    for r in payouts:
        assert r.courier_share + r.owner_share + r.residual == r.amount_due
