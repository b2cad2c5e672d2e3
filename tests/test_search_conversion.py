"""Search conversion, escrow ledger and their sequential models."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlane.operators.conversion import next_orders
from marketlane.plans import escrow, lifecycle, orders
from marketlane.sources.tables import Store


def like(text, term):
    """Whether the text contains the term, in which ``%`` and ``_`` are wildcards."""
    import re

    pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in term.lower())
    return re.search(pattern, text.lower(), re.S) is not None


def test_next_order_of_a_customer_with_very_many_searches(spark):
    searches = spark.range(3000).select(F.col("id").alias("seq"), F.when(F.col("id") % 10 == 3, "few").otherwise("many").alias("customer"))
    bought = spark.createDataFrame([(500, "many"), (2000, "many"), (2001, "few"), (9, "nobody")], "seq long, customer string")
    got = {r.seq: r.order_seq for r in next_orders(searches, bought.selectExpr("seq", "customer")).collect()}
    for seq, after in got.items():
        expected = [x for x in ([2001] if seq % 10 == 3 else [500, 2000]) if x > seq]
        assert after == (min(expected) if expected else None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_equals_a_running_sum(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    s = Store(spark, root)
    split = lambda p: (p * 20 // 100, (p - p * 20 // 100) * 80 // 100)
    held = {r.contract: r for r in s.escrows.collect()}
    contract = {r.id: r.contract for r in s.shop_orders.collect()}
    balance = sum(0 if not e.paid else e.amount_due - sum(split(e.amount_due)) if e.closed else e.amount_due for e in held.values())
    paid, expected = {c: e.paid for c, e in held.items()}, []
    for v in sorted(lifecycle.order_event_verdicts(spark, root).filter("error is null and action != 'pick_up_order'").collect()):
        e = held[contract[v.order_id]]
        received = e.amount_due if v.action == "pay" else 0
        shares = split(e.amount_due) if v.action == "delivered" and paid[e.contract] and not e.closed else (0, 0)
        paid[e.contract] |= v.action == "pay"
        balance += received - sum(shares)
        expected.append((v.seq, v.order_id, v.action, received, *shares, Decimal(balance)))
    assert sorted(map(tuple, escrow.escrow_ledger(spark, root).collect())) == expected
