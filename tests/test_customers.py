"""Reorder predictions and recommendations, held against the orders that were left out."""

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import duckdb
import pytest

from marketlane.operators.customers import ReorderModel, product_recommendations
from marketlane.plans import customers as jobs


def _duck(root, sql):
    con = duckdb.connect()
    for t in ["shop_orders", "order_product", "products"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _higher_first(predictions):
    """Share of pairs of a returning and another customer in which the first has the higher value, ties half."""
    n = Counter(predictions)
    below = won = 0
    for value in sorted({v for v, _ in predictions}):
        won += n[value, 1] * (below + n[value, 0] / 2)
        below += n[value, 0]
    return won / (below * sum(y for _, y in predictions))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_reorder_predictions_beat_order_counts(spark, data_dir, tmp_path, folder):
    root = os.path.join(data_dir, folder)
    got = {r.customer: r.probability for r in jobs.customer_reorder_prediction(spark, root, path=str(tmp_path / "next")).collect()}
    known = _duck(root, """WITH c AS (SELECT MAX(time) - INTERVAL 60 DAY AS cutoff FROM shop_orders)
        SELECT lower(email), COUNT(*) FILTER (WHERE time < cutoff), CAST(MAX(time) >= MAX(cutoff) AS INT) FROM shop_orders, c
        GROUP BY 1 HAVING MIN(time) < MAX(cutoff)""")
    assert set(got) == {c for c, _, _ in known} and all(0 <= p <= 1 for p in got.values())
    n, share = len(known), sum(y for _, _, y in known) / len(known)
    by_model = _higher_first([(got[c], y) for c, _, y in known])
    by_count = _higher_first([(orders, y) for _, orders, y in known])
    assert by_model >= by_count - 0.02 - 1 / math.sqrt(n)
    assert sum((got[c] - y) ** 2 for c, _, y in known) / n <= share * (1 - share) + 0.1 / math.sqrt(n)
    assert spark.read.parquet(str(tmp_path / "next")).count() == _duck(root, "SELECT COUNT(DISTINCT lower(email)) FROM shop_orders")[0][0]


def test_reorder_prediction_without_anything_to_learn_from(spark):
    # Made-up orders, too recent to show who comes back.
    now = datetime(2026, 5, 1)
    orders = spark.createDataFrame([("a@x.example", now - timedelta(days=3)), ("b@x.example", now)], "email string, time timestamp_ntz")
    later = now + timedelta(days=1)
    got = ReorderModel(orders, later, 60).predict(orders, later).collect()
    assert {(r.customer, r.probability) for r in got} == {("a@x.example", 0.5), ("b@x.example", 0.5)}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recommendations_keep_up_with_bestsellers(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    last, history, count = {}, defaultdict(set), defaultdict(set)
    orders = _duck(root, "SELECT lower(email), time, id FROM shop_orders")
    for customer, time, order in orders:
        last[customer] = max(last.get(customer, (time, order)), (time, order))
    owner = {order: customer for customer, _, order in orders}
    held_out = {order for _, order in last.values()}
    products = {p for (p,) in _duck(root, "SELECT id FROM products")}
    final = defaultdict(set)
    for order, product in _duck(root, "SELECT DISTINCT order_id, product_id FROM order_product"):
        if product in products and order in owner:
            (final if order in held_out else history)[owner[order]].add(product)
            if order not in held_out:
                count[product].add(order)
    customers = {owner[o] for o in owner if o not in held_out}
    got = defaultdict(list)
    for r in jobs.product_recommendations(spark, root).orderBy("customer", "rank").collect():
        got[r.customer].append((r.rank, r.product_id, r.score))
    assert set(got) == customers
    bestsellers = sorted(products, key=lambda p: (-len(count[p]), p))
    hits = plain = 0
    for customer, rows in got.items():
        chosen = {p for _, p, _ in rows}
        assert [r for r, _, _ in rows] == list(range(1, 11)) and len(chosen) == 10 and chosen <= products - history[customer]
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))
        best = []
        for p in bestsellers:
            if len(best) == 10:
                break
            if p not in history[customer]:
                best.append(p)
        hits += len(chosen & final[customer])
        plain += len(final[customer].intersection(best))
    assert hits >= 0.9 * plain - 3 * math.sqrt(plain)


def test_recommendations_follow_what_goes_together(spark):
    # Made-up orders: 20 and 21 are always bought together, 1 to 14 by everybody; one customer has bought 1 to 14.
    start = datetime(2026, 1, 1)
    orders, lines = [], []

    def order(email, products):
        orders.append((len(orders), email, start + timedelta(hours=len(orders))))
        lines.extend((len(orders) - 1, p) for p in products)

    for i in range(200):
        order(f"c{i}@x.example", [i % 14 + 1, (i + 5) % 14 + 1])
    for i in range(12):
        order(f"pair{i}@x.example", [20, 21])
    order("Fan@x.example", [20])
    order("heavy@x.example", list(range(1, 15)))
    order("empty@x.example", [])
    for email in {o[1] for o in orders}:
        order(email.lower(), [22])  # last orders, left out
    frames = (
        spark.createDataFrame(orders, "id long, email string, time timestamp_ntz"),
        spark.createDataFrame(lines, "order_id long, product_id long"),
        spark.createDataFrame([(p,) for p in [*range(1, 15), 20, 21, 22, 23]], "id long"),
    )
    got = defaultdict(list)
    for r in product_recommendations(*frames).orderBy("rank").collect():
        got[r.customer].append(r.product_id)
    assert got["fan@x.example"][0] == 21 and len(got["fan@x.example"]) == 10
    assert got["heavy@x.example"] == [20, 21, 22, 23]
    assert len(got["empty@x.example"]) == 10
