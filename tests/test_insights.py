"""Sketches, samples, components and forecasts checked against exact computations."""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from marketlane.operators import insights
from marketlane.plans import insights as jobs
from marketlane.sources.tables import Store


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _duck(root, sql):
    con = duckdb.connect()
    for t in ["shop_orders", "order_product", "api_requests", "escrows", "order_events", "products"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def test_audit_sample_is_reproducible_and_sized(spark, root):
    orders = Store(spark, root).shop_orders
    a = {r.id for r in insights.order_audit_sample(orders, 0.01, 11).collect()}
    b = {r.id for r in insights.order_audit_sample(orders.repartition(5, "email"), 0.01, 11).collect()}
    assert a == b
    per_status = orders.groupBy("status").count().collect()
    sampled = insights.order_audit_sample(orders, 0.01, 11).groupBy("status").count().collect()
    got = {r.status: r["count"] for r in sampled}
    for r in per_status:
        expected = 0.01 * r["count"]
        assert abs(got.get(r.status, 0) - expected) <= 3 * math.sqrt(expected) + 1


def test_distinct_buyers_within_bounds(spark, root):
    got = {r.product_id: r.buyers for r in jobs.approx_distinct_buyers_per_product(spark, root).collect()}
    exact = _duck(root, """SELECT l.product_id, COUNT(DISTINCT lower(o.email)) AS n
        FROM order_product l JOIN shop_orders o ON o.id = l.order_id GROUP BY 1""")
    assert set(got) == set(exact.product_id)
    for pid, n in zip(exact.product_id, exact.n):
        assert abs(got[pid] - n) <= (1 if n < 20 else 0.05 * n)


def test_quantile_ranks_within_one_percent(spark, root):
    got = {r.month: r for r in jobs.approx_order_value_quantiles(spark, root).collect()}
    prices = _duck(root, "SELECT CAST(date_trunc('month', time) AS DATE) AS m, price FROM shop_orders")
    for month, group in prices.groupby("m"):
        values = np.sort(group.price.to_numpy())
        n = len(values)
        row = got[month.date() if hasattr(month, "date") else month]
        assert row.orders == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_search_terms_exact_counts(spark, root):
    got = {r.term: r.requests for r in jobs.approx_top_search_terms(spark, root).collect()}
    exact = _duck(root, """WITH r AS (SELECT DISTINCT ON (seq) * FROM api_requests WHERE action = 'search')
        SELECT lower(trim(body ->> '$.name')) AS term, COUNT(*) AS n FROM r
        WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.name') = 'VARCHAR' GROUP BY 1""")
    total = exact.n.sum()
    must = {t: n for t, n in zip(exact.term, exact.n) if n > 0.01 * total}
    assert set(must) <= set(got)
    counts = dict(zip(exact.term, exact.n))
    for t, n in got.items():
        assert counts[t] > 0.005 * total
        assert 0 <= n - counts[t] <= 0.005 * total


def test_frequent_items_small_skewed_input(spark):
    # Made-up values: one value holds a third of all rows.
    values = ["hot"] * 400 + [f"v{i % 150}" for i in range(800)]
    df = spark.createDataFrame([(v,) for v in values], "term string").repartition(4)
    got = {r.term: r.requests for r in insights.frequent_items(df, "term", 0.01).collect()}
    counts = pd.Series(values).value_counts()
    assert got == {k: v for k, v in counts.items() if v > 0.01 * len(values)}


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_chain_and_star(spark):
    # A long chain, a star and a separate pair of made-up node names.
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("s0", f"s{i}") for i in range(1, 30)] + [("x", "y")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in insights.connected_components(df).collect()}
    assert got == _components(edges)


def test_wallet_clusters_match_union_find(spark, root):
    got = {r.email: (r.cluster, r.emails, r.wallets) for r in jobs.account_wallet_clusters(spark, root).collect()}
    orders = _duck(root, "SELECT lower(o.email) AS e, lower(x.customer) AS w FROM shop_orders o LEFT JOIN escrows x ON x.contract = o.contract")
    pays = _duck(root, "SELECT DISTINCT lower(email) AS e, lower(sender) AS w FROM order_events WHERE action = 'pay' AND email IS NOT NULL")
    edges, emails = [], set()
    for e, w in list(zip(orders.e, orders.w)) + list(zip(pays.e, pays.w)):
        emails.add("e:" + e)
        if isinstance(w, str):
            edges.append(("e:" + e, "w:" + w))
    comp = _components(edges)
    members = {}
    for node, c in comp.items():
        members.setdefault(c, []).append(node)
    want = {}
    for node in emails:
        c = comp.get(node, node)
        group = members.get(c, [node])
        want[node[2:]] = (c[2:], sum(m.startswith("e:") for m in group), sum(m.startswith("w:") for m in group))
    assert got == want


def test_forecast_matches_least_squares(spark, root):
    got = {r.product_id: r for r in jobs.product_demand_forecast(spark, root).collect()}
    monthly = _duck(root, """WITH l AS (SELECT DISTINCT ON (id) * FROM order_product)
        SELECT l.product_id, year(o.time) * 12 + month(o.time) - 1 AS t, SUM(l.quantity) AS q
        FROM l JOIN shop_orders o ON o.id = l.order_id JOIN products p ON p.id = l.product_id GROUP BY 1, 2""")
    last = monthly.t.max()
    for pid, group in list(monthly.groupby("product_id"))[:200]:
        first = group.t.min()
        n = last - first + 1
        y = np.zeros(n)
        y[group.t.to_numpy() - first] = group.q.to_numpy()
        if n >= 3:
            slope, intercept = np.polyfit(np.arange(n), y, 1)
            want = max(0.0, intercept + slope * n)
        else:
            want = max(0.0, y.mean())
        assert got[pid].months == n
        assert math.isclose(got[pid].forecast, want, rel_tol=1e-6, abs_tol=1e-6)


def test_error_summary_counts_every_request(spark, root):
    got = jobs.api_error_summary(spark, root).groupBy("action").sum("requests").collect()
    want = _duck(root, """SELECT action, COUNT(DISTINCT seq) AS n FROM (
        SELECT seq, action FROM api_requests WHERE action IN ('order', 'register_customer', 'register_courier', 'login', 'delete')
        UNION ALL SELECT seq, action FROM order_events) GROUP BY action""")
    assert {r.action: r["sum(requests)"] for r in got} == dict(zip(want.action, want.n))


def test_buyers_with_few_customers_need_no_full_sketch(spark):
    orders = spark.range(300).selectExpr("id", "if(id % 3 = 0, '', concat('Buyer', id % 100)) as email")
    lines = orders.selectExpr("id as order_id", "id % 2 as product_id")
    result = insights.approx_distinct_buyers(orders, lines)
    assert {r.product_id: r.buyers for r in result.collect()} == {0: 51, 1: 51}
    # Sketches of one fixed size would be columns of a hash map that holds every product at once.
    assert "ObjectHashAggregate" in result._jdf.queryExecution().sparkPlan().toString()
