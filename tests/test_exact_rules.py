"""Small hand-worked cases for JSON bodies, money, addresses and session gaps. All rows are made up."""

import datetime as dt

import pytest

from marketlane.functions.graph import connected_components
from marketlane.functions.jsonbody import as_integer, body_kind, field, parse_body
from marketlane.functions.text import is_valid_address
from marketlane.operators.escrow import courier_share, owner_share
from marketlane.operators.orders import intake_orders
from pyspark.sql import functions as F


def test_body_is_exactly_one_json_value(spark):
    cases = {
        '{"a":1}': "object", '{"a":1}] junk': "invalid", "1],[2": "invalid", "1,2": "invalid", "": "invalid", "null": "null",
        '{"a":1,"a":2}': "object", "[]": "array", '"x"': "string", ' 1 ': "number", None: None,
    }
    rows = spark.createDataFrame([(c,) for c in cases], "body string")
    assert {r.body: r.kind for r in rows.select("body", body_kind(F.col("body")).alias("kind")).collect()} == cases
    repeated = rows.filter("body like '%a%a%'").select(as_integer(field(parse_body(F.col("body")), "a")))
    assert repeated.first()[0] == 2


def test_address_ends_with_its_last_digit(spark):
    rows = spark.createDataFrame([("0x" + "a" * 40,), ("0x" + "a" * 40 + "\n",)], "a string")
    assert [r[0] for r in rows.select(is_valid_address(F.col("a"))).collect()] == [True, False]


def test_large_escrows_are_split_exactly(spark):
    amounts = [179, 0, 1, 100000000000000015, 10**18, 2**63 - 1]
    rows = spark.createDataFrame([(a,) for a in amounts], "p long").select("p", courier_share(F.col("p")), owner_share(F.col("p")))
    assert [tuple(r) for r in rows.collect()] == [(a, a * 20 // 100, (a - a * 20 // 100) * 80 // 100) for a in amounts]


@pytest.mark.parametrize("slice_edges", [1_000_000, 40])
def test_components_do_not_depend_on_slices(spark, slice_edges):
    edges = [(i, i + 1) for i in range(1, 90)] + [(200, 200 + i) for i in range(1, 60)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), slice_edges).collect()
    assert {r.node: r.component for r in found} == {i: 1 for i in range(1, 91)} | {i: 200 for i in range(200, 260)}


def test_prices_are_exact_and_never_free_by_accident(spark):
    prices = {1: 2e9, 2: 2.5, 3: 1.0000004999999, 4: float("nan"), 5: 0.1}
    products = spark.createDataFrame([(i, f"p{i}", p) for i, p in prices.items()], "id long, name string, price double")
    baskets = [[(1, 3)], [(2, 2**63 - 1)], [(3, 1)], [(4, 1), (5, 1)], [(5, 3), (2, 1)], []]
    body = '{{"requests": [{}], "address": "' + "ab" * 20 + '"}}'
    rows = [
        (n, dt.datetime(2024, 1, 1), "order", "c@shop.example", "customer", body.format(", ".join(f'{{"id": {i}, "quantity": {q}}}' for i, q in b)))
        for n, b in enumerate(baskets)
    ]
    requests = spark.createDataFrame(rows, "seq long, ts timestamp_ntz, action string, email string, role string, body string")
    orders = spark.createDataFrame([], "id long")
    intake = intake_orders(requests, products, orders)
    got = {r.seq: (r.error, None if r.price is None else str(r.price), r.amount_due) for r in intake.verdicts.collect()}
    assert got == {
        0: (None, "6000000000.000000", 6 * 10**9), 1: (None, "23058430092136939517.500000", None), 2: (None, "1.000000", 1),
        3: (None, None, None), 4: (None, "2.800000", 3), 5: (None, "0.000000", 0),
    }
    assert sorted(r.paid for r in intake.escrows.collect()) == [False] * 5 + [True]
