"""Texts inside JSON: hidden passwords, basket items and logged bodies keep every other character."""

import json
import os

import pytest
from hypothesis import strategies as st
from marketlane.operators.orders import order_request_items
from marketlane.sources.files import read_request_log

# All bodies and passwords in this file are made up for the tests.
BODIES = [
    ('{"email": "a", "password":  "p\\"w,}" }', '{"email": "a", "password":  "***" }', 1),
    ('{"a":[{"pass\\u0077ord":{"password":1,"b":[2]}}],"password" :null}', '{"a":[{"pass\\u0077ord":"***"}],"password" :"***"}', 2),
    ('{"password":1e3,"password":"x","Password":"kept"}', '{"password":"***","password":"***","Password":"kept"}', 2),
    ('["password", "password: 1", {"q":"password"}]', '["password", "password: 1", {"q":"password"}]', 0),
    ('"password"', '"password"', 0), (" 1.0 ", " 1.0 ", 0), ('{"password":[]}', '{"password":"***"}', 1), ("{}", "{}", 0),
]

values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(),
    lambda x: st.lists(x, max_size=4) | st.dictionaries(st.sampled_from(["password", "a", "Password"]) | st.text(max_size=3), x, max_size=4), max_leaves=20,
)


def hidden(value):
    """The value with passwords hidden, and their number."""
    if isinstance(value, list):
        parts = [hidden(v) for v in value]
        return [v for v, _ in parts], sum(n for _, n in parts)
    if isinstance(value, dict):
        parts = {k: ("***", 1) if k == "password" else hidden(v) for k, v in value.items()}
        return {k: v for k, (v, _) in parts.items()}, sum(n for _, n in parts.values())
    return value, 0


def test_items_keep_numbers_as_sent(spark):
    body = '{"requests": [{"id": 1e3, "quantity": 0.10}, {"id": [1.0, 1E+2, {"k": "é\\u00e9\\n\\"", "k": -0}], "quantity":1.10,"quantity": 2}, 5, {"id": null}, {"quantity": 100000000000000000000}]}'
    rows = [(1, body), (2, '{"requests": {}}'), (3, '{"requests": []}'), (4, "[1]"), (5, None), (6, '{"requests": [1]'), (7, '{"requests": 1, "requests": [{"id": "\\ud800"}]}')]
    got = order_request_items(spark.createDataFrame(rows, "seq long, body string")).collect()
    assert sorted((r.seq, r.pos, r.id_json, r.quantity_json) for r in got if r.seq == 1) == [
        (1, 0, "1e3", "0.10"), (1, 1, '[1.0,1E+2,{"k":-0}]', "2"), (1, 2, None, None), (1, 3, "null", None), (1, 4, None, "100000000000000000000"),
    ]
    assert {r.seq for r in got} == {1, 7}


def test_logged_bodies_keep_their_type(spark, tmp_path):
    bodies = ['"123"', "123", '{"a": 1.0}', "null", '"null"', "[ 1 ]"]
    lines = [f'{{"seq": {i}, "ts": "2024-01-01T10:00:00", "action": "x", "body": {b}, "role": "r"}}' for i, b in enumerate(bodies)]
    (tmp_path / "log.json").write_text("\n".join([*lines, '{"seq": 9}', ""]))
    got = {r.seq: r.body for r in read_request_log(spark, str(tmp_path)).collect()}
    assert got == {i: None if b == "null" else b for i, b in enumerate(bodies)} | {9: None}
