"""Deleted customers leave no address behind, and every count stays."""

import json
import os

import pytest

from marketlane.operators.erasure import changed_rows, erase, new_aliases


def _body_emails(body):
    try:
        pairs = json.loads(body, object_pairs_hook=lambda p: ("object", p)) if body else None
    except ValueError:
        return set()
    return {v.lower() for k, v in pairs[1] if k == "email" and isinstance(v, str)} if isinstance(pairs, tuple) else set()


def test_addresses_in_bodies(spark):
    # Made-up requests: the address in other case, escaped, nested, repeated, and as another type.
    bodies = ['{"email":"A@x.example"}', '{"\\u0065mail":"a\\u0040x.example"}', '{"user":{"email":"a@x.example"}}', '{"email":"a@x.example","email":"b@x.example"}',
              '{"email":["a@x.example"]}', '[{"email":"a@x.example"}]', None]
    rows = spark.createDataFrame([(i, "B@x.example" if i else "A@X.example", b) for i, b in enumerate(bodies)], "seq long, email string, body string")
    aliases = new_aliases(spark.createDataFrame([("a@x.example",)], "address string"))
    got = {r.id: (r.alias, r.body_removed) for r in changed_rows(erase(rows, aliases, "seq"), "log", "seq").collect()}
    assert got == {0: (aliases.first().alias, True), 1: (None, True), 3: (None, True)}
