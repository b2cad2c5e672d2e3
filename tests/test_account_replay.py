"""Registration and deletion replay compared with a request-by-request model."""

import hashlib
import json
import os
import re
from datetime import datetime

import pandas as pd

from marketlane.operators import accounts
from marketlane.sources.schemas import SCHEMAS

EMAIL = re.compile(r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,7}\b")


def _static_error(body):
    try:
        data = json.loads(body) if body is not None else None
    except ValueError:
        data = None
    fields = {}
    for f in ("forename", "surname", "email", "password"):
        v = data.get(f) if isinstance(data, dict) else None
        fields[f] = v if isinstance(v, str) else None
        if not fields[f]:
            return f"Field {f} is missing.", fields
    if len(fields["email"]) > 256 or not EMAIL.match(fields["email"]):
        return "Invalid email.", fields
    if not 8 <= len(fields["password"]) <= 256:
        return "Invalid password.", fields
    return None, fields


def model(requests, stored):
    live = {int(r.id): r._asdict() for r in stored.itertuples(index=False)}
    next_id = max(live, default=0) + 1
    for r in requests.drop_duplicates("seq").sort_values("seq").itertuples(index=False):
        if r.action == "delete":
            if r.email is None:
                continue
            hits = sorted(i for i, a in live.items() if a["email"].lower() == r.email.lower())
            if hits:
                del live[hits[0]]
            continue
        error, f = _static_error(r.body)
        if error:
            continue
        if any(a["email"].lower() == f["email"].lower() for a in live.values()):
            continue
        live[next_id] = {
            "id": next_id,
            "email": f["email"],
            "password_digest": hashlib.sha256(f["password"].encode()).hexdigest(),
            "forename": f["forename"],
            "surname": f["surname"],
            "user_type": "customer" if r.action == "register_customer" else "courier",
        }
        next_id += 1
    return sorted(tuple(a.values()) for a in live.values())


def _run(spark, requests_pd, accounts_pd):
    rows = [tuple(x.to_pydatetime() if isinstance(x, pd.Timestamp) else x for x in r)
            for r in requests_pd.itertuples(index=False)]
    req = spark.createDataFrame(rows, SCHEMAS["api_requests"])
    acc = spark.createDataFrame(list(accounts_pd.itertuples(index=False)), SCHEMAS["accounts"])
    req = req.filter(req.action.isin("register_customer", "register_courier", "delete")).dropDuplicates(["seq"])
    got = sorted(tuple(r) for r in accounts.account_log_replay(req, acc).collect())
    assert got == model(requests_pd[requests_pd.action.isin(["register_customer", "register_courier", "delete"])], accounts_pd)


def test_interleaved_registrations_and_deletions(spark):
    # Made-up accounts and requests, including a duplicate stored email, a
    # re-registration after deletion, a repeated request row and bad bodies.
    t = datetime(2024, 1, 1)
    reg = lambda e, p="secret123": json.dumps({"forename": "A", "surname": "B", "email": e, "password": p})
    accounts_pd = pd.DataFrame(
        [
            (1, "x@shop.example", "d1", "X", "Y", "customer"),
            (2, "X@Shop.example", "d2", "X", "Y", "courier"),
            (3, "z@shop.example", "d3", "Z", "Y", "customer"),
        ],
        columns=["id", "email", "password_digest", "forename", "surname", "user_type"],
    )
    rows = [
        (1, "register_customer", None, reg("x@shop.example")),
        (2, "delete", "x@shop.example", None),
        (3, "register_courier", None, reg("X@SHOP.example")),
        (4, "delete", "X@shop.example", None),
        (5, "register_courier", None, reg("x@shop.example")),
        (5, "register_courier", None, reg("x@shop.example")),
        (6, "delete", "x@shop.example", None),
        (7, "delete", "x@shop.example", None),
        (8, "register_customer", None, reg("new@shop.example", "short")),
        (9, "register_customer", None, reg("new@shop.example")),
        (10, "register_customer", None, "{not json"),
        (11, "delete", None, None),
        (12, "register_customer", None, reg("z@shop.example")),
        (13, "delete", "nobody@shop.example", None),
    ]
    requests_pd = pd.DataFrame(
        [(s, t, a, e, "customer" if e else None, b) for s, a, e, b in rows],
        columns=["seq", "ts", "action", "email", "role", "body"],
    )
    _run(spark, requests_pd, accounts_pd)


def test_sample_account_log(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    requests_pd = pd.read_parquet(os.path.join(root, "api_requests.parquet"))
    requests_pd = requests_pd.astype(object).where(requests_pd.notna(), None)
    accounts_pd = pd.read_parquet(os.path.join(root, "accounts.parquet"))
    _run(spark, requests_pd, accounts_pd)
