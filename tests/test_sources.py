"""Declared-schema reads and raw request logs."""

import hashlib
import json
import os
import tempfile

import pytest

from marketlane.sources.files import read_request_log
from marketlane.sources.tables import SchemaMismatch, from_database, read_table
from marketlane.streaming.batches import last_progress


def test_schema_mismatch_fails_early(spark):
    folder = tempfile.mkdtemp(prefix="schema-")
    spark.createDataFrame([(1, "x")], "id string, name string").write.parquet(f"{folder}/categories.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "categories")
    spark.createDataFrame([(1,)], "id long").write.parquet(f"{folder}/products.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "products")


def test_request_log_keeps_raw_bodies(spark):
    # Made-up requests, one with an object body, one with a non-object body and one without.
    folder = tempfile.mkdtemp(prefix="requests-")
    rows = [
        {"seq": 1, "ts": "2024-01-01T10:00:00", "action": "order", "email": "a@x.example", "role": "customer",
         "body": {"requests": [{"id": 1.0, "quantity": "2"}], "address": "0x1"}},
        {"seq": 2, "ts": "2024-01-01T10:00:01.250000", "action": "search", "email": "a@x.example", "role": "customer",
         "body": [1, 2]},
        {"seq": 3, "ts": "2024-01-01T10:00:02", "action": "status", "email": "a@x.example", "role": "customer"},
    ]
    with open(os.path.join(folder, "log.json"), "w") as f:
        f.write("\n".join(json.dumps(r) for r in rows))
    got = {r.seq: r for r in read_request_log(spark, folder).collect()}
    assert json.loads(got[1].body) == rows[0]["body"]
    assert '1.0' in got[1].body
    assert json.loads(got[2].body) == [1, 2]
    assert got[3].body is None
    assert got[2].ts.microsecond == 250000


def test_database_accounts_never_carry_passwords(spark):
    # A made-up account.
    raw = spark.createDataFrame([(1, "a@x.example", "secret", "A", "B", "customer")], "id int, email string, password string, forename string, surname string, user_type string")
    row = from_database(raw, "accounts").first()
    assert row.password_digest == hashlib.sha256(b"secret").hexdigest() and "password" not in row.asDict()


def test_only_a_missing_folder_means_no_progress(spark):
    folder = tempfile.mkdtemp(prefix="progress-")
    assert last_progress(spark, f"{folder}/none", 5) is None
    os.makedirs(f"{folder}/progress/batch_id=0")
    with open(f"{folder}/progress/batch_id=0/part-0.parquet", "w") as f:
        f.write("deliberately not a Parquet file")
    with pytest.raises(Exception):
        last_progress(spark, folder, 5)
