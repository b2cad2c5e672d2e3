"""Reports written by the jobs."""

import json
import os
import tempfile

import pytest

from marketlane.plans import reports
from marketlane.sources.sinks import document_entries, document_head, write_document


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="sinks-")


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _document(spark, path):
    lines = [r.value for r in spark.read.text(path).collect()]
    assert len(lines) == 1
    return json.loads(lines[0])


def test_category_report_document_in_rank_order(spark, root, out):
    reports.write_category_statistics_report(spark, root, out)
    doc = _document(spark, out)
    ranked = [r.name for r in reports.category_statistics_report(spark, root).orderBy("rank").collect()]
    assert doc == {"statistics": ranked}


def test_product_report_document(spark, root, out):
    reports.write_product_statistics_report(spark, root, out)
    doc = _document(spark, out)
    rows = {r.name: {"name": r.name, "sold": r.sold, "waiting": r.waiting}
            for r in reports.product_statistics_report(spark, root).collect()}
    assert sorted(doc["statistics"], key=lambda x: x["name"]) == [rows[k] for k in sorted(rows)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_document_parts_join_to_one_ordered_document(spark, data_dir, out, folder):
    root = os.path.join(data_dir, folder)
    entries = sorted(reports.product_statistics_document(spark, root, f"{out}/document").collect())
    parts = sorted(p for p in os.listdir(f"{out}/document") if p.startswith("part-"))
    document = "".join(open(f"{out}/document/{p}", newline="").read() for p in parts)
    rows = sorted(reports.product_statistics_report(spark, root).collect(), key=lambda r: r.name)
    assert document == json.dumps({"statistics": [{"name": r.name, "sold": r.sold, "waiting": r.waiting} for r in rows]})
    assert [e.pos for e in entries] == list(range(1, len(rows) + 1))
    assert all(document[e.start : e.start + len(e.entry)] == e.entry for e in entries)


def test_document_without_entries(spark, out):
    none = document_entries(spark.createDataFrame([], "name string, entry string"), "name", document_head("statistics"))
    write_document(none, f"{out}/document")
    assert "".join(open(f"{out}/document/{p}").read() for p in os.listdir(f"{out}/document") if p.startswith("part-")) == '{"statistics": []}'
