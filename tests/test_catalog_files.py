"""Upload files read by many tasks, and the stored catalog written as such a file and loaded by an empty shop."""

import math
import os
from pathlib import Path

import pytest

from marketlane.operators.catalog import export_lines, load_uploads
from marketlane.operators.search import product_catalog
from marketlane.plans.catalog import catalog_export
from marketlane.sources.files import read_catalog_files
from marketlane.sources.tables import Store


@pytest.fixture
def small_blocks(spark):
    """Lets Spark cut files every few hundred bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_files_over_many_tasks_keep_their_lines(spark, tmp_path, small_blocks):
    # Made-up uploads: long, without a last line feed, only a line feed, with a byte order mark, and with carriage returns.
    long = "".join(f"Toys|Größe {i},Thing {i},{i + 1}.5\n" for i in range(200))
    texts = ["\n", "a,b,1", "a,b,1\n\n", "\ufeffa,b,1\nc,d,2", "\ufeffa,b,1\n", "a,b,1\r\nc,d,2\r\n", long, long[:-1]]
    for i, text in enumerate(texts):
        (tmp_path / f"upload-{i}.csv").write_bytes(text.encode())
    got = {}
    for r in read_catalog_files(spark, str(tmp_path), 10).collect():
        assert (r.upload_id, r.line_no) not in got
        got[r.upload_id, r.line_no] = r.line
    assert got == {(10 + i, n): line for i, text in enumerate(texts) for n, line in enumerate(text.split("\n"))}


def _joined(folder: Path) -> str:
    parts = sorted(str(p) for p in folder.rglob("part-*"))
    return b"".join(Path(p).read_bytes() for p in parts).decode()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_an_empty_shop_loads_the_exported_catalog(spark, data_dir, tmp_path, folder):
    root = os.path.join(data_dir, folder)
    rows = catalog_export(spark, root, str(tmp_path / "out")).orderBy("line_no").collect()
    text = _joined(tmp_path / "out" / "upload")
    assert [r.line_no for r in rows] == list(range(len(rows))) and text.count("\n") == len(rows) - 1
    held = {r.id: r.reason for r in spark.read.parquet(str(tmp_path / "out" / "held_back")).collect()}
    s = Store(spark, root)
    stored = [r for r in product_catalog(s.products, s.category_product, s.categories).orderBy("id").collect()]
    assert [(r.name, r.price, r.categories) for r in stored if r.id not in held] == [(r.name, r.price, r.categories) for r in rows]
    assert len(stored) == len(rows) + len(held)

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "upload.csv").write_bytes(text.encode())
    load = load_uploads(read_catalog_files(spark, str(tmp_path / "in")), s.products.limit(0), s.categories.limit(0), s.category_product.limit(0))
    assert [(r.accepted, r.error) for r in load.uploads.collect()] == [(True, None)]
    loaded = product_catalog(load.products, load.links, load.categories).orderBy("id").collect()
    assert [(r.name, r.price, r.categories) for r in loaded] == [(r.name, r.price, r.categories) for r in rows]


def test_products_that_no_upload_can_carry(spark):
    # Made-up products with separators, repeated names and extreme prices.
    rows = [
        (1, "Fine", 1e22, ["b", "a"]), (2, "Fine", 2.0, ["a"]), (3, "No, thanks", 1.0, ["a"]), (4, "Two\nlines", 1.0, ["a"]), (5, "Free", 0.0, ["a"]),
        (6, "Alone", 1.0, []), (7, "Piped", 1.0, ["a|b"]), (8, "Free", 4.989999771118164, [""]), (9, "Endless", math.inf, ["a"]),
    ]
    got = export_lines(spark.createDataFrame(rows, "id long, name string, price double, categories array<string>"))
    lines = {r.id: r.line for r in got.collect() if r.reason is None}
    assert lines == {1: "b|a,Fine,1.0E22", 8: ",Free,4.989999771118164", 9: "a,Endless,Infinity"}
