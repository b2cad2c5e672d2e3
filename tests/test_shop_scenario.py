"""A whole shop scenario: upload a catalog, search it, order, deliver and report.

The catalog, searches, baskets and expected reports form the shop's
acceptance scenario; wallet addresses are made up for the test.
"""

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketlane.operators import catalog, escrow, orders, reports, search
from marketlane.sources.files import read_catalog_files
from marketlane.sources.schemas import SCHEMAS

CATALOG = [
    "Category0,Product0,27.34",
    "Category0,Product1,41.44",
    "Category1|Category2,Product2,29.89",
    "Category2,Product3,37.36",
    "Category6,Product4,13.64",
    "Category3,Product5,26.33",
    "Category5,Product6,20.09",
    "Category4,Product7,47.75",
    "Category4,Product8,15.47",
    "Category0,Product9,41.3",
    "Category0|Category1|Category2,Product10,17.98",
]


def _upload(spark, lines):
    folder = tempfile.mkdtemp(prefix="catalog-")
    with open(os.path.join(folder, "upload.csv"), "w") as f:
        f.write("\n".join(lines))
    return read_catalog_files(spark, folder)


def _empty(spark, name):
    return spark.createDataFrame([], SCHEMAS[name])


def _load_into_empty(spark, lines):
    return catalog.load_uploads(
        _upload(spark, lines), _empty(spark, "products"), _empty(spark, "categories"), _empty(spark, "category_product")
    )


@pytest.fixture(scope="module")
def store(spark):
    return _load_into_empty(spark, CATALOG)


def test_catalog_load(store):
    rows = store.uploads.collect()
    assert [(r.accepted, r.products_added, r.categories_added, r.links_added) for r in rows] == [(True, 11, 7, 14)]
    products = {r.name: (r.id, r.price) for r in store.products.collect()}
    assert products["Product0"] == (1, 27.34) and products["Product10"] == (11, 17.98)


@pytest.mark.parametrize(
    "line, error",
    [
        (2, "Incorrect number of values on line 2."),
        (1, "Incorrect price on line 1."),
    ],
)
def test_rejected_uploads(spark, line, error):
    broken = list(CATALOG)
    broken[line] = "Category1|Category2,Product2" if line == 2 else "Category0,Product1,x"
    load = _load_into_empty(spark, broken)
    assert [(r.accepted, r.error) for r in load.uploads.collect()] == [(False, error)]


def test_negative_price_and_repeated_upload(spark, store):
    broken = list(CATALOG)
    broken[1] = "Category0,Product1,-1.2"
    load = _load_into_empty(spark, broken)
    assert load.uploads.first().error == "Incorrect price on line 1."
    again = catalog.load_uploads(_upload(spark, CATALOG[:2]), store.products, store.categories, store.links)
    assert again.uploads.first().error == "Product Product0 already exists."


@pytest.mark.parametrize(
    "name, category, products, categories",
    [
        (None, None, 11, 7),
        ("0", None, {"Product0", "Product10"}, {"Category0", "Category1", "Category2"}),
        ("2", None, {"Product2"}, {"Category1", "Category2"}),
        (None, "5", {"Product6"}, {"Category5"}),
        (None, "5,name=0", set(), set()),
        ("0", "1", {"Product10"}, {"Category1"}),
    ],
)
def test_search(store, name, category, products, categories):
    found = search.search_products(store.products, store.links, store.categories, name, category).collect()
    cats = search.search_categories(store.products, store.links, store.categories, name, category).collect()
    if isinstance(products, int):
        assert (len(found), len(cats)) == (products, categories)
        return
    assert {r.name for r in found} == products
    assert {r.name for r in cats} == categories
    if name == "0" and category == "1":
        assert found[0].categories == ["Category0", "Category1", "Category2"]


WALLET = "0x" + "5" * 40  # made-up customer wallet
BASKETS = {
    1: [("Product0", 2), ("Product1", 3)],
    2: [("Product0", 2), ("Product1", 8)],
    3: [("Product4", 22), ("Product6", 22)],
    4: [("Product5", 30)],
}


def _requests(spark, store):
    ids = {r.name: r.id for r in store.products.collect()}
    t = datetime(2024, 5, 1)
    rows = []
    for seq, basket in BASKETS.items():
        items = ", ".join(f'{{"id": {ids[n]}, "quantity": {q}}}' for n, q in basket)
        body = f'{{"requests": [{items}], "address": "{WALLET}"}}'
        rows.append((seq, t + timedelta(minutes=seq), "order", "jane@shop.example", "customer", body))
    return spark.createDataFrame(rows, SCHEMAS["api_requests"])


def test_order_prices_and_payouts(spark, store):
    intake = orders.intake_orders(_requests(spark, store), store.products, spark.createDataFrame([], SCHEMAS["shop_orders"]))
    got = {r.order_id: (float(r.price), r.amount_due) for r in intake.verdicts.collect()}
    assert got == {1: (179.0, 179), 2: (386.2, 387), 3: (742.06, 743), 4: (789.9, 790)}
    due = intake.escrows.select(
        "order_id",
        escrow.courier_share(F.col("amount_due")).alias("c"),
        escrow.owner_share(F.col("amount_due")).alias("o"),
    ).collect()
    splits = {r.order_id: (r.c, r.o) for r in due}
    assert splits == {1: (35, 115), 2: (77, 248), 3: (148, 476), 4: (158, 505)}
    residual = {k: p - c - o for k, ((_, p), (c, o)) in zip(got, zip(got.values(), splits.values()))}
    assert residual == {1: 29, 2: 62, 3: 119, 4: 127}


@pytest.mark.parametrize(
    "statuses, product_report, ranking",
    [
        ({1: "COMPLETE", 2: "CREATED"}, {"Product0": (2, 2), "Product1": (3, 8)}, [0, 1, 2, 3, 4, 5, 6]),
        ({1: "COMPLETE", 2: "COMPLETE", 3: "COMPLETE"},
         {"Product0": (4, 0), "Product1": (11, 0), "Product4": (22, 0), "Product6": (22, 0)}, [5, 6, 0, 1, 2, 3, 4]),
        ({1: "COMPLETE", 2: "COMPLETE", 3: "COMPLETE", 4: "COMPLETE"},
         {"Product0": (4, 0), "Product1": (11, 0), "Product4": (22, 0), "Product5": (30, 0), "Product6": (22, 0)},
         [3, 5, 6, 0, 1, 2, 4]),
    ],
)
def test_report_checkpoints(spark, store, statuses, product_report, ranking):
    ids = {r.name: r.id for r in store.products.collect()}
    t = datetime(2024, 5, 1)
    order_rows = [(o, s, 0.0, t, "jane@shop.example", f"0x{o:040x}") for o, s in statuses.items()]
    order_df = spark.createDataFrame(order_rows, SCHEMAS["shop_orders"])
    line_rows, n = [], 0
    for o in statuses:
        for name, q in BASKETS[o]:
            n += 1
            line_rows.append((n, q, ids[name], o))
    lines = spark.createDataFrame(line_rows, SCHEMAS["order_product"])
    got = {r.name: (r.sold, r.waiting) for r in reports.product_statistics(store.products, order_df, lines).collect()}
    assert got == product_report
    ranked = reports.category_statistics(store.categories, store.links, store.products, order_df, lines)
    order = [int(r.name.removeprefix("Category")) for r in ranked.orderBy("rank").collect()]
    assert order == ranking
