"""Catalog loading compared with a line-by-line model of applying uploads in order."""

import math
import os

import pandas as pd
import pytest

from marketlane.operators import catalog
from marketlane.sources.schemas import SCHEMAS


def _price(text):
    import re

    t = text.strip()
    pattern = r"[+-]?((\d(_?\d)*)?\.\d(_?\d)*([eE][+-]?\d(_?\d)*)?|\d(_?\d)*\.?([eE][+-]?\d(_?\d)*)?|inf|infinity|nan)"
    if not re.fullmatch(pattern, t, flags=re.IGNORECASE):
        return None
    return float(t)


def model(lines, products, categories, links):
    """Apply uploads one at a time, the way a single-threaded loader would."""
    names = set(products["name"])
    cat_names = {}
    for cid, name in sorted(zip(categories["id"], categories["name"])):
        cat_names.setdefault(name, cid)
    next_pid = max(products["id"], default=0) + 1
    next_cid = max(categories["id"], default=0) + 1
    next_lid = max(links["id"], default=0) + 1
    out = {}
    new_products, new_cats, new_links = [], [], []
    for upload_id, group in sorted(lines.groupby("upload_id"), key=lambda g: g[0]):
        rows = group.sort_values("line_no")
        error, seen, parsed = None, set(), []
        for line_no, line in zip(rows["line_no"], rows["line"]):
            fields = line.split(",")
            if len(fields) != 3:
                error = f"Incorrect number of values on line {line_no}."
                break
            price = _price(fields[2])
            if price is None or price <= 0:
                error = f"Incorrect price on line {line_no}."
                break
            if fields[1] in names or fields[1] in seen:
                error = f"Product {fields[1]} already exists."
                break
            seen.add(fields[1])
            parsed.append((line_no, fields[0].split("|"), fields[1], price))
        n = len(rows)
        if error:
            out[upload_id] = (False, error, n, 0, 0, 0)
            continue
        added_cats = 0
        n_links = 0
        for line_no, cats, name, price in parsed:
            names.add(name)
            new_products.append((next_pid, name, price))
            for c in cats:
                if c not in cat_names:
                    cat_names[c] = next_cid
                    new_cats.append((next_cid, c))
                    next_cid += 1
                    added_cats += 1
                new_links.append((next_lid, next_pid, cat_names[c]))
                next_lid += 1
                n_links += 1
            next_pid += 1
        out[upload_id] = (True, None, n, len(parsed), added_cats, n_links)
    return out, new_products, new_cats, new_links


def _frame(spark, rows, name):
    return spark.createDataFrame(rows, SCHEMAS[name])


def _check(spark, lines_pd, products_pd, categories_pd, links_pd):
    lines = _frame(spark, list(lines_pd.itertuples(index=False)), "catalog_lines")
    products = _frame(spark, list(products_pd.itertuples(index=False)), "products")
    categories = _frame(spark, list(categories_pd.itertuples(index=False)), "categories")
    links = _frame(spark, list(links_pd.itertuples(index=False)), "category_product")
    got = catalog.load_uploads(lines, products, categories, links)
    want, new_p, new_c, new_l = model(lines_pd, products_pd, categories_pd, links_pd)
    rows = {r["upload_id"]: (r["accepted"], r["error"], r["lines"], r["products_added"],
                             r["categories_added"], r["links_added"]) for r in got.uploads.collect()}
    assert rows == want
    got_p = sorted((r.id, r.name, r.price) for r in got.new_products.collect())
    assert [(a, b) for a, b, _ in got_p] == [(a, b) for a, b, _ in sorted(new_p)]
    for (_, _, x), (_, _, y) in zip(got_p, sorted(new_p)):
        assert (math.isnan(x) and math.isnan(y)) or x == y
    assert sorted(tuple(r) for r in got.new_categories.collect()) == sorted(new_c)
    assert sorted(tuple(r) for r in got.new_links.collect()) == sorted(new_l)


def test_small_uploads_in_order(spark):
    # Made-up uploads: a good one, one repeating its name, one with a bad price
    # before a repeated name, a good one after a rejected one, odd prices and tokens.
    lines = pd.DataFrame(
        [
            (1, 0, "a|b,Lamp,1.5"),
            (1, 1, "b||b,Desk,2_0"),
            (2, 0, "c,Chair,3"),
            (2, 1, "a,Lamp,4"),
            (3, 0, "x,Sofa,-1"),
            (3, 1, "x,Lamp,1"),
            (4, 0, "x,Sofa,nan"),
            (4, 1, "y,Bed, 1e3\r"),
            (5, 0, ""),
            (6, 0, "z,Rug,inf"),
            (6, 1, "z,Rug,2"),
            (7, 0, "q,Stored,1"),
            (8, 0, "Old,Chair,1"),
        ],
        columns=["upload_id", "line_no", "line"],
    )
    products = pd.DataFrame([(5, "Stored", 1.0)], columns=["id", "name", "price"])
    categories = pd.DataFrame([(3, "Old"), (9, "a")], columns=["id", "name"])
    links = pd.DataFrame([(4, 5, 3)], columns=["id", "product_id", "category_id"])
    _check(spark, lines, products, categories, links)


def test_sample_uploads(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    read = lambda t: pd.read_parquet(os.path.join(root, f"{t}.parquet"))
    _check(spark, read("catalog_lines"), read("products"), read("categories"), read("category_product"))
