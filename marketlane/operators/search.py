"""Catalog search: products with all their category names, filtered by terms.

A term matches when ``lower(text) LIKE lower('%' || term || '%')``; ``%`` and
``_`` inside a term are wildcards and nothing else is special.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.functions.ordering import within_key_rank
from marketlane.functions.text import like_contains
from marketlane.session import fixed


def linked_catalog(products: DataFrame, links: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product with the sorted distinct names of its existing categories and the number of its links to them."""
    names = (
        links.select("product_id", "category_id")
        .join(categories.select(F.col("id").alias("category_id"), "name"), "category_id")
        .groupBy("product_id")
        .agg(F.array_sort(F.collect_set("name")).alias("categories"), F.count(F.lit(1)).alias("links"))
    )
    return (
        products.select("id", "name", "price")
        .join(names, products.id == names.product_id, "left")
        .select(
            "id",
            "name",
            "price",
            F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
            F.coalesce("links", F.lit(0)).alias("links"),
        )
    )


def product_catalog(products: DataFrame, links: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product with the sorted distinct names of its existing categories."""
    return linked_catalog(products, links, categories).drop("links")


def _products_in_matching_categories(
    links: DataFrame, categories: DataFrame, category: str
) -> DataFrame:
    matching = categories.filter(like_contains(F.col("name"), category)).select(
        F.col("id").alias("category_id")
    )
    return links.select("product_id", "category_id").join(matching, "category_id", "left_semi")


def search_products(
    products: DataFrame,
    links: DataFrame,
    categories: DataFrame,
    name: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Products whose name matches ``name`` with a category matching ``category``."""
    chosen = products
    if name is not None:
        chosen = chosen.filter(like_contains(F.col("name"), name))
    if category is not None:
        holders = _products_in_matching_categories(links, categories, category)
        chosen = chosen.join(holders, chosen.id == holders.product_id, "left_semi")
    return product_catalog(chosen, links, categories)


def search_categories(
    products: DataFrame,
    links: DataFrame,
    categories: DataFrame,
    name: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Categories matching ``category`` that hold a product matching ``name``.

    Without ``name`` empty categories qualify too.
    """
    chosen = categories.select("id", "name")
    if category is not None:
        chosen = chosen.filter(like_contains(F.col("name"), category))
    if name is not None:
        hits = products.filter(like_contains(F.col("name"), name)).select(
            F.col("id").alias("product_id")
        )
        holding = links.select("product_id", "category_id").join(hits, "product_id", "left_semi")
        chosen = chosen.join(holding, chosen.id == holding.category_id, "left_semi")
    return chosen


def empty_categories(categories: DataFrame, links: DataFrame, products: DataFrame) -> DataFrame:
    """Categories with no link to an existing product."""
    used = links.join(
        products.select(F.col("id").alias("product_id")), "product_id", "left_semi"
    ).select("category_id")
    return categories.join(used, categories.id == used.category_id, "left_anti").select("id", "name")


def category_product_counts(
    categories: DataFrame, links: DataFrame, products: DataFrame
) -> DataFrame:
    """Per category: distinct existing products, link rows, and their price range.

    ``median_price`` is the lower middle price (the ceil(n/2)-th ascending). It
    is picked by rank from one global (category, price) numbering, so a
    category holding a large share of the products is not sorted or buffered
    in one task.
    """
    link_counts = links.groupBy("category_id").agg(F.count(F.lit(1)).alias("links"))
    members = (
        links.select("category_id", "product_id")
        .distinct()
        .join(products.select(F.col("id").alias("product_id"), "price"), "product_id")
    )
    members = fixed(members)
    prices = members.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )
    ranked = within_key_rank(members, ["category_id"], ["price", "product_id"], "_rank")
    medians = ranked.join(prices.select("category_id", "products"), "category_id").filter(
        F.col("_rank") == F.ceil(F.col("products") / 2)
    ).select("category_id", F.col("price").alias("median_price"))
    prices = prices.join(medians, "category_id", "left")
    return (
        categories.select("id", "name")
        .join(link_counts, categories.id == link_counts.category_id, "left")
        .drop("category_id")
        .join(prices, categories.id == prices.category_id, "left")
        .select(
            "id",
            "name",
            F.coalesce("products", F.lit(0)).cast("long").alias("products"),
            F.coalesce("links", F.lit(0)).cast("long").alias("links"),
            "min_price",
            "max_price",
            "avg_price",
            "median_price",
        )
    )


def iso_timestamp(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, with ``.ffffff`` appended when microseconds are not zero."""
    # Casting a TIMESTAMP_NTZ to text involves no time zone (formatting would).
    text = ts.cast("string")
    base = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8))
    micros = F.lpad(
        (F.date_part(F.lit("SECOND"), ts) * 1_000_000 % 1_000_000).cast("long").cast("string"), 6, "0"
    )
    return F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))


def order_history(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    links: DataFrame,
    categories: DataFrame,
    email: str | None = None,
) -> DataFrame:
    """Every order (or one customer's, ignoring case) with its products as customers see them.

    A product repeated on an order is shown once, with the quantity of its
    line with the lowest id; lines of unknown products are left out.
    """
    if email is not None:
        orders = orders.filter(F.lower("email") == email.lower())
    first_lines = lines.groupBy("order_id", "product_id").agg(F.min_by("quantity", "id").alias("quantity"))
    catalog = product_catalog(products, links, categories).withColumnRenamed("id", "product_id")
    shown = first_lines.join(catalog, "product_id").select(
        "order_id", F.struct("name", "categories", "price", "quantity").alias("_item")
    )
    baskets = shown.groupBy("order_id").agg(
        F.transform(
            F.array_sort(F.collect_list("_item")),
            lambda x: F.struct(
                x["categories"].alias("categories"),
                x["name"].alias("name"),
                x["price"].alias("price"),
                x["quantity"].alias("quantity"),
            ),
        ).alias("products")
    )
    empty = F.array().cast("array<struct<categories:array<string>,name:string,price:double,quantity:bigint>>")
    return (
        orders.select(F.col("id").alias("order_id"), "email", "price", "status", "time")
        .join(baskets, "order_id", "left")
        .select(
            "order_id",
            "email",
            F.coalesce("products", empty).alias("products"),
            "price",
            "status",
            iso_timestamp(F.col("time")).alias("timestamp"),
        )
    )


def courier_queue(orders: DataFrame) -> DataFrame:
    """Orders waiting for a courier: every order in status CREATED, paid or not."""
    return orders.filter(F.col("status") == "CREATED").select("id", "email")
