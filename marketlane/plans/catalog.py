"""Catalog jobs: parse and judge upload lines, load uploads, search the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.operators import catalog, search
from marketlane.session import fixed, scratch_path
from marketlane.sources.files import read_joined_lines
from marketlane.sources.sinks import write_joined_lines
from marketlane.sources.tables import Store


def catalog_line_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every upload line split into category tokens, product name and price."""
    return catalog.parse_catalog(Store(spark, root).catalog_lines)


def catalog_line_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """First broken rule of every upload line, within its own upload."""
    s = Store(spark, root)
    return catalog.line_verdicts(catalog.parse_catalog(s.catalog_lines), s.products)


def load_catalog_uploads(spark: SparkSession, root: str) -> catalog.CatalogLoad:
    s = Store(spark, root)
    return catalog.load_uploads(s.catalog_lines, s.products, s.categories, s.category_product)


def catalog_upload(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: accepted or the first error, and what it added."""
    return load_catalog_uploads(spark, root).uploads


def catalog_categories_after_uploads(spark: SparkSession, root: str) -> DataFrame:
    """The categories table after all accepted uploads are merged in."""
    return load_catalog_uploads(spark, root).categories


def catalog_products_after_uploads(spark: SparkSession, root: str) -> DataFrame:
    """The products table after all accepted uploads are appended."""
    return load_catalog_uploads(spark, root).products


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every product with all its category names."""
    s = Store(spark, root)
    return search.product_catalog(s.products, s.category_product, s.categories)


def catalog_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the stored catalog as one upload file that another shop can load, and return its lines as read back.

    The parts under ``path/upload``, joined in order of their paths, are the
    file; ``path/held_back`` lists the products that no upload could carry, each with its reason.
    """
    path = path or scratch_path(spark, "catalog-export")
    lines = fixed(catalog.export_lines(product_catalog(spark, root)))
    lines.filter("reason IS NOT NULL").select("id", "reason").write.parquet(f"{path}/held_back")
    kept = lines.filter("reason IS NULL")
    written = write_joined_lines(kept, "id", f"{path}/upload")
    back = read_joined_lines(spark, f"{path}/upload") if written else kept.select(F.col("id").alias("line_no"), "line")
    return catalog.parse_catalog(back.withColumn("upload_id", F.lit(1))).select("line_no", "categories", "name", "price")


def search_products(
    spark: SparkSession, root: str, name: str | None = None, category: str | None = None
) -> DataFrame:
    """Products matching a name term that have a category matching a category term."""
    s = Store(spark, root)
    return search.search_products(s.products, s.category_product, s.categories, name, category)


def search_categories(
    spark: SparkSession, root: str, name: str | None = None, category: str | None = None
) -> DataFrame:
    """Categories matching a category term that hold a product matching a name term."""
    s = Store(spark, root)
    return search.search_categories(s.products, s.category_product, s.categories, name, category)


def empty_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories that hold no existing product."""
    s = Store(spark, root)
    return search.empty_categories(s.categories, s.category_product, s.products)


def category_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size and price range of every category."""
    s = Store(spark, root)
    return search.category_product_counts(s.categories, s.category_product, s.products)


def order_history(spark: SparkSession, root: str, email: str | None = None) -> DataFrame:
    """Every order with its products, categories, quantities, price, status and time."""
    s = Store(spark, root)
    # Repeated export rows are exact copies, so the first line per product is
    # the same with or without them; no de-duplication pass is needed.
    return search.order_history(s.shop_orders, s.order_product, s.products, s.category_product, s.categories, email)


def courier_queue(spark: SparkSession, root: str) -> DataFrame:
    """Orders in status CREATED, waiting for a courier."""
    return search.courier_queue(Store(spark, root).shop_orders)


def search_request_hits(spark: SparkSession, root: str) -> DataFrame:
    """How many products and categories every logged search returns."""
    from marketlane.operators import search_hits

    s = Store(spark, root)
    return search_hits.search_request_hits(s.requests("search"), s.products, s.category_product, s.categories)


def zero_result_searches(spark: SparkSession, root: str) -> DataFrame:
    """Search parameter pairs that returned no products, with how often they were asked."""
    from marketlane.operators import search_hits

    return search_hits.zero_result_searches(search_request_hits(spark, root))
