"""Report jobs over a folder of shop tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.jsontext import ascii_string
from marketlane.operators import reports
from marketlane.session import fixed, scratch_path
from marketlane.sources.sinks import document_entries, document_head, write_document
from marketlane.sources.tables import Store


def product_statistics_report(spark: SparkSession, root: str) -> DataFrame:
    """Per product name, quantity sold in completed orders and waiting in open ones."""
    s = Store(spark, root)
    return reports.product_statistics(s.products, s.shop_orders, s.order_product)


def category_statistics_report(spark: SparkSession, root: str) -> DataFrame:
    """Every category ranked by completed quantity sold, ties by name."""
    s = Store(spark, root)
    return reports.category_statistics(
        s.categories, s.category_product, s.products, s.shop_orders, s.order_product
    )


def monthly_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per product and month of ordering, quantities sold and still waiting."""
    s = Store(spark, root)
    return reports.monthly_product_sales(s.products, s.shop_orders, s.order_product)


def daily_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Completed quantity and revenue per category and day of order."""
    s = Store(spark, root)
    return reports.daily_category_sales(
        s.shop_orders, s.order_product, s.products, s.category_product, s.categories
    )


def category_sales_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a category sold far more or far less than in the four weeks before."""
    return reports.category_sales_alerts(daily_category_sales(spark, root))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's completed revenue and its share of all category revenue."""
    s = Store(spark, root)
    return reports.category_revenue_share(
        s.shop_orders, s.order_product, s.products, s.category_product, s.categories
    )


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k products with the highest revenue from completed orders."""
    s = Store(spark, root)
    return reports.top_products_by_revenue(s.shop_orders, s.order_product, s.products, k)


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer email: orders, completed orders, value, first and last order."""
    return reports.customer_order_summary(Store(spark, root).shop_orders)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many orders have each number of lines, empty orders included."""
    s = Store(spark, root)
    return reports.basket_size_distribution(s.shop_orders, s.order_product)


def order_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Every order's total recomputed from its lines, flagged where it disagrees."""
    s = Store(spark, root)
    return reports.order_price_check(s.shop_orders, s.order_product, s.products)


def never_ordered_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that appear on no order line."""
    s = Store(spark, root)
    return reports.never_ordered_products(s.products, s.order_product)


def repeat_purchase_products(spark: SparkSession, root: str) -> DataFrame:
    """Per product, buyers on completed orders and buyers who came back for it."""
    s = Store(spark, root)
    return reports.repeat_purchase_products(s.shop_orders, s.order_product, s.products)


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per month of ordering, orders per status and paid escrows."""
    s = Store(spark, root)
    return reports.order_status_funnel(s.shop_orders, s.escrows)


def unpaid_order_aging(spark: SparkSession, root: str, as_of: str = "2027-01-01 00:00:00") -> DataFrame:
    """Unpaid created orders bucketed by age at ``as_of``."""
    s = Store(spark, root)
    return reports.unpaid_order_aging(s.shop_orders, s.escrows, as_of)


def write_product_statistics_report(spark: SparkSession, root: str, out: str) -> None:
    """Write the product report as ``{"statistics": [{name, sold, waiting}, ...]}``."""
    from pyspark.sql import functions as F

    from marketlane.sources.sinks import write_report

    df = product_statistics_report(spark, root)
    write_report(df, out, F.struct("name", "sold", "waiting"), [F.col("name")])


def write_category_statistics_report(spark: SparkSession, root: str, out: str) -> None:
    """Write the category ranking as ``{"statistics": [name, ...]}`` in rank order."""
    from pyspark.sql import functions as F

    from marketlane.sources.sinks import write_report

    write_report(category_statistics_report(spark, root), out, F.col("name"), [F.col("rank")])


def product_co_purchase(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    """Pairs of products bought together on at least ``min_orders`` orders."""
    s = Store(spark, root)
    return reports.product_co_purchase(s.shop_orders, s.order_product, s.products, min_orders)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first order, how many of its customers order again in each later month."""
    return reports.customer_cohort_retention(Store(spark, root).shop_orders)


def product_statistics_document(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the product sales report as one JSON document of any size, ordered by name; the place of every entry in it."""
    name = ascii_string(F.col("name"))
    entry = F.concat(F.lit('{"name": '), name, F.lit(', "sold": '), F.col("sold"), F.lit(', "waiting": '), F.col("waiting"), F.lit("}"))
    report = product_statistics_report(spark, root).select("name", entry.alias("entry"))
    entries = fixed(document_entries(report, "name", document_head("statistics")))
    return write_document(entries, path or scratch_path(spark, "product-statistics"))
