"""Customer jobs: scores, reorder predictions and recommendations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.operators import customers
from marketlane.session import scratch_path
from marketlane.sources.tables import Store


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every customer scored from 1 to 5 by last order, number of orders and money spent."""
    return customers.customer_rfm_scores(Store(spark, root).shop_orders)


def customer_reorder_prediction(spark: SparkSession, root: str, days: int = 60, path: str | None = None) -> DataFrame:
    """How likely each customer was to order in the last ``days`` of the orders, judged by earlier orders only.

    The same predictions for the days after the latest order, learned from all
    orders, are written to ``path``: these are the ones to act on, and the
    returned ones show how far to trust them.
    """
    orders = Store(spark, root).shop_orders.select("email", "time")
    latest = orders.agg(F.max("time")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "customer string, probability double")
    after = latest + timedelta(microseconds=1)
    coming = customers.ReorderModel(orders, after, days).predict(orders, after)
    coming.write.parquet(path or scratch_path(spark, "reorder-predictions"))
    cutoff = latest - timedelta(days=days)
    return customers.ReorderModel(orders, cutoff, days).predict(orders, cutoff)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for every customer that are not on their earlier orders."""
    s = Store(spark, root)
    return customers.product_recommendations(s.shop_orders, s.order_product, s.products)
