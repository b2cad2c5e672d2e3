"""Order intake jobs over the API request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlane.operators import conversion, orders
from marketlane.sources.tables import Store


def _intake(spark: SparkSession, root: str) -> orders.OrderIntake:
    s = Store(spark, root)
    return orders.intake_orders(s.requests("order"), s.products, s.shop_orders)


def order_request_items(spark: SparkSession, root: str) -> DataFrame:
    """Every order request's basket broken into numbered items with raw JSON values."""
    return orders.order_request_items(Store(spark, root).requests("order"))


def order_request_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """First broken rule of every order request's body, or none."""
    s = Store(spark, root)
    return orders.order_request_verdicts(s.requests("order"), s.products)


def order_intake(spark: SparkSession, root: str) -> DataFrame:
    """Verdict, new order id, exact price and amount due of every order request."""
    return _intake(spark, root).verdicts


def order_lines_from_requests(spark: SparkSession, root: str) -> DataFrame:
    """The order lines created by accepted order requests."""
    return _intake(spark, root).lines


def escrow_opening(spark: SparkSession, root: str) -> DataFrame:
    """The escrow opened for each accepted order request."""
    return _intake(spark, root).escrows.select(
        "order_id", "customer", "amount_due", "paid", "courier", "closed"
    )


def search_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per search term, how often the customer's next order contains a product that the search had found."""
    s = Store(spark, root)
    return conversion.search_conversion(s.requests("search"), _intake(spark, root), s.products, s.category_product, s.categories)
