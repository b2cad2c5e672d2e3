"""Whether customers order what they searched for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions.ordering import in_ranges, running
from marketlane.functions.text import like_contains_col
from marketlane.operators.orders import OrderIntake
from marketlane.operators.requests import search_terms
from marketlane.operators.search import product_catalog
from marketlane.operators.search_hits import search_parameters


def next_orders(searches: DataFrame, orders: DataFrame) -> DataFrame:
    """``searches`` (seq, customer, ...) with ``order_seq``, the same customer's first order after the search, or NULL.

    Both logs are read backwards as one, so the next order is the latest one
    seen; a customer with very many searches is spread over many tasks.
    """
    backwards = searches.select("customer", (-F.col("seq")).alias("at"), F.lit(None).cast("long").alias("order_at"))
    backwards = backwards.unionByName(orders.select("customer", (-F.col("seq")).alias("at"), (-F.col("seq")).alias("order_at")))
    seen = running(in_ranges(backwards, ["customer", "at"]), ["customer"], ["at"], maxima={"next_at": F.col("order_at")})
    following = seen.filter(F.col("order_at").isNull()).select((-F.col("at")).alias("seq"), (-F.col("next_at")).alias("order_seq"))
    return searches.join(following, "seq", "left")


def search_conversion(requests: DataFrame, intake: OrderIntake, products: DataFrame, links: DataFrame, categories: DataFrame) -> DataFrame:
    """Per search term: searches, those followed by an order, and those whose next order has a product that the search had found."""
    customers = requests.filter(F.col("email").isNotNull()).select("seq", F.lower("email").alias("customer"))
    searches = search_terms(requests).select("seq", "term").join(search_parameters(requests), "seq").join(customers, "seq")
    accepted = intake.verdicts.filter("accepted").select("seq", "order_id")
    orders = intake.orders.select(F.col("id").alias("order_id"), F.lower("email").alias("customer")).join(accepted, "order_id")
    # Equal searches before the same order convert together.
    wanted = next_orders(searches, orders).groupBy("term", "name", "category", "order_seq").agg(F.count(F.lit(1)).alias("n"))

    items = intake.lines.join(accepted, "order_id").select(F.col("seq").alias("order_seq"), F.col("product_id").alias("id")).distinct()
    bought = items.join(product_catalog(products, links, categories).select("id", F.col("name").alias("product"), "categories"), "id")
    in_category = F.col("category").isNull() | F.exists("categories", lambda c: like_contains_col(c, F.col("category")))
    found = (
        wanted.join(bought, "order_seq")
        .filter(like_contains_col(F.col("product"), F.col("name")) & in_category)
        .select("name", "category", "order_seq", F.lit(True).alias("found")).distinct()
    )
    same = F.col("w.category").eqNullSafe(F.col("f.category")) & (F.col("w.name") == F.col("f.name")) & (F.col("w.order_seq") == F.col("f.order_seq"))
    return wanted.alias("w").join(found.alias("f"), same, "left").groupBy("term").agg(
        F.sum("n").alias("searches"),
        F.coalesce(F.sum(F.when(F.col("w.order_seq").isNotNull(), F.col("n"))), F.lit(0)).alias("followed"),
        F.coalesce(F.sum(F.when(F.col("found"), F.col("n"))), F.lit(0)).alias("converted"),
    )
