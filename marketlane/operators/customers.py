"""What customers are worth, whether they will come back, and what to offer them.

A customer is an order's email in lower case.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlane.functions.common import epoch_micros, micros_between, with_totals
from marketlane.functions.ordering import in_ranges, number_rows, running, unranged, within_key_rank
from marketlane.operators.reports import product_co_purchase
from marketlane.session import fixed

_SCORES = {"recency": "last_order", "frequency": "orders", "monetary": "spent"}
_DAY = 86_400_000_000


def customer_rfm_scores(orders: DataFrame) -> DataFrame:
    """Every customer scored from 1 to 5 by last order, number of orders and money spent.

    A score is 1 plus the whole fifths of all customers that have a strictly
    lower value, so equal values share a score. Each score begins at one value;
    these twelve values are found from counts per distinct value and sent to
    every task as one row.
    """
    customers = fixed(
        orders.groupBy(F.lower("email").alias("customer")).agg(
            F.max("time").alias("last_order"),
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("price").cast("decimal(38,6)")).cast("decimal(38,6)").alias("spent"),
        )
    )
    compared = {"recency": epoch_micros(F.col("last_order")), "frequency": F.col("orders"), "monetary": F.col("spent")}
    compared = {score: value.cast("decimal(38,6)") for score, value in compared.items()}
    values = customers.select(
        F.explode(F.array(*[F.struct(F.lit(score).alias("score"), value.alias("value")) for score, value in compared.items()])).alias("v")
    ).select("v.*")
    counts = values.groupBy("score", "value").agg(F.count(F.lit(1)).alias("n"))
    lower = unranged(running(in_ranges(counts, ["score", "value"]), ["score"], ["value"], sums={"below": F.col("n")}))
    lower = with_totals(lower, customers.agg(F.count(F.lit(1)).alias("all")))
    begins = lower.agg(*[
        F.min(F.when((F.col("score") == score) & (F.col("below") * 5 >= F.col("all") * fifth), F.col("value"))).alias(f"{score}_{fifth}")
        for score in compared for fifth in range(1, 5)
    ])

    def scored(score: str) -> Column:
        reached = [F.coalesce(compared[score] >= F.col(f"{score}_{fifth}"), F.lit(False)).cast("int") for fifth in range(1, 5)]
        return (1 + sum(reached[1:], reached[0])).cast("int").alias(score)

    return with_totals(customers, begins).select("customer", "last_order", "orders", "spent", *[scored(score) for score in _SCORES])


def _at(time: datetime) -> Column:
    return F.lit(str(time)).cast("timestamp_ntz")


def order_habits(orders: DataFrame, at: datetime, days: int) -> DataFrame:
    """Per customer with an order before ``at``: ordering habits until then, and whether an order follows within ``days``."""
    time, now = F.col("time"), _at(at)
    past = time < now

    def since(first: Column) -> Column:
        return F.log1p(micros_between(first, now) / _DAY)

    def recent(window: int) -> Column:
        return F.log1p(F.count_if(past & (time >= _at(at - timedelta(days=window)))))

    return (
        orders.filter(time < _at(at + timedelta(days=days)))
        .groupBy(F.lower("email").alias("customer"))
        .agg(
            F.log1p(F.count_if(past)).alias("orders"),
            since(F.max(F.when(past, time))).alias("since_last"),
            since(F.min(F.when(past, time))).alias("since_first"),
            recent(days).alias("recent"),
            recent(3 * days).alias("less_recent"),
            F.max((~past).cast("double")).alias("again"),
        )
        .filter("orders > 0")
    )


class ReorderModel:
    """The chance that a customer orders again within ``days``, by logistic regression on ordering habits.

    It learns from orders before ``until`` only: habits up to ``days`` earlier,
    and who ordered in the days since. Where all or none of these customers
    did, or there are none, everybody gets the same chance.
    """

    _HABITS = ["orders", "since_last", "since_first", "recent", "less_recent"]

    def __init__(self, orders: DataFrame, until: datetime, days: int) -> None:
        self._days = days
        self._assembler = VectorAssembler(inputCols=self._HABITS, outputCol="habits")
        known = fixed(order_habits(orders.filter(F.col("time") < _at(until)), until - timedelta(days=days), days))
        seen = known.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("again"), F.lit(0.0)).alias("again")).first()
        self._constant = (seen["again"] + 1) / (seen["n"] + 2)
        self._model = None
        if 0 < seen["again"] < seen["n"]:
            regression = LogisticRegression(featuresCol="habits", labelCol="again", regParam=1 / seen["n"])
            self._model = regression.fit(self._assembler.transform(known))

    def predict(self, orders: DataFrame, at: datetime) -> DataFrame:
        """``(customer, probability)`` of an order in the days from ``at``, for every customer with an order before it."""
        habits = order_habits(orders.filter(F.col("time") < _at(at)), at, self._days)
        if self._model is None:
            return habits.select("customer", F.lit(self._constant).alias("probability"))
        scored = self._model.transform(self._assembler.transform(habits))
        return scored.select("customer", vector_to_array("probability")[1].alias("probability"))


def without_last_orders(orders: DataFrame) -> DataFrame:
    """``(order_id, customer)`` of all orders but each customer's last one (latest time, then highest id)."""
    named = orders.select(F.col("id").alias("order_id"), F.lower("email").alias("customer"), "time")
    last = named.groupBy("customer").agg(F.max(F.struct("time", "order_id")).alias("last")).select(F.col("last.order_id").alias("order_id"))
    return named.join(last, "order_id", "left_anti").select("order_id", "customer")


def unseen_bestsellers(customers: DataFrame, bought: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """Each customer's first ``k`` products of ``ranked`` (product_id, place, ...) that are not in ``bought``.

    A bought product at place r that is the customer's j-th in this order has
    r - j others before it. So the u-th product that a customer lacks stands at u plus
    the number of bought ones with fewer than u others before them. This needs
    no list per customer, however many products one has bought.
    """
    places = within_key_rank(bought.join(ranked.select("product_id", "place"), "product_id"), ["customer"], ["place"], "nth")
    others = F.col("place") - F.col("nth")
    skipped = places.filter(others < k).groupBy("customer").agg(F.array(*[F.count_if(others < u) for u in range(1, k + 1)]).alias("skipped"))
    wanted = customers.join(skipped, "customer", "left").select(
        "customer", F.posexplode(F.coalesce("skipped", F.array_repeat(F.lit(0).cast("long"), k))).alias("u", "skip")
    ).select("customer", (F.col("u") + 1 + F.col("skip")).alias("place"))
    # Few places are wanted by many customers, so the products at them are found first.
    return wanted.join(ranked.join(wanted.select("place").distinct(), "place"), "place").drop("place")


def related_products(pairs: DataFrame, popularity: DataFrame, k: int, weight: int = 100) -> DataFrame:
    """``(product_id, other, score)``: up to ``k`` products that orders with a product hold far more often than other orders do.

    ``popularity`` has (product_id, orders, share). ``score`` is the share of the product's orders with
    the other one, drawn to that one's share of all orders as if by ``weight`` more orders.
    Pairs within three standard deviations of chance are left out.
    """
    both = pairs.select(F.col("product_a").alias("product_id"), F.col("product_b").alias("other"), F.col("orders").alias("together"))
    both = both.unionByName(both.select(F.col("other").alias("product_id"), F.col("product_id").alias("other"), "together"))
    others = popularity.select(F.col("product_id").alias("other"), "share")
    chance = F.col("orders") * F.col("share")
    scored = (
        both.join(popularity.select("product_id", "orders"), "product_id").join(others, "other")
        .filter(F.col("together") > chance + 3 * F.sqrt(chance + 1))
        .select("product_id", "other", ((F.col("together") + weight * F.col("share")) / (F.col("orders") + weight)).alias("score"))
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("score"), "other")
    return scored.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") <= k).drop("_rank")


def product_recommendations(orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 10, min_orders: int = 5) -> DataFrame:
    """For every customer with earlier orders, ``k`` existing products that are not on them, most promising first.

    Each customer's last order is left out of the learning, so that it can
    show how good the recommendations are. ``score`` estimates how likely an
    order holds the product: its share of all orders, or more if the customer
    has bought something that it often goes with. Fewer rows only where products run out.
    """
    history = fixed(without_last_orders(orders))
    baskets = fixed(lines.select("order_id", "product_id").join(history, "order_id").distinct())
    bought = baskets.select("customer", "product_id").distinct()
    popular = products.select(F.col("id").alias("product_id")).join(
        baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")), "product_id", "left"
    ).fillna(0, ["orders"])
    ranked = with_totals(number_rows(popular, [F.desc("orders"), "product_id"], "place"), history.agg(F.count(F.lit(1)).alias("_all")))
    ranked = fixed(ranked.select("product_id", "place", "orders", (F.col("orders") / F.greatest("_all", F.lit(1))).alias("share")))

    customers = history.select("customer").distinct()
    bestsellers = unseen_bestsellers(customers, bought, ranked, k).select("customer", "product_id", F.col("share").alias("score"))
    pairs = product_co_purchase(history.select(F.col("order_id").alias("id")), baskets, products, min_orders)
    related = bought.join(related_products(pairs, ranked, k), "product_id").groupBy("customer", F.col("other").alias("product_id")).agg(F.max("score").alias("score"))
    new = related.join(bought, ["customer", "product_id"], "left_anti")
    offers = bestsellers.unionByName(new).groupBy("customer", "product_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("customer").orderBy(F.desc("score"), "product_id")
    return offers.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("customer", "rank", "product_id", "score")
