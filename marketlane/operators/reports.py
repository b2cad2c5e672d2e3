"""Sales reports over orders and their lines.

``lines`` is the raw ``order_product`` table, where rows sharing an id are
copies. Copies share their order, so each report removes them after joining
the orders, keyed by (order_id, id): the join already hash-partitions the
lines by order_id, which satisfies that grouping, so de-duplication costs no
shuffle of its own. Each report then aggregates per product (or per order)
before joining the product or category dimension, so a product on a large
share of all lines is reduced by map-side partial aggregation instead of
landing whole in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlane.functions.common import (
    COMPLETE,
    CREATED,
    PENDING,
    micros_between,
    month_start,
    order_status,
    sum_if,
    with_totals,
)
from marketlane.functions.ordering import number_rows
from marketlane.session import fixed
from marketlane.sources.tables import one_per_key


def _one_line_per_id(joined: DataFrame) -> DataFrame:
    """Drop repeated line rows after the order join.

    The order's columns depend on order_id alone, so they join the grouping
    keys; only the two numbers are picked per group. All keys stay hashable
    and the join's partitioning by order_id already clusters the groups.
    """
    keys = [c for c in joined.columns if c not in ("product_id", "quantity")]
    return joined.groupBy(*keys).agg(
        F.any_value("product_id").alias("product_id"), F.any_value("quantity").alias("quantity")
    )


def _lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines (one per id) whose order exists, with the order's status, time and customer."""
    joined = lines.select("id", "order_id", "product_id", "quantity").join(order_status(orders), "order_id")
    return _one_line_per_id(joined)


def _completed_lines(lines: DataFrame, orders: DataFrame, *order_columns) -> DataFrame:
    """Lines (one per id) of COMPLETE orders, with the requested order columns."""
    done = orders.filter(F.col("status") == COMPLETE).select(F.col("id").alias("order_id"), *order_columns)
    joined = lines.select("id", "order_id", "product_id", "quantity").join(done, "order_id")
    return _one_line_per_id(joined)


def _lines_per_order(lines: DataFrame) -> DataFrame:
    """Lines (one per id), partitioned by order so per-order aggregates reuse the shuffle."""
    return one_per_key(lines.select("id", "order_id", "product_id", "quantity").repartition("order_id"), ["order_id", "id"])


def _product_names(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), "name", "price")


def product_statistics(products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product name: quantity sold (COMPLETE) and waiting (CREATED or PENDING).

    Lines whose product or order does not exist are ignored; products never
    ordered are absent.
    """
    status = F.col("status")
    per_product = (
        _lines_with_orders(lines, orders)
        .groupBy("product_id")
        .agg(
            sum_if(status == COMPLETE, F.col("quantity")).alias("sold"),
            sum_if(status.isin(CREATED, PENDING), F.col("quantity")).alias("waiting"),
        )
    )
    return (
        per_product.join(_product_names(products), "product_id")
        .groupBy("name")
        .agg(F.sum("sold").cast("long").alias("sold"), F.sum("waiting").cast("long").alias("waiting"))
    )


def completed_quantity_per_product(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``(product_id, sold)`` over lines of COMPLETE orders."""
    return _completed_lines(lines, orders).groupBy("product_id").agg(F.sum("quantity").alias("sold"))


def category_statistics(
    categories: DataFrame,
    links: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Every category ranked by completed quantity, most first, ties by name.

    A product counts in full for each of its links, so a product linked twice
    to one category counts twice. Categories with no sales have sold 0.
    """
    sold = completed_quantity_per_product(orders, lines).join(
        products.select(F.col("id").alias("product_id")), "product_id", "left_semi"
    )
    per_category = (
        links.select("product_id", "category_id")
        .join(sold, "product_id")
        .groupBy("category_id")
        .agg(F.sum("sold").alias("sold"))
    )
    totals = categories.select(F.col("id").alias("category_id"), "name").join(
        per_category, "category_id", "left"
    )
    totals = totals.select("name", F.coalesce("sold", F.lit(0)).cast("long").alias("sold"))
    ranked = number_rows(totals, [F.col("sold").desc(), F.col("name").asc()], "rank")
    return ranked.select(F.col("rank").cast("int"), "name", "sold")


def monthly_product_sales(products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (month of ordering, product): quantity sold and still waiting."""
    status = F.col("status")
    per_month = (
        _lines_with_orders(lines, orders)
        .withColumn("month", month_start("order_time"))
        .groupBy("month", "product_id")
        .agg(
            sum_if(status == COMPLETE, F.col("quantity")).alias("sold"),
            sum_if(status.isin(CREATED, PENDING), F.col("quantity")).alias("waiting"),
        )
    )
    return per_month.join(_product_names(products), "product_id").select(
        "month", "product_id", "name", F.col("sold").cast("long"), F.col("waiting").cast("long")
    )


def _completed_product_days(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """``(day, product_id, quantity, revenue)`` of completed lines of existing products."""
    per_day = _completed_lines(lines, orders, F.to_date("time").alias("day")).groupBy("day", "product_id").agg(
        F.sum("quantity").alias("quantity")
    )
    return per_day.join(_product_names(products), "product_id").select(
        "day", "product_id", "quantity", (F.col("quantity") * F.col("price")).alias("revenue")
    )


def daily_category_sales(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    links: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Completed quantity and revenue per (day of order, category)."""
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    return (
        _completed_product_days(orders, lines, products)
        .join(links.select("product_id", "category_id"), "product_id")
        .join(cats, "category_id")
        .groupBy("day", "category_id", "category")
        .agg(F.sum("quantity").cast("long").alias("quantity"), F.sum("revenue").alias("revenue"))
        .select("day", "category_id", "category", "quantity", "revenue")
    )


def category_sales_alerts(daily: DataFrame, days: int = 28, min_days: int = 7, deviations: int = 3) -> DataFrame:
    """Days on which a category sold far more or far less than in the ``days`` before.

    ``daily`` has (day, category_id, quantity); days without a row count as 0. A
    day is judged if that many days lie before it and the category sold on
    ``min_days`` of them. Far means over ``deviations`` population standard
    deviations from the mean, compared in whole numbers. Each category's window
    holds one row per day of the calendar, whatever the number of orders.
    """
    daily = fixed(daily.select("day", "category_id", F.col("quantity").cast("decimal(19,0)").alias("quantity")))
    span = daily.agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = with_totals(daily.select("category_id").distinct(), span).select(
        "category_id", F.explode(F.sequence("_first", "_last")).alias("day")
    )
    before = Window.partitionBy("category_id").orderBy("day").rowsBetween(-days, -1)
    quantity = F.col("quantity")
    judged = calendar.join(daily, ["day", "category_id"], "left").fillna(0, ["quantity"]).select(
        "day", "category_id", "quantity",
        F.count(F.lit(1)).over(before).alias("_days"),
        F.count_if(quantity > 0).over(before).alias("_sold_days"),
        F.sum(quantity).over(before).alias("_total"),
        F.sum(quantity * quantity).over(before).alias("_squares"),
    )
    total = F.col("_total")
    gap = quantity * days - total
    far = gap * gap > (F.col("_squares") * days - total * total) * deviations**2
    return judged.filter((F.col("_days") == days) & (F.col("_sold_days") >= min_days) & far).select(
        "day", "category_id", quantity.cast("long").alias("quantity"), (total.cast("double") / days).alias("expected")
    )


def category_revenue_share(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    links: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Each category's completed revenue and its share of all category revenue."""
    per_product = (
        completed_quantity_per_product(orders, lines)
        .join(_product_names(products), "product_id")
        .select("product_id", (F.col("sold") * F.col("price")).alias("revenue"))
    )
    per_category = (
        links.select("product_id", "category_id")
        .join(per_product, "product_id")
        .groupBy("category_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    revenue = categories.select(F.col("id").alias("category_id"), "name").join(
        per_category, "category_id", "left"
    ).withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    total = revenue.agg(F.sum("revenue").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("revenue") / F.col("_total"))
    return with_totals(revenue, total).select("category_id", "name", "revenue", share.alias("share"))


def top_products_by_revenue(
    orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 100
) -> DataFrame:
    """The ``k`` existing products with the highest completed revenue.

    ``orderBy().limit(k)`` plans as a per-partition top-k plus a merge of at
    most ``k`` rows per partition, so memory stays bounded by ``k``.
    """
    per_product = (
        completed_quantity_per_product(orders, lines)
        .withColumnRenamed("sold", "quantity")
        .join(_product_names(products), "product_id")
        .withColumn("revenue", F.col("quantity") * F.col("price"))
        .filter(F.col("revenue") > 0)
    )
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "product_id", "name", F.col("quantity").cast("long"), "revenue"
    )


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per lower-cased customer email: orders, completed share, value and time span."""
    done = F.col("status") == COMPLETE
    return (
        orders.groupBy(F.lower("email").alias("customer"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(done).alias("completed_orders"),
            F.sum("price").alias("total_price"),
            sum_if(done, F.col("price")).cast("double").alias("completed_price"),
            F.min("time").alias("first_order"),
            F.max("time").alias("last_order"),
        )
    )


def basket_size_distribution(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """How many orders have each number of lines (empty orders have 0)."""
    per_order = _lines_per_order(lines).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )
    sized = orders.select(F.col("id").alias("order_id")).join(per_order, "order_id", "left")
    return (
        sized.select(
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
            F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        )
        .groupBy("lines")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").cast("long").alias("units"))
    )


def order_price_check(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Recompute each order's total from its lines and flag stored prices that disagree."""
    priced = _lines_per_order(lines).join(
        products.select(F.col("id").alias("product_id"), "price", F.lit(True).alias("_known")),
        "product_id",
        "left",
    )
    per_order = priced.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("line_total"),
        F.count_if(F.col("_known").isNull()).alias("unknown_lines"),
    )
    checked = orders.select(F.col("id").alias("order_id"), F.col("price").alias("stored_price")).join(
        per_order, "order_id", "left"
    )
    line_total = F.coalesce("line_total", F.lit(0.0))
    unknown = F.coalesce("unknown_lines", F.lit(0)).cast("long")
    return checked.select(
        "order_id",
        "stored_price",
        line_total.alias("line_total"),
        unknown.alias("unknown_lines"),
        ((unknown == 0) & (F.abs(F.col("stored_price") - line_total) <= 0.01)).alias("matches"),
    )


def never_ordered_products(products: DataFrame, order_product: DataFrame) -> DataFrame:
    """Products whose id is on no order line at all."""
    ordered = order_product.select("product_id")
    return products.join(ordered, products.id == ordered.product_id, "left_anti").select(
        "id", "name", "price"
    )


def repeat_purchase_products(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: distinct buyers on completed orders and buyers on two or more of them."""
    done = orders.filter(F.col("status") == COMPLETE).select(
        F.col("id").alias("order_id"), F.lower("email").alias("customer")
    )
    known = products.select(F.col("id").alias("product_id"))
    per_buyer = (
        lines.select("order_id", "product_id")
        .join(done, "order_id")
        .join(known, "product_id", "left_semi")
        .groupBy("product_id", "customer")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("orders") >= 2).alias("repeat_buyers")
    )


def order_status_funnel(orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Per month of ordering: orders per status, paid escrows, orders without escrow."""
    joined = orders.select("status", "time", "contract").join(
        escrows.select("contract", "paid", F.lit(True).alias("_has_escrow")), "contract", "left"
    )
    status = F.col("status")
    return joined.groupBy(month_start("time").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(status == CREATED).alias("created"),
        F.count_if(status == PENDING).alias("pending"),
        F.count_if(status == COMPLETE).alias("complete"),
        F.count_if(F.col("paid")).alias("paid"),
        F.count_if(F.col("_has_escrow").isNull()).alias("no_escrow"),
    )


def unpaid_order_aging(orders: DataFrame, escrows: DataFrame, as_of: str = "2027-01-01 00:00:00") -> DataFrame:
    """CREATED orders with an unpaid escrow, bucketed by whole days of age at ``as_of``."""
    at = F.lit(as_of).cast("timestamp_ntz")
    unpaid = orders.filter((F.col("status") == CREATED) & (F.col("time") <= at)).join(
        escrows.filter(~F.col("paid")).select("contract", "amount_due"), "contract"
    )
    age = F.floor(micros_between(F.col("time"), at) / F.lit(86_400_000_000))
    bucket = (
        F.when(age <= 1, "0-1")
        .when(age <= 7, "2-7")
        .when(age <= 30, "8-30")
        .when(age <= 90, "31-90")
        .otherwise("91+")
    )
    return unpaid.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount_due").cast("long").alias("amount_due")
    )


def product_co_purchase(
    orders: DataFrame, lines: DataFrame, products: DataFrame, min_orders: int = 5, block: int = 256
) -> DataFrame:
    """Pairs of products bought together on at least ``min_orders`` orders.

    Only products on at least ``min_orders`` orders can be in such a pair, so
    baskets are first cut down to those. Every basket is then dealt into blocks
    of about ``block`` products, and each two blocks meet in a group of their
    own, so the pairs of a very large order are formed by many tasks.
    """
    basket = (
        lines.select("order_id", "product_id")
        .join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        .distinct()
    )
    frequent = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_orders)
    pruned = basket.join(frequent.select("product_id"), "product_id", "left_semi")
    blocks = pruned.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("_blocks"))
    own = F.pmod(F.xxhash64("product_id"), F.col("_blocks"))
    dealt = pruned.join(blocks, "order_id").select(
        "order_id", "product_id", own.alias("_own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_other")
    )
    members = fixed(
        dealt.select("order_id", F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"), "_own", "product_id")
    )
    group = ["order_id", "_low", "_high"]
    left = members.select(*group, F.col("_own").alias("_own_a"), F.col("product_id").alias("product_a"))
    right = members.select(*group, F.col("_own").alias("_own_b"), F.col("product_id").alias("product_b"))
    # Products of one block meet in every group of that block; they pair up only where it meets itself.
    once = (F.col("_own_a") != F.col("_own_b")) | (F.col("_low") == F.col("_high"))
    pairs = left.join(right, group).filter((F.col("product_a") < F.col("product_b")) & once)
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders)


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and months since: how many of those customers ordered again, and their share."""
    months = orders.select(F.lower("email").alias("customer"), month_start("time").alias("month")).distinct()
    firsts = months.groupBy("customer").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int")
    active = months.join(firsts, "customer").groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    sizes = firsts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort").select("cohort", "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"))
