"""Analyses of the shop's data: sampling, sketches, customer-wallet links, forecasts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.functions.common import month_start, with_totals
from marketlane.functions.graph import connected_components


def order_audit_sample(orders: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each order chosen independently with probability ``fraction``.

    The choice is a hash of (seed, id), so the same seed and table give the
    same sample however the rows are partitioned or ordered.
    """
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return orders.filter(unit < fraction).select("id", "status", "price", "time", "email", "contract")


def approx_distinct_buyers(orders: DataFrame, order_product: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per product (HyperLogLog sketches merged per product).

    The sketches list their first customers one by one and take their full size only for products with thousands
    of them, so that memory follows the number of order lines and not the number of products.
    """
    log_registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    # Hashed first: a sketch leaves out empty texts.
    customer = F.when(F.col("email").isNotNull(), F.xxhash64(F.lower("email")))
    buyers = orders.select(F.col("id").alias("order_id"), customer.alias("customer"))
    return (
        order_product.select("order_id", "product_id")
        .join(buyers, "order_id")
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer", log_registers)).alias("buyers"))
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order price per month."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.groupBy(month_start("time").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def frequent_items(values: DataFrame, column: str, share: float) -> DataFrame:
    """Values whose exact count exceeds ``share`` of all non-NULL rows, with exact counts.

    A Misra-Gries summary with ``ceil(1/share)`` counters per partition is
    merged into candidates; every value above the share is among the ``k + 1``
    largest merged counters. The candidates (at most ``k + 1`` rows) are then
    counted exactly with a broadcast semi-join, so counts are never under- or
    overstated and memory stays bounded by the counter budget.
    """
    k = math.ceil(1 / share)
    present = values.select(column).filter(F.col(column).isNotNull())

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Misra-Gries: when more than k counters exist, subtract the (k+1)-th
        # largest from all of them and drop those that are no longer positive.
        summary = pd.Series(dtype="int64")
        for batch in batches:
            summary = summary.add(batch[column].value_counts(), fill_value=0).astype("int64")
            if len(summary) > k:
                summary = summary - summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > 0]
        yield pd.DataFrame({column: summary.index.astype(object), "_count": summary.to_numpy()})

    local = present.mapInPandas(summarize, f"{column} string, _count long")
    merged = local.groupBy(column).agg(F.sum("_count").alias("_count"))
    candidates = merged.orderBy(F.col("_count").desc()).limit(k + 1).select(column)
    exact = present.join(F.broadcast(candidates), column, "left_semi").groupBy(column).agg(
        F.count(F.lit(1)).alias("requests")
    )
    total = present.agg(F.count(F.lit(1)).alias("_n"))
    return with_totals(exact, total).filter(F.col("requests") > F.col("_n") * share).select(
        column, "requests"
    )


def account_wallet_clusters(orders: DataFrame, escrows: DataFrame, events: DataFrame) -> DataFrame:
    """Customer emails and wallet addresses linked through orders and payments.

    Edges join an order's email with its escrow's payer address, and a payment
    request's email claim with the address that signed it. One row per email
    with its component's smallest email and the emails and wallets in it.
    """

    def email(c: Column) -> Column:
        return F.concat(F.lit("e:"), F.lower(c))

    def wallet(c: Column) -> Column:
        return F.concat(F.lit("w:"), F.lower(c))

    pays = events.filter((F.col("action") == "pay") & F.col("email").isNotNull())
    order_edges = orders.select("contract", email(F.col("email")).alias("a")).join(
        escrows.select("contract", wallet(F.col("customer")).alias("b")), "contract"
    ).select("a", "b")
    pay_edges = pays.filter(F.col("sender").isNotNull()).select(
        email(F.col("email")).alias("a"), wallet(F.col("sender")).alias("b")
    )
    components = connected_components(order_edges.unionByName(pay_edges))
    # "e:" sorts before "w:", so a component's smallest node is its smallest email.
    sizes = components.groupBy("component").agg(
        F.count_if(F.col("node").startswith("e:")).alias("emails"),
        F.count_if(F.col("node").startswith("w:")).alias("wallets"),
    )
    email_nodes = (
        orders.select(email(F.col("email")).alias("node"))
        .unionByName(pays.select(email(F.col("email")).alias("node")))
        .filter(F.col("node").isNotNull())
        .distinct()
    )
    placed = email_nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    return placed.join(sizes, "component", "left").select(
        F.substring("node", 3, 1 << 30).alias("email"),
        F.substring("component", 3, 1 << 30).alias("cluster"),
        F.coalesce("emails", F.lit(1)).cast("long").alias("emails"),
        F.coalesce("wallets", F.lit(0)).cast("long").alias("wallets"),
    )


def product_demand_forecast(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Next month's ordered quantity per product from a least-squares trend.

    Months run from the product's first ordered month to the last month with
    any order; months without orders count as 0. The sums a straight-line fit
    needs are computed from ordered months alone (the sums of the month index
    over the whole range are arithmetic series), so no product x month grid is
    built. Products with fewer than three months use their monthly mean. The
    forecast is never negative.
    """
    month_index = F.col("_y") * 12 + F.col("_mo")
    monthly = (
        lines.join(orders.select(F.col("id").alias("order_id"), "time"), "order_id")
        .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        .groupBy("product_id", month_start("time").alias("month"))
        .agg(F.sum("quantity").alias("q"))
        .withColumn("_y", F.year("month"))
        .withColumn("_mo", F.month("month") - 1)
        .withColumn("t", month_index)
    )
    last = monthly.agg(F.max("t").alias("_last"))
    per = with_totals(
        monthly.groupBy("product_id").agg(
            F.min("t").alias("_first"),
            F.sum("q").alias("_sq"),
            F.sum(F.col("t") * F.col("q")).alias("_stq"),
            F.max_by("q", "t").alias("_q_at_last"),
            F.max("t").alias("_t_last_order"),
        ),
        last,
    )
    # Centre the month index on the first month: x = 0 .. n-1.
    n = F.col("_last") - F.col("_first") + 1
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    sq = F.col("_sq")
    sxq = F.col("_stq") - F.col("_first") * sq
    denom = n * sxx - sx * sx
    slope = F.when(denom != 0, (n * sxq - sx * sq) / denom).otherwise(F.lit(0.0))
    intercept = (sq - slope * sx) / n
    trend = intercept + slope * n
    forecast = F.greatest(F.when(n >= 3, trend).otherwise(sq / n), F.lit(0.0))
    following = F.col("_last") + 1
    return per.select(
        "product_id",
        F.make_date(F.floor(following / 12).cast("int"), (following % 12 + 1).cast("int"), F.lit(1)).alias(
            "forecast_month"
        ),
        n.cast("long").alias("months"),
        sq.cast("long").alias("total_quantity"),
        F.when(F.col("_t_last_order") == F.col("_last"), F.col("_q_at_last"))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("last_month_quantity"),
        forecast.alias("forecast"),
    )
