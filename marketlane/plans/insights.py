"""Analysis jobs: audit samples, sketches, wallet clusters, error summary and forecasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.operators import accounts, insights, lifecycle, orders, requests
from marketlane.sources.tables import Store


def order_audit_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible sample of orders, each chosen with probability ``fraction``."""
    return insights.order_audit_sample(Store(spark, root).shop_orders, fraction, seed)


def approx_distinct_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per product over all orders."""
    s = Store(spark, root)
    return insights.approx_distinct_buyers(s.shop_orders, s.order_product)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order price per month."""
    return insights.approx_order_value_quantiles(Store(spark, root).shop_orders)


def approx_top_search_terms(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Product-name search terms used by more than ``share`` of searches, in bounded memory."""
    terms = requests.search_terms(Store(spark, root).requests("search"))
    return insights.frequent_items(terms, "term", share)


def account_wallet_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer emails grouped with the wallets linked to them by orders and payments."""
    s = Store(spark, root)
    return insights.account_wallet_clusters(s.shop_orders, s.escrows, s.events())


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's ordered quantity per product from its monthly trend."""
    s = Store(spark, root)
    return insights.product_demand_forecast(s.shop_orders, s.lines(), s.products)


def api_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes per action across order intake, accounts, logins and the lifecycle."""
    s = Store(spark, root)
    intake = orders.intake_orders(s.requests("order"), s.products, s.shop_orders).verdicts.select(
        F.lit("order").alias("action"), "error"
    )
    registrations = accounts.account_registration(
        s.requests("register_customer", "register_courier"), s.accounts
    ).select(F.concat(F.lit("register_"), F.col("role")).alias("action"), "error")
    logins = accounts.login_audit(s.requests("login"), s.accounts).select(F.lit("login").alias("action"), "error")
    deletions = accounts.account_deletion(s.requests("delete"), s.accounts).select(
        F.lit("delete").alias("action"), "error"
    )
    lifecycle_verdicts = lifecycle.replay_events(s.events(), s.shop_orders, s.escrows).verdicts.select(
        "action", "error"
    )
    everything = reduce(DataFrame.unionByName, [intake, registrations, logins, deletions, lifecycle_verdicts])
    return everything.groupBy("action", F.coalesce("error", F.lit("ok")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("requests")
    )
