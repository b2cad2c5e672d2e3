"""Escrow jobs: payouts, earnings, revenue, funds and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlane.operators import escrow, lifecycle
from marketlane.sources.tables import Store


def payout_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Courier share, owner share and residual of every closed escrow."""
    s = Store(spark, root)
    return escrow.payout_settlement(s.escrows, s.shop_orders)


def courier_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Per courier: closed deliveries and payout earned."""
    return escrow.courier_earnings(Store(spark, root).escrows)


def owner_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Owner payout and residual per month the escrow was opened."""
    return escrow.owner_revenue_by_month(Store(spark, root).escrows)


def funds_in_escrow(spark: SparkSession, root: str) -> DataFrame:
    """Escrows and money in each lifecycle state."""
    return escrow.funds_in_escrow(Store(spark, root).escrows)


def escrow_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every disagreement between the orders table and the escrow state."""
    s = Store(spark, root)
    return escrow.escrow_reconciliation(s.shop_orders, s.escrows)


def escrow_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every payment into and payout from escrow in order, with the money held by all escrows after each."""
    s = Store(spark, root)
    replay = lifecycle.replay_events(s.events(), s.shop_orders, s.escrows)
    return escrow.escrow_ledger(lifecycle.order_event_verdicts(replay), s.shop_orders, s.escrows)
