"""Order lifecycle jobs: event verdicts, replayed state, merged statuses and payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlane.operators import lifecycle
from marketlane.sources.tables import Store


def replay(spark: SparkSession, root: str) -> lifecycle.LifecycleReplay:
    s = Store(spark, root)
    return lifecycle.replay_events(s.events(), s.shop_orders, s.escrows)


def order_event_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every pay, pick-up and delivery request, in arrival order per order."""
    return lifecycle.order_event_verdicts(replay(spark, root))


def order_lifecycle_replay(spark: SparkSession, root: str) -> DataFrame:
    """Each order's final status and escrow state after the event log."""
    return lifecycle.order_lifecycle_replay(replay(spark, root))


def delivery_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """When each order delivered in the log was paid, picked up and delivered."""
    return lifecycle.delivery_lead_times(replay(spark, root))


def escrows_after_replay(spark: SparkSession, root: str) -> DataFrame:
    """The escrow table after the event log is replayed (paid, courier and closed updated)."""
    s = Store(spark, root)
    return lifecycle.replayed_escrows(s.escrows, lifecycle.replay_events(s.events(), s.shop_orders, s.escrows))


def replay_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Courier share, owner share and residual of every escrow the replay closed."""
    s = Store(spark, root)
    return lifecycle.new_payouts(lifecycle.replay_events(s.events(), s.shop_orders, s.escrows))
