"""Remind customers of orders that are still unpaid some days after ordering, while lifecycle requests keep arriving.

An order falls due at the first request whose clock (see ``order_lifecycle``)
has reached the order's time plus the wait. The query that dates requests adds
a row for each order falling due; the query that keeps every order's state
answers it with the state right after that request. So a reminder goes out with
the requests that made it due, and a later payment does not take it back.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.common import epoch_micros
from marketlane.functions.ordering import previous_max
from marketlane.streaming.order_lifecycle import REPORT, append_once, dated_requests, follow, start_clock

REMINDER_SCHEMA = "order_id long, email string, amount_due long, due_seq long"


def _moment(micros: int, earlier: timedelta) -> Column:
    return F.lit(str(datetime(1970, 1, 1) + timedelta(microseconds=micros) - earlier)).cast("timestamp_ntz")


def falling_due(dated: DataFrame, last_clock: int | None, orders: DataFrame, wait: timedelta) -> DataFrame:
    """``(seq, order_id, action, clock)`` of the orders that fall due within the requests ``dated``, whose clock went on from ``last_clock``.

    Of ``orders`` only those placed in the stretch of time that the clock has passed are read.
    """
    clock = dated.agg(F.max("clock")).first()[0]
    passed = F.lit(False) if clock is None else F.col("time") <= _moment(clock, wait)
    if last_clock is not None:
        passed &= F.col("time") > _moment(last_clock, wait)
    due = epoch_micros(F.col("time")) + wait // timedelta(microseconds=1)
    # Latest first: the requests before an order are those whose clock has reached it, and the smallest seq is the first of them.
    steps = dated.groupBy("clock").agg(F.min("seq").alias("seq")).select((-2 * F.col("clock") - 1).alias("_place"), (-F.col("seq")).alias("_seq"))
    waiting = orders.filter(passed).select((-2 * due).alias("_place"), F.col("id").alias("order_id"), due.alias("clock"))
    found = previous_max(steps.unionByName(waiting, allowMissingColumns=True), "_place", "_seq", "_first")
    return found.filter(F.col("order_id").isNotNull()).select((-F.col("_first")).alias("seq"), "order_id", F.lit(REPORT).alias("action"), "clock")


def start_reminding(
    events_stream: DataFrame, openings_stream: DataFrame, orders: DataFrame, output_path: str, checkpoint_path: str, wait: timedelta = timedelta(days=3)
) -> None:
    """Judge what has arrived in ``events_stream`` and append the reminders due by now to ``reminders``, each once.

    ``openings_stream`` holds the stored state of ``orders`` (see ``order_lifecycle.stored_orders``); orders without one get no reminder.
    Call it again, with the same paths, whenever requests have arrived or after a stop.
    """
    start_clock(events_stream, output_path, f"{checkpoint_path}/clock", lambda dated, last: falling_due(dated, last, orders, wait)).awaitTermination()
    # A report comes right after the request with its number, which may be one for the same order.
    requests = dated_requests(events_stream.sparkSession, output_path).withColumn("seq", 2 * F.col("seq") + (F.col("action") == REPORT).cast("long"))
    unpaid = (F.col("action") == REPORT) & ~F.col("paid") & ~F.col("closed")
    due = follow(openings_stream, requests).filter(unpaid).select("order_id", "email", "amount_due", F.expr("seq div 2").alias("due_seq"))
    append_once(due, f"{output_path}/reminders", f"{checkpoint_path}/state").awaitTermination()


def reminders(spark: SparkSession, output_path: str) -> DataFrame:
    """All reminders so far: ``(order_id, email, amount_due, due_seq)``."""
    return spark.read.schema(REMINDER_SCHEMA).parquet(f"{output_path}/reminders")
