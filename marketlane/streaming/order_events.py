"""Judge lifecycle requests as they arrive, keeping each order's escrow state.

The stream of events is joined with the stored orders and escrows (a
stream-static join), the order-independent checks run as Spark expressions,
and only the state-dependent part runs per order in
``applyInPandasWithState``: the order's status, payment, courier and closure
live in Spark's state store between micro-batches and across restarts.

Orders with neighbouring ids share one entry of the state store. Events that
fail before state matters (role, missing or unknown order) are grouped by their
own ``seq`` instead of their order, so malformed requests never pile onto one
key, and leave one bit each behind. A request whose ``seq`` was already judged (a repeated
delivery) yields nothing.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlane.functions.text import normalize_address
from marketlane.operators.lifecycle import event_checks, order_state
from marketlane.streaming.batches import start_compact
from marketlane.streaming.escrow_state import NEIGHBOURS, apply_request, plain_rows

OUTPUT_SCHEMA = (
    "kind string, seq long, order_id long, action string, error string, "
    "status string, paid boolean, courier string, closed boolean, previous_status string"
)
_COLUMNS = [c.split()[0] for c in OUTPUT_SCHEMA.split(", ")]
_STATE = ["status", "paid", "courier", "closed"]


def _judge_order(order_id: int, events: list[dict], kept: list | None, out: list[tuple]) -> list:
    """Apply one order's new events in seq order; ``out`` gets their verdicts and the changed state. Returns the state and its last ``seq``."""
    first = events[0]
    before = kept[:-1] if kept else [first["status0"], bool(first["paid0"]), first["courier0"], bool(first["closed0"])]
    last_seq = kept[-1] if kept else -1
    order = dict(zip(_STATE, before, strict=True))
    for e in events:
        if e["seq"] > last_seq:
            error = apply_request(order, e["action"], e["keys_error"], e["address_error"], e["sender_ok"], e["amount_ok"], e["address_norm"])
            last_seq = e["seq"]
            out.append(("verdict", last_seq, order_id, e["action"], error, None, None, None, None, None))
    after = [order[c] for c in _STATE]
    if after != before:
        out.append(("state", last_seq, order_id, None, None, *after, before[0]))
    return [*after, last_seq]


def _judge_group(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Judge the new events of a group of orders, or answer a group of events that need no order's state."""
    events = sorted(plain_rows(frames), key=lambda e: e["seq"])
    out: list[tuple] = []
    if key[0]:
        orders = json.loads(state.get[0]) if state.exists else {}
        by_order: dict[int, list[dict]] = {}
        for e in events:
            by_order.setdefault(int(e["order_id"]), []).append(e)
        for order_id, new in by_order.items():
            orders[str(order_id)] = _judge_order(order_id, new, orders.get(str(order_id)), out)
        state.update((json.dumps(orders, separators=(",", ":")),))
    else:
        # One bit for each seq of the group remembers that it was answered.
        answered = int(state.get[0], 16) if state.exists else 0
        for e in events:
            bit = 1 << e["seq"] % NEIGHBOURS
            if not answered & bit:
                answered |= bit
                order_id = None if e["order_id"] is None else int(e["order_id"])
                out.append(("verdict", e["seq"], order_id, e["action"], e["pre_error"], None, None, None, None, None))
        state.update((f"{answered:x}",))
    if out:
        yield pd.DataFrame(out, columns=_COLUMNS, dtype=object).astype({"seq": "Int64", "order_id": "Int64"})


def judged_events(events_stream: DataFrame, orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """A streaming DataFrame of verdict rows and per-order state-change rows.

    ``kind`` is 'verdict' (seq, order_id, action, error) or 'state' (order_id
    and the order's status, paid, courier and closed after the micro-batch).
    """
    checked = event_checks(events_stream, order_state(orders, escrows))
    stateful = F.col("_pre_error").isNull()
    group_id = F.when(stateful, F.col("order_id")).otherwise(F.col("seq"))
    keyed = checked.select(
        stateful.alias("_stateful"),
        (group_id - F.pmod(group_id, F.lit(NEIGHBOURS))).alias("_group"),
        "seq",
        # As text: pandas would turn a column with missing numbers into fractions.
        F.col("order_id").cast("string").alias("order_id"),
        "action",
        F.col("_pre_error").alias("pre_error"),
        F.col("_keys_error").alias("keys_error"),
        F.col("_address_error").alias("address_error"),
        F.coalesce("_sender_ok", F.lit(False)).alias("sender_ok"),
        F.coalesce("_amount_ok", F.lit(False)).alias("amount_ok"),
        normalize_address(F.col("address")).alias("address_norm"),
        "status0",
        "paid0",
        "courier0",
        "closed0",
    )
    return keyed.groupBy("_stateful", "_group").applyInPandasWithState(
        _judge_group, OUTPUT_SCHEMA, "kept string", "append", GroupStateTimeout.NoTimeout
    )


def start_event_judging(
    events_stream: DataFrame,
    orders: DataFrame,
    escrows: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the judging query; verdicts and state changes append to Parquet under ``kind=``.

    The file sink and the checkpoint make the output exactly-once: after a
    stop, the query resumes from its last committed micro-batch.
    """
    writer = (
        judged_events(events_stream, orders, escrows)
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("kind")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_compact(writer, events_stream.sparkSession)


def read_verdicts(spark, output_path: str) -> DataFrame:
    """Verdicts written by the judging query, one row per judged seq."""
    return (
        spark.read.parquet(output_path)
        .filter(F.col("kind") == "verdict")
        .select("seq", "order_id", "action", "error")
    )


def read_state_changes(spark, output_path: str) -> DataFrame:
    """Per-batch escrow state changes written by the judging query."""
    return (
        spark.read.parquet(output_path)
        .filter(F.col("kind") == "state")
        .select(
            F.col("seq").alias("as_of_seq"), "order_id", "status", "paid", "courier", "closed", "previous_status"
        )
    )
