"""Follow orders from opening to payout while new orders and requests keep arriving.

Two queries work hand in hand. The first dates every lifecycle request with the
*clock*: the latest ``ts`` of all requests up to it in ``seq`` order, so late
requests never turn time back. The second brings orders and dated requests
together by order id in Spark's state store. An order exists for a request
whose clock has reached the order's time. A request that is read before its
order waits in the state, so the result does not depend on how the two feeds
are cut into micro-batches. No stored table is read again in any micro-batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlane.functions.common import CREATED, epoch_micros
from marketlane.functions.ordering import previous_max
from marketlane.functions.text import normalize_address
from marketlane.operators.escrow import courier_share, owner_share
from marketlane.operators.lifecycle import request_checks
from marketlane.sources.tables import one_per_key
from marketlane.streaming.batches import last_progress, read_table, start_compact, write_batch
from marketlane.streaming.escrow_state import NEIGHBOURS, apply_request, plain_rows

#: An order as it enters: its time (NULL: it always existed) and its state then.
OPENING_SCHEMA = "order_id long, opened_at long, status string, paid boolean, courier string, closed boolean, customer string, amount_due long, email string"
DATED_SCHEMA = (
    "seq long, order_id long, action string, clock long, refused string, keys_error string, address_error string, "
    "sender string, amount string, address string, batch_id long"
)
CHANGE_SCHEMA = "seq long, order_id long, action string, error string, status string, paid boolean, courier string, closed boolean, amount_due long"
_FOLLOWED_SCHEMA = f"{CHANGE_SCHEMA}, email string"
#: Not a request: the moment at which an order's state is to be reported, whatever it is.
REPORT = "report"
_REQUEST = ["seq", "clock", "action", "keys_error", "address_error", "sender", "amount", "address"]
_ORDER = ["status", "paid", "courier", "closed", "customer", "amount_due", "email", "opened_at"]
_NUMBERS = ["opened_at", "amount_due", "seq", "clock"]


def new_orders(orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Orders with an escrow as they were when placed: created, without a courier, and paid only if nothing is due."""
    return _openings(orders, escrows).select(
        "order_id", epoch_micros(F.col("time")).alias("opened_at"), F.lit(CREATED).alias("status"), (F.col("amount_due") == 0).alias("paid"),
        F.lit(None).cast("string").alias("courier"), F.lit(False).alias("closed"), "customer", "amount_due", "email",
    )


def stored_orders(orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Orders with an escrow in their stored state, to go on from there."""
    columns = ["status", "paid", "courier", "closed", "customer", "amount_due", "email"]
    return _openings(orders, escrows).select("order_id", F.lit(None).cast("long").alias("opened_at"), *columns)


def _openings(orders: DataFrame, escrows: DataFrame) -> DataFrame:
    return orders.select(F.col("id").alias("order_id"), "status", "time", "contract", "email").join(
        escrows.select("contract", F.lower("customer").alias("customer"), "courier", "amount_due", "paid", "closed"), "contract"
    )


def start_clock(
    events_stream: DataFrame, output_path: str, checkpoint_path: str, reports: Callable[[DataFrame, int | None], DataFrame] | None = None
) -> StreamingQuery:
    """Date the requests of ``events_stream``, which come in ``seq`` order, and write them once each to ``requests``.

    Requests that are refused whatever their order's state get their verdict here. ``reports`` may add rows
    ``(seq, order_id, action, clock)`` with the action ``REPORT`` to a micro-batch, given its dated requests and the clock before it.
    """
    spark = events_stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        before = last_progress(spark, output_path, batch_id)
        last_seq, last_clock = (before.last_seq, before.last_clock) if before else (None, None)
        new = one_per_key(batch, ["seq"])
        if last_seq is not None:
            new = new.filter(F.col("seq") > last_seq)
        timed = previous_max(new.withColumn("_at", epoch_micros(F.col("ts"))), "seq", "_at", "_before")
        dated = request_checks(timed).select(
            "seq", "order_id", "action", F.greatest("_at", "_before", F.lit(last_clock).cast("long")).alias("clock"),
            F.coalesce("_pre_error", F.when(F.col("order_id").isNull(), "Invalid order id.")).alias("refused"),
            F.col("_keys_error").alias("keys_error"), F.col("_address_error").alias("address_error"), "sender",
            F.col("amount").cast("string").alias("amount"), normalize_address(F.col("address")).alias("address"),
        )
        if reports:
            dated = dated.unionByName(reports(dated, last_clock), allowMissingColumns=True)
        write_batch(dated, output_path, "requests", batch_id)
        written = read_table(spark, output_path, "requests").filter(F.col("batch_id") == batch_id)
        progress = written.agg(
            F.coalesce(F.max("seq"), F.lit(last_seq).cast("long")).alias("last_seq"),
            F.coalesce(F.max("clock"), F.lit(last_clock).cast("long")).alias("last_clock"),
        )
        write_batch(progress, output_path, "progress", batch_id)

    writer = events_stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(process)
    return start_compact(writer.trigger(availableNow=True), spark)


def dated_requests(spark: SparkSession, output_path: str) -> DataFrame:
    """The requests that ``start_clock`` writes, as a stream."""
    return spark.readStream.schema(DATED_SCHEMA).parquet(f"{output_path}/requests")


def _follow_one(order_id: int, rows: list[dict], kept: list, out: list[tuple]) -> list:
    """Judge an order's new requests in seq order; ``out`` gets a row for the opening and for each request, with the state after it.

    ``kept`` is what the last call for this order returned: its state, the last ``seq`` judged, and requests that wait for its opening.
    """
    values, last_seq, waiting = kept
    order = values and dict(zip(_ORDER, values, strict=True))

    def report(seq: int | None, action: str, error: str | None) -> None:
        out.append((seq, order_id, action, error, order["status"], order["paid"], order["courier"], order["closed"], order["amount_due"], order["email"]))

    opening = next((row for row in rows if row["seq"] is None), None)
    if order is None and opening:
        order = {c: opening[c] for c in _ORDER}
        report(None, "open", None)
    new = {row["seq"]: [row[c] for c in _REQUEST] for row in rows if row["seq"] is not None}
    waiting = sorted({seq: request for seq, *request in [*waiting, *new.values()]}.items())
    if order:
        for seq, (clock, action, keys_error, address_error, sender, amount, address) in waiting:
            if seq > last_seq:
                if order["opened_at"] is not None and clock < order["opened_at"]:
                    error = "Invalid order id."
                elif action == REPORT:
                    error = None
                else:
                    amount_ok = amount is None or amount == str(order["amount_due"])
                    error = apply_request(order, action, keys_error, address_error, sender == order["customer"], amount_ok, address)
                report(seq, action, error)
                last_seq = seq
        waiting = []
    return [order and [order[c] for c in _ORDER], last_seq, [[seq, *request] for seq, request in waiting]]


def _follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Follow the orders of one group, whose states are kept together as one text."""
    rows: dict[int, list[dict]] = {}
    for row in plain_rows(frames):
        row |= {c: None if row[c] is None else int(row[c]) for c in _NUMBERS}
        rows.setdefault(int(row["order_id"]), []).append(row)
    orders = json.loads(state.get[0]) if state.exists else {}
    out: list[tuple] = []
    for order_id, new in rows.items():
        orders[str(order_id)] = _follow_one(order_id, new, orders.get(str(order_id), [None, -1, []]), out)
    state.update((json.dumps(orders, separators=(",", ":")),))
    if out:
        yield pd.DataFrame(out, columns=[c.split()[0] for c in _FOLLOWED_SCHEMA.split(", ")], dtype=object).astype({"seq": "Int64", "amount_due": "Int64"})


def follow(openings_stream: DataFrame, requests_stream: DataFrame) -> DataFrame:
    """The stream of every order's states: one row when it enters and one after each request, with the customer's email.

    ``openings_stream`` has the columns of ``OPENING_SCHEMA``, ``requests_stream`` comes from ``dated_requests``.
    """
    # Numbers that may be missing travel as text: pandas would turn them into fractions.
    as_text = lambda df: df.select(*[F.col(c).cast("string").alias(c) if c in _NUMBERS else F.col(c) for c in df.columns])
    judged = requests_stream.filter(F.col("refused").isNull()).select("order_id", *_REQUEST)
    both = as_text(openings_stream).unionByName(as_text(judged), allowMissingColumns=True).filter(F.col("order_id").isNotNull())
    return both.withColumn("_group", F.expr(f"order_id div {NEIGHBOURS}")).groupBy("_group").applyInPandasWithState(
        _follow, _FOLLOWED_SCHEMA, "orders string", "append", GroupStateTimeout.NoTimeout
    )


def start_following(openings_stream: DataFrame, requests_stream: DataFrame, output_path: str, checkpoint_path: str) -> StreamingQuery:
    """Start the query that keeps every order's state (see ``follow``); its rows append to ``changes`` exactly once."""
    return append_once(follow(openings_stream, requests_stream).drop("email"), f"{output_path}/changes", checkpoint_path)


def append_once(rows: DataFrame, path: str, checkpoint_path: str) -> StreamingQuery:
    """Write what the stream ``rows`` has to offer now to the Parquet folder ``path``, each row once."""
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint_path)
    return start_compact(writer.outputMode("append").trigger(availableNow=True), rows.sparkSession)


def state_changes(spark: SparkSession, output_path: str) -> DataFrame:
    """One row per accepted request: the order's state right after it."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{output_path}/changes")
    return changes.filter(F.col("seq").isNotNull() & F.col("error").isNull()).select("seq", "order_id", "action", "status", "paid", "courier", "closed")


def verdicts(spark: SparkSession, output_path: str) -> DataFrame:
    """``(seq, order_id, action, error)`` of every request so far; one that waits for its order has an invalid order id."""
    judged = spark.read.schema(CHANGE_SCHEMA).parquet(f"{output_path}/changes").filter(F.col("seq").isNotNull())
    requests = read_table(spark, output_path, "requests").select("seq", "order_id", "action", "refused")
    answered = requests.join(judged.select("seq", "error", F.lit(True).alias("_judged")), "seq", "left")
    unanswered = F.when(F.col("_judged").isNull(), F.coalesce("refused", F.lit("Invalid order id.")))
    return answered.select("seq", "order_id", "action", F.coalesce("error", unanswered).alias("error"))


def followed_orders(spark: SparkSession, output_path: str) -> DataFrame:
    """Every order that has entered: its state, how many requests it accepted and refused, and its payout once closed."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{output_path}/changes").filter(F.col("error").isNull())
    latest = changes.groupBy("order_id").agg(
        F.max_by(F.struct("status", "paid", "courier", "closed", "amount_due"), F.coalesce("seq", F.lit(-1))).alias("_last")
    )
    counts = verdicts(spark, output_path).filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count_if(F.col("error").isNull()).alias("_accepted"), F.count_if(F.col("error").isNotNull()).alias("_rejected")
    )
    due, closed = F.col("_last.amount_due"), F.col("_last.closed")
    return latest.join(counts, "order_id", "left").select(
        "order_id", "_last.status", "_last.paid", "_last.courier", "_last.closed",
        F.coalesce("_accepted", F.lit(0)).alias("accepted_events"), F.coalesce("_rejected", F.lit(0)).alias("rejected_events"),
        F.when(closed, courier_share(due)).alias("courier_share"), F.when(closed, owner_share(due)).alias("owner_share"),
    )
