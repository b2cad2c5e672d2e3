"""The order lifecycle: pay, pick up and deliver, replayed against escrow state.

Each order moves CREATED -> PENDING (a courier picks it up, which needs the
escrow paid) -> COMPLETE (the customer confirms delivery, which closes the
escrow). Events apply per order in ``seq`` order and a rejected event changes
nothing.

Every state change happens at most once per order (the first accepted pay,
pick-up and delivery), and each is the first event of its kind that passes
its own checks after the change it depends on. So instead of folding a whole
order's history in one task, the replay finds the three change points with
grouped minimums (partial aggregation keeps a busy order spread over tasks)
and then judges every event against the state those points imply.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.functions.common import COMPLETE, CREATED, PENDING, left_join_present, micros_between
from marketlane.functions.jsonbody import integer_ref
from marketlane.functions.text import ZERO_ADDRESS, is_valid_address, normalize_address
from marketlane.operators.escrow import courier_share, owner_share
from marketlane.session import fixed, stored_once

MISSING_AUTH = "Missing Authorization Header"
ACTION_ROLE = {"pay": "customer", "delivered": "customer", "pick_up_order": "courier"}


def order_state(orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Starting state per order: its status and the escrow with the same contract."""
    e = escrows.select(
        "contract",
        F.lower("customer").alias("customer"),
        F.col("courier").alias("courier0"),
        F.col("amount_due").alias("due"),
        F.col("paid").alias("paid0"),
        F.col("closed").alias("closed0"),
        F.lit(True).alias("has_escrow"),
    )
    return orders.select(
        F.col("id").alias("order_id"), F.col("status").alias("status0"), "contract", F.col("time").alias("order_time")
    ).join(e, "contract", "left")


def _courier_ok(courier: Column) -> Column:
    return courier.isNotNull() & (normalize_address(courier) != ZERO_ADDRESS)


def request_checks(events: DataFrame) -> DataFrame:
    """Events with their order id and the flaws that are known without their order."""
    role_needed = F.element_at(
        F.create_map(*[F.lit(x) for kv in ACTION_ROLE.items() for x in kv]), F.col("action")
    )
    role_ok = F.coalesce(F.col("role") == role_needed, F.lit(False))
    keys_error = (
        F.when(F.col("has_keys") == F.lit(False), "Missing keys.")
        .when(F.col("has_passphrase") == F.lit(False), "Missing passphrase.")
        .when(F.col("sender").isNull(), "Invalid credentials.")
    )
    address = F.col("address")
    address_error = F.when(address.isNull() | (address == ""), "Missing address.").when(
        ~is_valid_address(address), "Invalid address."
    )
    return events.select(
        *[c for c in events.columns if c not in ("sender", "email")],
        F.lower("sender").alias("sender"),
        integer_ref(F.col("order_ref")).alias("order_id"),
        F.when(~role_ok, F.lit(MISSING_AUTH)).when(F.col("order_ref").isNull(), "Missing order id.").alias("_pre_error"),
        keys_error.alias("_keys_error"),
        address_error.alias("_address_error"),
    )


def event_checks(events: DataFrame, state: DataFrame) -> DataFrame:
    """Events with their order's starting state and every flag that the order's later state cannot change."""
    joined = left_join_present(request_checks(events), state, ["order_id"])
    usable = F.col("status0").isNotNull() & F.col("has_escrow").isNotNull()
    return joined.withColumns(
        {
            "_pre_error": F.coalesce("_pre_error", F.when(~F.coalesce(usable, F.lit(False)), "Invalid order id.")),
            "_sender_ok": F.col("sender") == F.col("customer"),
            "_amount_ok": F.coalesce(F.col("amount"), F.col("due")) == F.col("due"),
        }
    )


@dataclass
class LifecycleReplay:
    """Per-event verdicts and per-order final state of one replay."""

    verdicts: DataFrame
    orders: DataFrame
    events: DataFrame


def replay_events(events: DataFrame, orders: DataFrame, escrows: DataFrame) -> LifecycleReplay:
    """Replay lifecycle events (one row per seq) against orders and escrows."""
    # Events with their order's starting state feed every later step; compute them once.
    state = stored_once(order_state(orders, escrows))
    checked = fixed(event_checks(events, state.drop("contract", "order_time")))
    live = checked.filter(F.col("_pre_error").isNull())
    action = F.col("action")
    pay_cand = (action == "pay") & F.col("_keys_error").isNull() & F.col("_sender_ok") & F.col("_amount_ok")
    pick_cand = (action == "pick_up_order") & F.col("_address_error").isNull()
    del_cand = (action == "delivered") & F.col("_keys_error").isNull() & F.col("_sender_ok")

    per_order = live.select(
        "order_id",
        F.coalesce(pay_cand, F.lit(False)).alias("_pay"),
        F.coalesce(pick_cand, F.lit(False)).alias("_pick"),
        F.coalesce(del_cand, F.lit(False)).alias("_del"),
        "seq",
        "address",
    ).filter(F.col("_pay") | F.col("_pick") | F.col("_del"))
    state = state.filter(F.col("has_escrow").isNotNull())

    # 1. First candidate pay and delivery per order.
    firsts = per_order.groupBy("order_id").agg(
        F.min(F.when(F.col("_pay"), F.col("seq"))).alias("first_pay"),
        F.min(F.when(F.col("_del"), F.col("seq"))).alias("first_del"),
    )
    s = state.join(firsts, "order_id", "left")
    pending_del = F.when(
        (F.col("status0") == PENDING) & _courier_ok(F.col("courier0")), F.col("first_del")
    )
    t_pay = F.when(
        ~F.col("paid0") & ~F.col("closed0"),
        F.when(
            pending_del.isNull() | (F.col("first_pay") < pending_del), F.col("first_pay")
        ),
    )
    s = s.select("*", t_pay.alias("t_pay"), pending_del.alias("_t_del_pending"))

    # 2. First candidate pick-up after the order is paid (CREATED orders only).
    after = F.when(F.col("paid0"), F.lit(-1)).otherwise(F.col("t_pay"))
    created = s.filter(F.col("status0") == CREATED).select("order_id", after.alias("_after"))
    picks = (
        per_order.filter(F.col("_pick"))
        .join(created, "order_id")
        .filter(F.col("seq") > F.col("_after"))
        .groupBy("order_id")
        .agg(F.min("seq").alias("t_pick"), F.min_by("address", "seq").alias("_pick_address"))
    )
    s = s.join(picks, "order_id", "left")

    # 3. First candidate delivery after the pick-up, if it named a real courier.
    picked = s.filter(
        F.col("t_pick").isNotNull() & _courier_ok(F.col("_pick_address"))
    ).select("order_id", "t_pick")
    dels = (
        per_order.filter(F.col("_del"))
        .join(picked, "order_id")
        .filter(F.col("seq") > F.col("t_pick"))
        .groupBy("order_id")
        .agg(F.min("seq").alias("_t_del_created"))
    )
    s = s.join(dels, "order_id", "left")
    s = s.select(
        "order_id",
        "t_pay",
        "t_pick",
        F.coalesce("_t_del_pending", "_t_del_created").alias("t_del"),
        normalize_address(F.col("_pick_address")).alias("pick_courier"),
    )
    s = fixed(s)

    # Judge every event against the state just before it.
    def before(change: str) -> Column:
        """Whether the state change ``change`` happened before this event."""
        return F.coalesce(F.col(change) < F.col("seq"), F.lit(False))

    judged = left_join_present(checked, s, ["order_id"])
    paid = F.col("paid0") | before("t_pay")
    closed = F.col("closed0") | before("t_del")
    status = F.when(before("t_del"), COMPLETE).when(before("t_pick"), PENDING).otherwise(F.col("status0"))
    courier = F.when(before("t_pick"), F.col("pick_courier")).otherwise(F.col("courier0"))
    pay_error = F.coalesce(
        F.col("_keys_error"),
        F.when(closed | ~F.col("_sender_ok") | ~F.col("_amount_ok"), "Insufficient funds."),
        F.when(paid, "Transfer already complete."),
    )
    pick_error = F.coalesce(
        F.when(status != CREATED, "Invalid order id."),
        F.col("_address_error"),
        F.when(~paid, "Transfer not complete."),
    )
    del_error = F.coalesce(
        F.when(status != PENDING, "Invalid order id."),
        F.col("_keys_error"),
        F.when(~F.col("_sender_ok"), "Invalid customer account."),
        F.when(~_courier_ok(courier), "Delivery not complete."),
    )
    error = F.coalesce(
        F.col("_pre_error"),
        F.when(F.col("action") == "pay", pay_error)
        .when(F.col("action") == "pick_up_order", pick_error)
        .otherwise(del_error),
    )
    verdicts = judged.select("seq", "ts", "order_id", "action", error.alias("error"))

    final = (
        state.select("order_id", "status0", "paid0", "courier0", "closed0", "contract", "due", "order_time")
        .join(s, "order_id", "left")
    )
    replayed = orders.select(F.col("id").alias("order_id"), F.col("status").alias("_stored_status")).join(
        final, "order_id", "left"
    )
    has_escrow = F.col("status0").isNotNull()
    final_orders = replayed.select(
        "order_id",
        F.when(F.col("t_del").isNotNull(), COMPLETE)
        .when(F.col("t_pick").isNotNull(), PENDING)
        .otherwise(F.col("_stored_status"))
        .alias("status"),
        F.when(has_escrow, F.col("paid0") | F.col("t_pay").isNotNull()).alias("paid"),
        F.when(has_escrow, F.when(F.col("t_pick").isNotNull(), F.col("pick_courier")).otherwise(F.col("courier0"))).alias(
            "courier"
        ),
        F.when(has_escrow, F.col("closed0") | F.col("t_del").isNotNull()).alias("closed"),
        (
            F.col("t_pay").isNotNull().cast("long")
            + F.col("t_pick").isNotNull().cast("long")
            + F.col("t_del").isNotNull().cast("long")
        ).alias("accepted_events"),
        "contract",
        "due",
        F.col("closed0").alias("_was_closed"),
        "t_pay",
        "t_pick",
        "t_del",
        "order_time",
    )
    return LifecycleReplay(verdicts=verdicts, orders=final_orders, events=checked.select("seq", "ts"))


def with_orders_stored(replay: LifecycleReplay) -> LifecycleReplay:
    """The same replay with its orders computed once, for callers that build several tables from them."""
    return replace(replay, orders=stored_once(replay.orders))


def order_event_verdicts(replay: LifecycleReplay) -> DataFrame:
    return replay.verdicts.select("seq", "order_id", "action", "error")


def order_lifecycle_replay(replay: LifecycleReplay) -> DataFrame:
    return replay.orders.select(
        "order_id",
        "status",
        "paid",
        "courier",
        "closed",
        F.coalesce("accepted_events", F.lit(0)).cast("long").alias("accepted_events"),
    )


def merge_statuses(orders: DataFrame, replay: LifecycleReplay) -> DataFrame:
    """The orders table with each status replaced by its replayed status."""
    statuses = replay.orders.select(F.col("order_id").alias("id"), F.col("status").alias("_new"))
    return orders.join(statuses, "id", "left").select(
        "id",
        F.coalesce("_new", "status").alias("status"),
        "price",
        "time",
        "email",
        "contract",
    )


def replayed_escrows(escrows: DataFrame, replay: LifecycleReplay) -> DataFrame:
    """The escrow table after the replay (escrows without an order are unchanged)."""
    new = replay.orders.filter(F.col("paid").isNotNull()).select(
        "contract", F.col("paid").alias("_paid"), F.col("courier").alias("_courier"), F.col("closed").alias("_closed")
    )
    return escrows.join(new, "contract", "left").select(
        "contract",
        "customer",
        F.when(F.col("_paid").isNotNull(), F.col("_courier")).otherwise(F.col("courier")).alias("courier"),
        "amount_due",
        F.coalesce("_paid", "paid").alias("paid"),
        F.coalesce("_closed", "closed").alias("closed"),
        "opened_at",
    )


def new_payouts(replay: LifecycleReplay) -> DataFrame:
    """Payout split of every escrow the replay closed."""
    p = F.col("due")
    return replay.orders.filter(F.col("closed") & ~F.col("_was_closed")).select(
        "contract",
        "order_id",
        "courier",
        F.col("due").alias("amount_due"),
        courier_share(p).alias("courier_share"),
        owner_share(p).alias("owner_share"),
        (p - courier_share(p) - owner_share(p)).alias("residual"),
    )


def delivery_lead_times(replay: LifecycleReplay) -> DataFrame:
    """Paid, picked-up and delivered times of every order delivered in the log."""
    ts_of = replay.events
    delivered = replay.orders.filter(F.col("t_del").isNotNull()).select(
        "order_id", "order_time", "t_pay", "t_pick", "t_del"
    )

    def at(col: str, name: str) -> DataFrame:
        return ts_of.select(F.col("seq").alias(col), F.col("ts").alias(name))

    timed = (
        delivered.join(at("t_pay", "paid_at"), "t_pay", "left")
        .join(at("t_pick", "picked_up_at"), "t_pick", "left")
        .join(at("t_del", "delivered_at"), "t_del", "left")
    )
    hours = micros_between(F.col("order_time"), F.col("delivered_at")) / F.lit(3_600_000_000.0)
    return timed.select("order_id", "paid_at", "picked_up_at", "delivered_at", hours.alias("hours_to_delivery"))


def apply_payments(events: DataFrame, orders: DataFrame, escrows: DataFrame) -> LifecycleReplay:
    """Replay only payment requests."""
    return replay_events(events.filter(F.col("action") == "pay"), orders, escrows)


def apply_pickups(events: DataFrame, orders: DataFrame, escrows: DataFrame) -> LifecycleReplay:
    """Replay only pick-up requests."""
    return replay_events(events.filter(F.col("action") == "pick_up_order"), orders, escrows)


def apply_deliveries(events: DataFrame, orders: DataFrame, escrows: DataFrame) -> LifecycleReplay:
    """Replay only delivery confirmations."""
    return replay_events(events.filter(F.col("action") == "delivered"), orders, escrows)
