"""Escrow state: payouts, courier earnings, owner revenue and reconciliation.

A closed escrow of amount P pays the courier ``floor(P * 20 / 100)`` first and
the owner ``floor((P - courier) * 80 / 100)`` of what is left; the remainder
stays in the escrow. P = 179 gives 35, 115 and 29.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.functions.common import COMPLETE, CREATED, PENDING, month_start, with_totals
from marketlane.functions.ordering import in_ranges, running, unranged

COURIER_PERCENT = 20
OWNER_PERCENT = 80


def _percent(amount: Column, percent: int) -> Column:
    """``floor(amount * percent / 100)`` in whole numbers that cannot overflow."""
    hundreds, rest = F.call_function("div", amount, F.lit(100)), amount % 100
    return hundreds * percent + F.call_function("div", rest * percent, F.lit(100))


def courier_share(amount: Column) -> Column:
    return _percent(amount, COURIER_PERCENT)


def owner_share(amount: Column) -> Column:
    return _percent(amount - courier_share(amount), OWNER_PERCENT)


def payout_settlement(escrows: DataFrame, orders: DataFrame) -> DataFrame:
    """The split of every closed escrow, with the order that refers to it."""
    p = F.col("amount_due")
    refs = orders.select(F.col("contract"), F.col("id").alias("order_id"))
    return (
        escrows.filter(F.col("closed"))
        .join(refs, "contract", "left")
        .select(
            "contract",
            "order_id",
            "courier",
            "amount_due",
            courier_share(p).alias("courier_share"),
            owner_share(p).alias("owner_share"),
            (p - courier_share(p) - owner_share(p)).alias("residual"),
        )
    )


def courier_earnings(escrows: DataFrame) -> DataFrame:
    """Per lower-cased courier address: closed deliveries and courier payout."""
    return (
        escrows.filter(F.col("closed") & F.col("courier").isNotNull())
        .groupBy(F.lower("courier").alias("courier"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("amount_due").cast("long").alias("amount_total"),
            F.sum(courier_share(F.col("amount_due"))).cast("long").alias("courier_total"),
        )
    )


def owner_revenue_by_month(escrows: DataFrame) -> DataFrame:
    """Owner payout and residual of closed escrows per month the escrow was opened."""
    p = F.col("amount_due")
    return (
        escrows.filter(F.col("closed"))
        .groupBy(month_start("opened_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("escrows"),
            F.sum(owner_share(p)).cast("long").alias("owner_total"),
            F.sum(p - courier_share(p) - owner_share(p)).cast("long").alias("residual_total"),
        )
    )


def escrow_state(closed: Column, courier: Column, paid: Column) -> Column:
    """closed, in_delivery, awaiting_courier or unpaid."""
    return (
        F.when(closed, "closed")
        .when(courier.isNotNull(), "in_delivery")
        .when(paid, "awaiting_courier")
        .otherwise("unpaid")
    )


def funds_in_escrow(escrows: DataFrame) -> DataFrame:
    """Escrows and money per lifecycle state; ``held`` is paid but not yet paid out."""
    state = escrow_state(F.col("closed"), F.col("courier"), F.col("paid"))
    return escrows.groupBy(state.alias("state")).agg(
        F.count(F.lit(1)).alias("escrows"),
        F.sum("amount_due").cast("long").alias("amount"),
        F.coalesce(F.sum(F.when(F.col("paid") & ~F.col("closed"), F.col("amount_due"))), F.lit(0))
        .cast("long")
        .alias("held"),
    )


def escrow_status(closed: Column, courier: Column) -> Column:
    """The order status an escrow implies."""
    return F.when(closed, COMPLETE).when(courier.isNotNull(), PENDING).otherwise(CREATED)


def escrow_reconciliation(orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Every disagreement between orders and escrows, joined by contract ignoring case."""
    o = orders.select(
        F.lower("contract").alias("_key"),
        F.col("contract").alias("_o_contract"),
        F.col("id").alias("order_id"),
        F.col("status").alias("order_status"),
        F.col("price"),
    )
    e = escrows.select(
        F.lower("contract").alias("_key"),
        F.col("contract").alias("_e_contract"),
        escrow_status(F.col("closed"), F.col("courier")).alias("escrow_status"),
        F.col("amount_due"),
    )
    both = o.join(e, "_key", "full")
    has_o, has_e = F.col("order_id").isNotNull(), F.col("_e_contract").isNotNull()
    issues = F.filter(
        F.array(
            F.when(has_o & ~has_e, F.lit("missing_escrow")),
            F.when(has_e & ~has_o, F.lit("orphan_escrow")),
            F.when(has_o & has_e & (F.col("escrow_status") != F.col("order_status")), F.lit("status_mismatch")),
            F.when(has_o & has_e & (F.col("amount_due") != F.ceil("price")), F.lit("amount_mismatch")),
        ),
        lambda x: x.isNotNull(),
    )
    return both.select(
        F.coalesce("_o_contract", "_e_contract").alias("contract"),
        F.explode(issues).alias("issue"),
        "order_id",
        "order_status",
        "escrow_status",
    )


def escrow_ledger(verdicts: DataFrame, orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Every accepted payment and delivery in ``seq`` order, with the money held by all escrows after it.

    ``verdicts`` has (seq, order_id, action, error). A delivery pays out only if
    its escrow was paid and open just before. What a split leaves over stays held.
    """
    due = F.col("amount_due")
    left_over = due - courier_share(due) - owner_share(due)
    held = F.when(~F.col("paid"), 0).when(~F.col("closed"), due).otherwise(left_over).cast("decimal(38,0)")
    opening = escrows.agg(F.coalesce(F.sum(held), F.lit(0)).cast("decimal(38,0)").alias("_opening"))
    state = orders.select(F.col("id").alias("order_id"), "contract").join(escrows.select("contract", "amount_due", "paid", "closed"), "contract")
    moves = verdicts.filter(F.col("error").isNull() & F.col("action").isin("pay", "delivered")).join(state, "order_id")
    # An order is paid at most once and delivered at most once, so a payment in the log tells whether a delivery found money.
    paid_at = moves.filter(F.col("action") == "pay").select("order_id", F.col("seq").alias("_paid_at"))
    moves = moves.join(paid_at, "order_id", "left")
    was_paid = F.col("paid") | F.coalesce(F.col("_paid_at") < F.col("seq"), F.lit(False))
    pays_out = (F.col("action") == "delivered") & was_paid & ~F.col("closed")
    money = moves.select(
        "seq", "order_id", "action",
        F.when(F.col("action") == "pay", due).otherwise(0).alias("received"),
        F.when(pays_out, courier_share(due)).otherwise(0).alias("courier_share"),
        F.when(pays_out, owner_share(due)).otherwise(0).alias("owner_share"),
    )
    change = (F.col("received").cast("decimal(38,0)") - F.col("courier_share") - F.col("owner_share")).cast("decimal(38,0)")
    before = unranged(running(in_ranges(money, ["seq"]), [], ["seq"], sums={"_before": change}))
    balance = (F.col("_opening") + F.col("_before") + change).cast("decimal(38,0)")
    return with_totals(before, opening).withColumn("balance", balance).drop("_before", "_opening")
