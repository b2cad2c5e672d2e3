"""Order intake: judge order requests, price accepted ones and open their escrows.

A request body is ``{"requests": [{"id": .., "quantity": ..}, ...], "address": ..}``.
Values keep their JSON type (see ``functions.jsonbody``): only JSON integers in
1..2^63-1 are valid ids and quantities; ``"1"``, ``1.0``, ``true`` and ``null``
are not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.functions.common import CREATED, left_join_present, with_totals
from marketlane.functions.jsonbody import as_integer, field, json_kind, parse_body
from marketlane.functions.jsontext import item_texts
from marketlane.functions.ordering import number_rows
from marketlane.functions.text import is_valid_address, normalize_address
from marketlane.session import fixed

MISSING_AUTH = "Missing Authorization Header"
REQUESTS_MISSING = "Field requests is missing."
ADDRESS_MISSING = "Field address is missing."
ADDRESS_INVALID = "Invalid address."

# Exact money: a stored price with 15 decimals, a quantity as DECIMAL(19,0).
PRICE_TYPE = "decimal(38,15)"
QUANTITY_TYPE = "decimal(19,0)"


def order_bodies(requests: DataFrame) -> DataFrame:
    """``(seq, ts, email, role, body, basket, address)``: the parsed body, its
    requests array (NULL unless it is an array) and its address value."""
    body = F.col("_v")
    basket = field(body, "requests")
    return requests.withColumn("_v", parse_body(F.col("body"))).select(
        "seq",
        "ts",
        "email",
        "role",
        body.alias("_body"),
        F.when(json_kind(basket) == "array", F.variant_get(basket, "$", "array<variant>")).alias(
            "basket"
        ),
        field(body, "address").alias("_address"),
    )


def request_items(bodies: DataFrame) -> DataFrame:
    """One row per basket element: ``(seq, pos, id_v, quantity_v)``, the last two as VARIANTs."""
    items = bodies.filter(F.col("basket").isNotNull()).select("seq", F.posexplode("basket").alias("pos", "item"))
    return items.select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        field(F.col("item"), "id").alias("id_v"),
        field(F.col("item"), "quantity").alias("quantity_v"),
    )


def order_request_items(requests: DataFrame) -> DataFrame:
    """Every basket element with its id and quantity as compact JSON text; numbers keep the characters sent."""
    valid = F.when(parse_body(F.col("body")).isNotNull(), F.col("body"))
    baskets = requests.select("seq", valid.alias("_body")).select("seq", item_texts(F.col("_body"), "requests", ("id", "quantity")).alias("_items"))
    return baskets.select("seq", F.posexplode("_items").alias("pos", "_item")).select(
        "seq", "pos", F.col("_item.id").alias("id_json"), F.col("_item.quantity").alias("quantity_json")
    )


def _positive(v: Column) -> Column:
    n = as_integer(v)
    return F.when(n >= 1, n)


def _item_errors(items: DataFrame, products: DataFrame) -> DataFrame:
    """First failing rule of each basket element, or NULL."""
    ids = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    typed = items.select(
        "seq",
        "pos",
        "id_v",
        "quantity_v",
        _positive(F.col("id_v")).alias("product_id"),
        _positive(F.col("quantity_v")).alias("quantity"),
    )
    checked = left_join_present(typed, ids, ["product_id"])
    suffix = F.format_string(" for request number %d.", F.col("pos"))
    error = (
        F.when(F.col("id_v").isNull(), F.concat(F.lit("Product id is missing"), suffix))
        .when(F.col("quantity_v").isNull(), F.concat(F.lit("Product quantity is missing"), suffix))
        .when(F.col("product_id").isNull(), F.concat(F.lit("Invalid product id"), suffix))
        .when(F.col("quantity").isNull(), F.concat(F.lit("Invalid product quantity"), suffix))
        .when(F.col("_known").isNull(), F.concat(F.lit("Invalid product"), suffix))
    )
    return checked.select("seq", "pos", "product_id", "quantity", error.alias("error"))


def _address_error(address: Column) -> Column:
    text = F.when(F.schema_of_variant(address) == "STRING", F.variant_get(address, "$", "string"))
    return F.when(address.isNull() | (text == ""), ADDRESS_MISSING).when(
        ~is_valid_address(text), ADDRESS_INVALID
    )


@dataclass
class OrderIntake:
    """Verdicts per request and the rows accepted requests add."""

    verdicts: DataFrame
    orders: DataFrame
    lines: DataFrame
    escrows: DataFrame


def judge_order_requests(requests: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(verdicts, items)``: the body verdict per request and its typed items."""
    # Bodies are parsed once; items and verdicts both read the parsed rows.
    bodies = fixed(order_bodies(requests))
    items = _item_errors(request_items(bodies), products)
    first_item_error = (
        items.filter(F.col("error").isNotNull())
        .groupBy("seq")
        .agg(F.min_by("error", "pos").alias("_item_error"))
    )
    address_text = F.when(
        F.schema_of_variant(F.col("_address")) == "STRING", F.variant_get("_address", "$", "string")
    )
    verdicts = bodies.join(first_item_error, "seq", "left").select(
        "seq",
        "ts",
        "email",
        "role",
        F.coalesce(
            F.when(F.col("basket").isNull(), F.lit(REQUESTS_MISSING)),
            F.col("_item_error"),
            _address_error(F.col("_address")),
        ).alias("error"),
        address_text.alias("address"),
    )
    return verdicts, items


def order_request_verdicts(requests: DataFrame, products: DataFrame) -> DataFrame:
    """First broken rule of each order request's body, or NULL."""
    verdicts, _ = judge_order_requests(requests, products)
    return verdicts.select("seq", "error")


def contract_address(order_id: Column) -> Column:
    """A new escrow address for an order: 0x and 40 hex digits derived from its id."""
    return F.concat(
        F.lit("0x"), F.substring(F.sha2(F.concat(F.lit("escrow:"), order_id.cast("string")), 256), 1, 40)
    )


def intake_orders(requests: DataFrame, products: DataFrame, orders: DataFrame) -> OrderIntake:
    """Judge order requests and build the orders, lines and escrows of accepted ones.

    New order ids follow the largest stored id in seq order. The price is the
    exact decimal sum of quantity x stored price, rounded to 6 places; the
    amount due is that price rounded up.
    """
    verdicts, items = judge_order_requests(requests, products)
    authorized = (F.col("role") == "customer") & F.col("email").isNotNull()
    judged = verdicts.withColumn(
        "error", F.when(~F.coalesce(authorized, F.lit(False)), F.lit(MISSING_AUTH)).otherwise(F.col("error"))
    )
    # Verdicts feed numbering, pricing and the new rows.
    judged = fixed(judged)
    accepted = judged.filter(F.col("error").isNull())

    prices = products.select(F.col("id").alias("product_id"), F.col("price").try_cast(PRICE_TYPE).alias("_unit"))
    good_items = items.join(accepted.select("seq"), "seq", "left_semi")
    # Whole and fractional parts are multiplied apart, so that no product loses
    # digits, and rounded once. A total that is too large or has an unusable
    # price stays NULL; only an order without items is free.
    quantity, whole = F.col("quantity").cast(QUANTITY_TYPE), F.floor("_unit")
    priced = good_items.join(prices, "product_id").select(
        "seq",
        F.try_multiply(quantity, whole.try_cast("decimal(19,0)")).alias("_whole"),
        F.try_multiply(quantity, (F.col("_unit") - whole).try_cast("decimal(16,15)")).alias("_part"),
    )
    complete = F.count(F.lit(1)) == F.count_if(F.col("_whole").isNotNull() & F.col("_part").isNotNull())
    total = F.try_sum("_whole").try_cast("decimal(30,0)") + F.round(F.try_sum("_part"), 6).try_cast("decimal(29,6)")
    totals = priced.groupBy("seq").agg(F.when(complete, total).alias("_total"), F.lit(True).alias("_priced"))
    base = orders.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    numbered = number_rows(
        with_totals(accepted.select("seq", "ts", "email", "address"), base),
        ["seq"],
        "order_id",
        F.col("_base") + 1,
    )
    price = F.when(F.col("_priced"), F.col("_total")).otherwise(F.lit(0)).cast("decimal(38,6)")
    new = numbered.join(totals, "seq", "left").select(
        "seq", "ts", "email", "address", "order_id", price.alias("price")
    ).withColumn("amount_due", F.ceil("price").try_cast("long"))

    result = judged.join(new.select("seq", "order_id", "price", "amount_due"), "seq", "left").select(
        "seq",
        "error",
        F.col("error").isNull().alias("accepted"),
        "order_id",
        "price",
        "amount_due",
    )
    new_orders = new.select(
        F.col("order_id").alias("id"),
        F.lit(CREATED).alias("status"),
        F.col("price").cast("double").alias("price"),
        F.col("ts").alias("time"),
        "email",
        contract_address(F.col("order_id")).alias("contract"),
    )
    new_lines = good_items.join(new.select("seq", "order_id"), "seq").select(
        "order_id", "pos", "product_id", "quantity"
    )
    new_escrows = new.select(
        "order_id",
        contract_address(F.col("order_id")).alias("contract"),
        normalize_address(F.col("address")).alias("customer"),
        F.lit(None).cast("string").alias("courier"),
        "amount_due",
        F.coalesce(F.col("amount_due") == 0, F.lit(False)).alias("paid"),
        F.lit(False).alias("closed"),
        F.col("ts").alias("opened_at"),
    )
    return OrderIntake(verdicts=result, orders=new_orders, lines=new_lines, escrows=new_escrows)


def order_lines_table(intake: OrderIntake, order_product: DataFrame) -> DataFrame:
    """New ``order_product`` rows: ids after the largest stored id, in (order, pos) order."""
    base = order_product.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    return number_rows(
        with_totals(intake.lines, base), ["order_id", "pos"], "id", F.col("_base") + 1
    ).select("id", "quantity", "product_id", "order_id")
