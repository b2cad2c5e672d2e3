"""Declared schemas of the stored shop tables and the raw feeds."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BIGINT, TEXT, DOUBLE, BOOL, TS = LongType(), StringType(), DoubleType(), BooleanType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    # Stored tables, as exported from the shop's database.
    "categories": _schema(("id", BIGINT), ("name", TEXT)),
    "products": _schema(("id", BIGINT), ("name", TEXT), ("price", DOUBLE)),
    "category_product": _schema(("id", BIGINT), ("product_id", BIGINT), ("category_id", BIGINT)),
    "accounts": _schema(
        ("id", BIGINT),
        ("email", TEXT),
        ("password_digest", TEXT),
        ("forename", TEXT),
        ("surname", TEXT),
        ("user_type", TEXT),
    ),
    "shop_orders": _schema(
        ("id", BIGINT),
        ("status", TEXT),
        ("price", DOUBLE),
        ("time", TS),
        ("email", TEXT),
        ("contract", TEXT),
    ),
    "order_product": _schema(
        ("id", BIGINT), ("quantity", BIGINT), ("product_id", BIGINT), ("order_id", BIGINT)
    ),
    "escrows": _schema(
        ("contract", TEXT),
        ("customer", TEXT),
        ("courier", TEXT),
        ("amount_due", BIGINT),
        ("paid", BOOL),
        ("closed", BOOL),
        ("opened_at", TS),
    ),
    # Raw feeds.
    "order_events": _schema(
        ("seq", BIGINT),
        ("ts", TS),
        ("action", TEXT),
        ("email", TEXT),
        ("role", TEXT),
        ("order_ref", TEXT),
        ("address", TEXT),
        ("has_keys", BOOL),
        ("has_passphrase", BOOL),
        ("sender", TEXT),
        ("amount", BIGINT),
    ),
    "api_requests": _schema(
        ("seq", BIGINT), ("ts", TS), ("action", TEXT), ("email", TEXT), ("role", TEXT), ("body", TEXT)
    ),
    "catalog_lines": _schema(("upload_id", BIGINT), ("line_no", BIGINT), ("line", TEXT)),
}

# The key of each stored table: rows sharing it describe one entity.
KEYS: dict[str, str] = {
    "categories": "id",
    "products": "id",
    "category_product": "id",
    "accounts": "id",
    "shop_orders": "id",
    "order_product": "id",
    "escrows": "contract",
}

STORED_TABLES = tuple(KEYS)
