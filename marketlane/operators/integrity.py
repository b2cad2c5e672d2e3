"""Integrity of the stored tables: constraint breaches and export de-duplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions.common import with_totals
from marketlane.sources.schemas import KEYS

# Declared maximum lengths (characters) of bounded text columns.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "products": {"name": 45},
    "categories": {"name": 25},
    "shop_orders": {"status": 15, "email": 256},
    "accounts": {"email": 256, "forename": 256, "surname": 256, "user_type": 10},
}
# Columns whose lower-cased values must be unique.
UNIQUE_LOWER: dict[str, tuple[str, str]] = {
    "products": ("unique_name", "name"),
    "categories": ("unique_name", "name"),
    "accounts": ("unique_email", "email"),
}
# (table, column) -> referenced table; the referenced column is its id.
FOREIGN_KEYS: dict[tuple[str, str], str] = {
    ("category_product", "product_id"): "products",
    ("category_product", "category_id"): "categories",
    ("order_product", "product_id"): "products",
    ("order_product", "order_id"): "shop_orders",
}
CHECKED_TABLES = ("products", "categories", "category_product", "shop_orders", "order_product", "accounts")


def _table_rules(name: str, df: DataFrame) -> DataFrame:
    """All single-table rules of one table in one aggregation, as (rule, violations) rows."""
    rules: list[tuple[str, F.Column]] = []
    for col in df.columns:
        rules.append((f"not_null:{col}", F.count_if(F.col(col).isNull())))
    rules.append(("duplicate_key", F.count(F.lit(1)) - F.count_distinct(F.col("id"))))
    if name in UNIQUE_LOWER:
        rule, col = UNIQUE_LOWER[name]
        rules.append((rule, F.count(F.lit(1)) - F.count_distinct(F.lower(col))))
    for col, limit in MAX_LENGTHS.get(name, {}).items():
        rules.append((f"max_length:{col}", F.count_if(F.char_length(col) > limit)))
    totals = df.agg(*[expr.cast("long").alias(f"r{i}") for i, (_, expr) in enumerate(rules)])
    pairs = F.array(
        *[F.struct(F.lit(rule).alias("rule"), F.col(f"r{i}").alias("violations")) for i, (rule, _) in enumerate(rules)]
    )
    return totals.select(F.explode(pairs).alias("p")).select(
        F.lit(name).alias("table_name"), "p.rule", "p.violations"
    )


def _foreign_key(table: str, col: str, child: DataFrame, parent: DataFrame) -> DataFrame:
    keys = parent.select(F.col("id").alias("_ref"))
    missing = child.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_ref"), "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"foreign_key:{col}").alias("rule"), "violations"
    )


def store_integrity_check(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rule, violations)`` for every rule of the six stored tables."""
    parts = [_table_rules(name, tables[name]) for name in CHECKED_TABLES]
    parts += [
        _foreign_key(table, col, tables[table], tables[parent])
        for (table, col), parent in FOREIGN_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def updated_integrity_check(stored: dict[str, DataFrame], updated: dict[str, DataFrame]) -> DataFrame:
    """``store_integrity_check`` of updated tables whose new rows have ids above the stored ones.

    A stored reference to a missing row stays a breach even if a new row takes
    that id, so old rows are held against the stored tables only.
    """
    parts = [_table_rules(name, updated[name]) for name in CHECKED_TABLES]
    for (table, col), parent in FOREIGN_KEYS.items():
        last = stored[table].agg(F.coalesce(F.max("id"), F.lit(0)).alias("_last"))
        rows = with_totals(updated[table].select("id", col), last)
        old = _foreign_key(table, col, rows.filter("id <= _last"), stored[parent])
        new = _foreign_key(table, col, rows.filter("id > _last"), updated[parent])
        parts.append(old.unionByName(new).groupBy("table_name", "rule").agg(F.sum("violations").alias("violations")))
    return reduce(DataFrame.unionByName, parts)


class IntegrityBreach(RuntimeError):
    """A write was refused because the new tables break a rule the old ones kept."""


def snapshot_load(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Counts per table and the tables without rows repeated in every column.

    ``conflicting_keys`` counts key values carried by two or more different rows;
    those rows are all kept so they can be investigated.
    """
    clean: dict[str, DataFrame] = {}
    parts = []
    for name, df in tables.items():
        key = KEYS[name]
        # Distinct rows with their multiplicity, then per key: rows read and kept.
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        clean[name] = counted.drop("_copies")
        per_key = counted.groupBy(key).agg(
            F.sum("_copies").alias("_in"), F.count(F.lit(1)).alias("_out")
        )
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("_in"), F.lit(0)).cast("long").alias("rows_in"),
                F.coalesce(F.sum("_out"), F.lit(0)).cast("long").alias("rows_out"),
                F.count_if(F.col(key).isNotNull() & (F.col("_out") > 1)).alias("conflicting_keys"),
            ).select(F.lit(name).alias("table_name"), "rows_in", "rows_out", "conflicting_keys")
        )
    return reduce(DataFrame.unionByName, parts), clean
