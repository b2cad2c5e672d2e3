"""Replace the addresses of customers who left, so that counts stay and nobody can be recognised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions.common import left_join_present
from marketlane.functions.jsontext import member_strings
from marketlane.session import fixed


def new_aliases(addresses: DataFrame) -> DataFrame:
    """``(address, alias)`` with a random alias each, drawn once and kept: none follows from an address."""
    return fixed(addresses.select("address", F.concat(F.lit("erased-"), F.expr("uuid()")).alias("alias")))


def erase(rows: DataFrame, aliases: DataFrame, key: str) -> DataFrame:
    """``rows`` with every erased address in ``email`` replaced by its alias, ignoring case.

    A JSON ``body`` with such an address under its outermost ``email`` key becomes
    NULL. ``_alias`` and ``_body_removed`` tell what was done to a row; ``key``
    names its id, and rows equal in it are copies.
    """
    named = left_join_present(
        rows.withColumn("_address", F.lower("email")), aliases.select(F.col("address").alias("_address"), F.col("alias").alias("_alias")), ["_address"]
    ).drop("_address")
    email = F.coalesce("_alias", "email").alias("email")
    if "body" not in rows.columns:
        return named.select(*[email if c == "email" else c for c in rows.columns], "_alias", F.lit(False).alias("_body_removed"))
    # Few bodies have the key at all; an escape may hide it.
    likely = rows.filter(F.col("body").contains("email") | F.col("body").contains("\\"))
    inside = likely.select(key, F.explode(member_strings(F.col("body"), "email")).alias("address")).select(key, F.lower("address").alias("address"))
    removed = inside.join(aliases, "address", "left_semi").select(key).distinct().withColumn("_removed", F.lit(True))
    gone = F.coalesce("_removed", F.lit(False))
    columns = {"email": email, "body": F.when(~gone, F.col("body")).alias("body")}
    return named.join(removed, key, "left").select(*[columns.get(c, F.col(c)) for c in rows.columns], "_alias", gone.alias("_body_removed"))


def changed_rows(erased: DataFrame, table: str, key: str) -> DataFrame:
    """``(table_name, id, alias, body_removed)`` of the rows that ``erase`` changed, copies once."""
    changed = erased.filter(F.col("_alias").isNotNull() | F.col("_body_removed"))
    return changed.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), F.col("_alias").alias("alias"), F.col("_body_removed").alias("body_removed")).distinct()
