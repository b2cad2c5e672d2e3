"""Integrity jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlane.operators import integrity
from marketlane.sources.tables import Store


def store_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Breaches of the key, unique, reference, not-null and length rules per table."""
    s = Store(spark, root)
    return integrity.store_integrity_check({t: s.table(t) for t in integrity.CHECKED_TABLES})
