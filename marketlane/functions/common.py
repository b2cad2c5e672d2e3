"""Small column helpers used across the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPLETE, CREATED, PENDING = "COMPLETE", "CREATED", "PENDING"


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, read as UTC.

    Built from the value's fields with an explicit zone, so neither the
    session time zone nor its daylight-saving gaps can shift it.
    """
    utc = F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        F.date_part(F.lit("SECOND"), ts), F.lit("UTC"),
    )
    return F.unix_micros(utc)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative if ``end`` is earlier), time-zone free."""
    return epoch_micros(end) - epoch_micros(start)


def sum_if(cond: Column, value: Column | str) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 when none do."""
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0))


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the single row of a global aggregate to every row of ``df``.

    ``totals`` must be an aggregate without grouping keys, so it has exactly
    one row; broadcasting it is therefore bounded.
    """
    return df.crossJoin(F.broadcast(totals))


def order_status(orders: DataFrame) -> DataFrame:
    """``(order_id, status, order_time, customer)`` of every stored order."""
    return orders.select(
        F.col("id").alias("order_id"),
        "status",
        F.col("time").alias("order_time"),
        F.lower("email").alias("customer"),
    )


def left_join_present(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING ``keys``, without gathering NULL keys in one task.

    Rows whose key has a NULL can match nothing, but a plain outer join hashes
    them all to one partition. Here the join also keys on a ``present`` flag
    (always true on the right), and a missing key is replaced by a hash of the
    row's other columns, so those rows spread over all partitions and still
    match nothing. The left side is evaluated once.
    """
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    hashable = [c for c, t in left.dtypes if t != "variant" and c not in keys] or list(keys)
    spread = F.xxhash64(*hashable)
    probe = left.withColumn("_present", present)
    for k in keys:
        probe = probe.withColumn(
            f"_jk_{k}", F.when(F.col("_present"), F.col(k)).otherwise(spread.cast(left.schema[k].dataType))
        )
    build = right.select(
        *[F.col(k).alias(f"_jk_{k}") for k in keys],
        F.lit(True).alias("_present"),
        *[c for c in right.columns if c not in keys],
    )
    joined = probe.join(build, [f"_jk_{k}" for k in keys] + ["_present"], "left")
    return joined.drop("_present", *[f"_jk_{k}" for k in keys])
