"""Order-dependent numbering and scans that run on many partitions.

A global ``row_number()`` or running maximum over a window without
``partitionBy`` moves every row into one task. These helpers range-partition
the rows on the ordering key instead (Spark samples the key, so one large group
of equal leading values is still split), number or scan each range in its own
task, and add small per-range offsets that have one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlane.session import fixed

_PART, _POS = "_range_part", "_range_pos"


def _range_count(df: DataFrame) -> int:
    """Number of ranges: the session's shuffle partition count."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _staged(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partitioned, sorted rows with their range and position in it.

    The result is checkpointed into the shared checkpoint folder: the numbering
    depends on physical row placement, so it must be fixed once and survive a
    lost executor rather than be recomputed differently.
    """
    ranged = df.repartitionByRange(_range_count(df), *order).sortWithinPartitions(*order)
    part = F.spark_partition_id()
    staged = ranged.withColumn(_PART, part).withColumn(
        _POS, F.monotonically_increasing_id() - part.cast("long") * F.lit(1 << 33)
    )
    return fixed(staged)


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str, start: Column | int = 1
) -> DataFrame:
    """Add ``name`` = start, start + 1, ... in the given order, densely.

    ``start`` may be a column of a one-row frame already joined in, or an int.
    """
    staged = _staged(df, order)
    counts = staged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: the window below sees at most the partition count rows.
    offsets = counts.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    ).fillna(0, ["_before"])
    start_col = F.lit(start) if isinstance(start, int) else start
    return (
        staged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (start_col + F.col("_before") + F.col(_POS)).cast("long"))
        .drop(_PART, _POS, "_before")
    )


def in_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` dealt into ranges of ``order`` for ``running``, and checkpointed so that the ranges stay as they are."""
    ranged = df.repartitionByRange(_range_count(df), *order)
    return fixed(ranged.withColumn(_PART, F.spark_partition_id()))


def running(
    ranged: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
) -> DataFrame:
    """Add, under each given name, the sum (or maximum) of a column over all earlier rows of the same key.

    ``ranged`` comes from ``in_ranges(df, [*keys, *order])``; ``order`` must be
    unique within a key. Windows run inside each range, so a key with many rows
    is spread over its ranges. What a key brings along from the ranges before
    is one row for each border that it crosses, fewer than there are ranges,
    and is broadcast. Without an earlier row a sum is 0 and a maximum NULL.
    """
    sums, maxima = sums or {}, maxima or {}
    columns = [(name, F.sum, column) for name, column in sums.items()]
    columns += [(name, F.max, column) for name, column in maxima.items()]
    data = ranged.select("*", *[column.alias(f"_in_{name}") for name, _, column in columns])
    rows_before = Window.partitionBy(_PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranges_before = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    totals = data.groupBy(_PART, *keys).agg(*[total(f"_in_{name}").alias(name) for name, total, _ in columns])
    carried = totals.select(
        F.col(_PART).alias("_to"),
        *[F.col(k).alias(f"_to_{k}") for k in keys],
        *[total(name).over(ranges_before).alias(f"_from_{name}") for name, total, _ in columns],
        F.count(F.lit(1)).over(ranges_before).alias("_borders"),
    ).filter("_borders > 0")
    same = F.col(_PART) == F.col("_to")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_to_{k}"))
    within = data.select("*", *[total(f"_in_{name}").over(rows_before).alias(f"_own_{name}") for name, total, _ in columns])
    joined = within.join(F.broadcast(carried), same, "left")
    none = F.lit(0)
    return joined.select(
        *ranged.columns,
        *[(F.coalesce(f"_own_{n}", none) + F.coalesce(f"_from_{n}", none)).alias(n) for n in sums],
        *[F.greatest(f"_own_{n}", f"_from_{n}").alias(n) for n in maxima],
    )


def unranged(df: DataFrame) -> DataFrame:
    """``df`` without the range that ``in_ranges`` added."""
    return df.drop(_PART)


def within_key_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each key in the given order, as ``row_number()`` would, for keys of any size."""
    before = running(in_ranges(df, [*keys, *order]), keys, order, sums={name: F.lit(1)})
    return unranged(before).withColumn(name, F.col(name) + 1)


def previous_max(df: DataFrame, order_col: str, value_col: str, name: str) -> DataFrame:
    """Add ``name`` = max of ``value_col`` over all rows earlier in ``order_col``.

    NULL when no earlier row has a value. ``order_col`` must be unique (for example ``seq``).
    """
    return unranged(running(in_ranges(df, [order_col]), [], [order_col], maxima={name: F.col(value_col)}))
