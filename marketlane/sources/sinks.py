"""Writers of results as JSON, from the executors (never collected)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.functions.ordering import in_ranges, running, unranged


def write_json_lines(df: DataFrame, path: str) -> None:
    """A result as JSON lines, one file per partition."""
    df.write.mode("overwrite").json(path)


def write_report(df: DataFrame, path: str, item: Column, order: list[Column] | None = None, key: str = "statistics") -> None:
    """A small report as one JSON document ``{key: [item, ...]}``.

    The items are gathered into one row, so this is meant for reports whose
    size is bounded (one entry per category, per product name); larger
    results belong in ``write_json_lines``.
    """
    ordered = df.select(F.struct(*(order or [F.lit(0)])).alias("_o"), item.alias("_item"))
    document = ordered.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_o", "_item"))), lambda x: x["_item"]).alias(key)
    )
    document.select(F.to_json(F.struct(key)).alias("value")).coalesce(1).write.mode("overwrite").text(path)


def document_entries(entries: DataFrame, order: str, head: str) -> DataFrame:
    """``(pos, start, entry)`` for the entries of a JSON list in the order of the unique column ``order``.

    ``entry`` holds ASCII text, ``head`` is the document before the first entry,
    and two characters lie between entries, so ``start`` is an entry's place in bytes.
    """
    size = F.char_length("entry") + 2
    placed = unranged(running(in_ranges(entries.select(order, "entry"), [order]), [], [order], sums={"_pos": F.lit(1), "_size": size}))
    return placed.select((F.col("_pos") + 1).cast("long").alias("pos"), (F.col("_size") + len(head)).cast("long").alias("start"), "entry")


def write_document(entries: DataFrame, path: str, key: str = "statistics") -> DataFrame:
    """Write ``{key: [entry, ...]}`` as text parts that, joined in the order of their names, are the document.

    ``entries`` is the result of ``document_entries`` with objects as entries; no task
    holds more than its part. Every piece written ends with a brace, which
    Spark adds as the line end.
    """
    head = document_head(key)
    pieces = entries.select("pos", F.concat(F.when(F.col("pos") == 1, head).otherwise(", "), F.expr("left(entry, char_length(entry) - 1)")).alias("value"))
    end = entries.agg((F.count(F.lit(1)) + 1).alias("pos")).select("pos", F.when(F.col("pos") == 1, head + "]").otherwise("]").alias("value"))
    pieces.unionByName(end).orderBy("pos").select("value").write.option("lineSep", "}").text(path)
    return entries


def document_head(key: str) -> str:
    return f'{{"{key}": ['


def write_joined_lines(lines: DataFrame, order: str, path: str) -> bool:
    """Write the non-empty texts ``line`` by the unique column ``order``, as parts that joined in path order are one file.

    A line feed stands between lines and none after the last. Spark ends every
    line that it writes, so the last one goes into a folder of its own and is
    ended by its own last character. Without a line nothing is written; returns whether there was one.
    """
    last = lines.orderBy(F.desc(order)).select(order, F.right("line", F.lit(1)).alias("end")).first()
    if last is None:
        return False
    lines.filter(F.col(order) < last[order]).orderBy(order).select("line").write.option("lineSep", "\n").text(f"{path}/1-lines")
    final = lines.filter(F.col(order) == last[order]).select(F.expr("left(line, char_length(line) - 1)").alias("line"))
    final.write.option("lineSep", last["end"]).text(f"{path}/2-last-line")
    return True
