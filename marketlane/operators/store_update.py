"""Updated store tables from the waiting feeds, in sets that are checked and published as a whole."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.operators import accounts, catalog, lifecycle, orders
from marketlane.operators.integrity import IntegrityBreach, store_integrity_check, updated_integrity_check
from marketlane.session import fixed, stored_once
from marketlane.sources import versions
from marketlane.sources.schemas import KEYS


@dataclass(frozen=True)
class TableSet:
    """Tables that belong together, after the feed rows up to ``applied`` (feed -> highest key)."""

    tables: dict[str, DataFrame]
    applied: dict[str, int]


def waiting(feed: DataFrame, key: str, applied: int | None) -> tuple[DataFrame, int | None]:
    """The feed's rows after ``applied``, and the highest key among all of them."""
    new = feed if applied is None else feed.filter(F.col(key) > applied)
    highest = new.agg(F.max(key)).first()[0]
    return new, applied if highest is None else highest


def _applied(**highest: int | None) -> dict[str, int]:
    return {feed: key for feed, key in highest.items() if key is not None}


def catalog_set(stored: Mapping[str, DataFrame], lines: DataFrame, applied: Mapping[str, int]) -> TableSet:
    """Products, categories and links after the waiting uploads."""
    new, last = waiting(lines, "upload_id", applied.get("catalog_lines"))
    load = catalog.load_uploads(new, *(stored[t].distinct() for t in ("products", "categories", "category_product")))
    return TableSet({"products": load.products, "categories": load.categories, "category_product": load.links}, _applied(catalog_lines=last))


def account_set(stored: Mapping[str, DataFrame], requests: DataFrame, applied: Mapping[str, int]) -> TableSet:
    """Accounts after the waiting registrations and deletions."""
    new, last = waiting(requests, "seq", applied.get("account_requests"))
    return TableSet({"accounts": accounts.account_log_replay(new, stored["accounts"].distinct())}, _applied(account_requests=last))


def without_repeats(table: DataFrame, key: str) -> DataFrame:
    """``table`` with rows equal in every column kept once; the table itself where no two rows share a key."""
    rows, keys = table.agg(F.count(F.lit(1)), F.count_distinct(F.when(F.col(key).isNotNull(), F.xxhash64(key)))).first()
    return table if rows == keys else stored_once(table.distinct())


def order_set(stored: Mapping[str, DataFrame], events: DataFrame, requests: DataFrame, applied: Mapping[str, int]) -> TableSet:
    """Orders, lines and escrows after the waiting lifecycle requests, with the orders of accepted order requests."""
    new_events, last_event = waiting(events, "seq", applied.get("order_events"))
    new_requests, last_request = waiting(requests, "seq", applied.get("order_requests"))
    # Each of these tables is read many times below, so repeated rows are dropped beforehand.
    old_orders, old_lines, old_escrows = (without_repeats(stored[t], KEYS[t]) for t in ("shop_orders", "order_product", "escrows"))
    replay = lifecycle.with_orders_stored(lifecycle.replay_events(new_events, old_orders, old_escrows))
    intake = orders.intake_orders(new_requests, stored["products"].distinct(), old_orders)
    lines = orders.order_lines_table(intake, old_lines)
    tables = {
        "shop_orders": lifecycle.merge_statuses(old_orders, replay).unionByName(intake.orders),
        "order_product": old_lines.unionByName(lines),
        "escrows": lifecycle.replayed_escrows(old_escrows, replay).unionByName(intake.escrows.drop("order_id")),
    }
    return TableSet(tables, _applied(order_events=last_event, order_requests=last_request))


def publish_sound_sets(base: str, stored: Mapping[str, DataFrame], sets: list[TableSet]) -> DataFrame:
    """Check every rule of the store on the updated tables and publish each set that adds no breach, as one change.

    Returns ``(table_name, rule, before, after, written)``. The tables are
    staged first, so that exactly what was checked is published; a blocked
    set's tables stay as they were, and its feed rows keep waiting.
    """
    spark = next(iter(stored.values())).sparkSession
    staged = [{name: versions.stage(df, base, name) for name, df in s.tables.items()} for s in sets]
    updated = dict(stored) | {name: spark.read.parquet(path) for paths in staged for name, path in paths.items()}
    before = store_integrity_check(dict(stored)).withColumnRenamed("violations", "before")
    report = fixed(before.join(updated_integrity_check(dict(stored), updated), ["table_name", "rule"]).withColumnRenamed("violations", "after"))
    broken = {row.table_name for row in report.filter("after > before").select("table_name").distinct().collect()}
    written: set[str] = set()
    for paths, s in zip(staged, sets, strict=True):
        if not broken & set(paths):
            versions.publish(spark, base, paths, s.applied)
            written |= set(paths)
    return report.select("table_name", "rule", "before", "after", F.col("table_name").isin(*written).alias("written"))


def publish_or_stop(base: str, stored: Mapping[str, DataFrame], update: TableSet) -> versions.Version:
    """Publish one set, or raise ``IntegrityBreach`` and leave everything as it was."""
    report = publish_sound_sets(base, stored, [update])
    added = [f"{r.table_name}:{r.rule}" for r in report.filter(F.col("table_name").isin(*update.tables) & (F.col("after") > F.col("before"))).collect()]
    if added:
        raise IntegrityBreach("new breaches: " + ", ".join(sorted(added)))
    return versions.current_version(report.sparkSession, base)
