"""Jobs that write new versions of the stored tables under ``base``.

They go on from the version that an earlier run left there, and from the
tables of ``root`` where there is none. Without ``base`` a run gets a new
folder beside the checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.operators import catalog, integrity, lifecycle, search, store_update
from marketlane.operators.accounts import ACCOUNT_ACTIONS
from marketlane.session import scratch_path
from marketlane.sources import versions
from marketlane.sources.schemas import STORED_TABLES
from marketlane.sources.tables import Store


def stored_tables(spark: SparkSession, root: str, base: str) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Every stored table in its current version, and how far each feed has been applied to them."""
    version, exported = versions.current_version(spark, base), Store(spark, root)
    return {t: version.table(t) if t in version.paths else exported.table(t) for t in STORED_TABLES}, version.applied


def nightly_store_update(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Apply all waiting feeds and publish each sound set of tables as one change; per rule, the breaches before and after.

    Feeds are judged against the stored tables as they were before the run. A
    second run applies only what has arrived since.
    """
    base = base or scratch_path(spark, "store")
    feeds = Store(spark, root)
    stored, applied = stored_tables(spark, root, base)
    sets = [
        store_update.catalog_set(stored, feeds.catalog_lines, applied),
        store_update.order_set(stored, feeds.events(), feeds.requests("order"), applied),
        store_update.account_set(stored, feeds.requests(*ACCOUNT_ACTIONS), applied),
    ]
    return store_update.publish_sound_sets(base, stored, sets)


def apply_catalog_uploads(spark: SparkSession, root: str, base: str) -> versions.Version:
    """Publish products, categories and links after the waiting uploads, unless they break a rule that was kept."""
    stored, applied = stored_tables(spark, root, base)
    return store_update.publish_or_stop(base, stored, store_update.catalog_set(stored, Store(spark, root).catalog_lines, applied))


def apply_orders(spark: SparkSession, root: str, base: str) -> versions.Version:
    """Publish orders, lines and escrows after the waiting order and lifecycle requests, unless they break a rule that was kept."""
    feeds = Store(spark, root)
    stored, applied = stored_tables(spark, root, base)
    return store_update.publish_or_stop(base, stored, store_update.order_set(stored, feeds.events(), feeds.requests("order"), applied))


def apply_account_log(spark: SparkSession, root: str, base: str) -> versions.Version:
    """Publish the accounts after the waiting registrations and deletions (digests only), unless they break a rule that was kept."""
    stored, applied = stored_tables(spark, root, base)
    return store_update.publish_or_stop(base, stored, store_update.account_set(stored, Store(spark, root).requests(*ACCOUNT_ACTIONS), applied))


def order_status_merge(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """The orders table with statuses refreshed from the waiting lifecycle requests.

    Published together with the replayed escrows, the verdicts and payouts of
    this run, and the highest ``seq`` applied, from which the next run goes on.
    """
    base = base or scratch_path(spark, "store")
    stored, applied = stored_tables(spark, root, base)
    events, last = store_update.waiting(Store(spark, root).events(), "seq", applied.get("order_events"))
    replay = lifecycle.with_orders_stored(lifecycle.replay_events(events, stored["shop_orders"], stored["escrows"]))
    tables = {
        "shop_orders": lifecycle.merge_statuses(stored["shop_orders"], replay),
        "escrows": lifecycle.replayed_escrows(stored["escrows"], replay),
        "order_event_verdicts": lifecycle.order_event_verdicts(replay),
        "payouts": lifecycle.new_payouts(replay),
    }
    paths = {name: versions.stage(df, base, name) for name, df in tables.items()}
    return versions.publish(spark, base, paths, {} if last is None else {"order_events": last}).table("shop_orders")


def store_snapshot_load(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Publish the exported tables without rows repeated in every column; per table, rows read and kept and conflicting keys."""
    base = base or scratch_path(spark, "store")
    exported = Store(spark, root)
    counts, clean = integrity.snapshot_load({t: exported.table(t) for t in STORED_TABLES})
    versions.publish(spark, base, {name: versions.stage(df, base, name) for name, df in clean.items()})
    return counts


def published_catalog(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Publish products, categories and links after all waiting uploads, and read back the catalog that customers then see.

    Stored links whose product or category was never stored are not published:
    a new one could take the missing id.
    """
    base = base or scratch_path(spark, "store")
    stored, applied = stored_tables(spark, root, base)
    products, categories, links = (stored[t] for t in ("products", "categories", "category_product"))
    sound = links.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi").join(
        categories.select(F.col("id").alias("category_id")), "category_id", "left_semi"
    )
    lines, last = store_update.waiting(Store(spark, root).catalog_lines, "upload_id", applied.get("catalog_lines"))
    load = catalog.load_uploads(lines, products, categories, links)
    tables = {"products": load.products, "categories": load.categories, "category_product": sound.unionByName(load.new_links)}
    paths = {name: versions.stage(df, base, name) for name, df in tables.items()}
    now = versions.publish(spark, base, paths, {} if last is None else {"catalog_lines": last})
    return search.linked_catalog(now.table("products"), now.table("category_product"), now.table("categories"))
