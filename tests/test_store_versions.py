"""Table sets written as one change: what is checked, what is published, and what a second run does."""

import os

import pytest

from marketlane.operators import lifecycle
from marketlane.operators.integrity import IntegrityBreach, store_integrity_check
from marketlane.plans import catalog, integrity, orders, store
from marketlane.session import scratch_path
from marketlane.sources import versions
from marketlane.sources.tables import Store

SETS = [{"products", "categories", "category_product"}, {"shop_orders", "order_product"}, {"accounts"}]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def base(spark):
    return scratch_path(spark, "test-store")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_readers_keep_their_version(spark, base):
    number = lambda n: spark.range(n)
    assert versions.current_version(spark, base).paths == {}
    versions.publish(spark, base, {"a": versions.stage(number(1), base, "a"), "b": versions.stage(number(1), base, "b")}, {"feed": 5})
    reader = versions.current_version(spark, base)
    staged = versions.stage(number(2), base, "a")
    assert versions.current_version(spark, base) == reader  # staged tables are not seen yet
    versions.publish(spark, base, {"a": staged})
    now = versions.current_version(spark, base)
    assert (reader.table("a").count(), reader.table("b").count()) == (1, 1)
    assert (now.table("a").count(), now.table("b").count(), now.applied) == (2, 1, {"feed": 5})


def test_nightly_update_writes_sound_sets_once(spark, root, base):
    report = store.nightly_store_update(spark, root, base).collect()
    before = {(r.table_name, r.rule): r.violations for r in integrity.store_integrity_check(spark, root).collect()}
    assert {(r.table_name, r.rule): r.before for r in report} == before
    for tables in SETS:
        own = [r for r in report if r.table_name in tables]
        assert {r.written for r in own} == {all(r.after <= r.before for r in own)}
    version = versions.current_version(spark, base)
    written = {r.table_name for r in report if r.written}
    assert set(version.paths) - {"escrows"} == written and "shop_orders" in written
    s = Store(spark, root)
    merged = {r.id: r.status for r in lifecycle.merge_statuses(s.shop_orders, lifecycle.replay_events(s.events(), s.shop_orders, s.escrows)).collect()}
    accepted = orders.order_intake(spark, root).filter("accepted").count()
    after = {r.id: r.status for r in version.table("shop_orders").collect()}
    assert len(after) == len(merged) + accepted and merged.items() <= after.items()
    assert version.table("order_product").count() == s.order_product.distinct().count() + orders.order_lines_from_requests(spark, root).count()
    assert version.table("escrows").count() == s.escrows.count() + accepted

    store.nightly_store_update(spark, root, base)
    again = versions.current_version(spark, base)
    assert again.applied == version.applied
    for name in version.paths:
        assert rows(again.table(name)) == rows(version.table(name)), name


def test_repeated_rows_are_dropped_once_for_all_uses(spark):
    table = spark.sql("select * from values (1L, 'a'), (1L, 'a'), (1L, 'b'), (null, 'c'), (null, 'c') as t(id, name)")
    clean = store.store_update.without_repeats(table, "id")
    assert rows(clean) == [(1, "a"), (1, "b"), (None, "c")]
    assert "Aggregate" not in clean._jdf.queryExecution().toString()  # later uses read the result
    unique = table.filter("name = 'b'")
    assert store.store_update.without_repeats(unique, "id") is unique


def test_a_blocked_set_stays_as_it_was(spark, base):
    tables = {
        "products": "select 1L id, 'Mug' name, 1D price", "categories": "select 1L id, 'Kitchen' name",
        "category_product": "select * from values (1L, 1L, 1L), (2L, 2L, 1L) as t(id, product_id, category_id)",
        "shop_orders": "select 1L id, 'CREATED' status, 1D price, timestamp_ntz'2024-01-01' time, 'a' email, 'c' contract",
        "order_product": "select 1L id, 1L quantity, 1L product_id, 1L order_id",
        "accounts": "select 1L id, 'a' email, 'd' password_digest, 'f' forename, 's' surname, 'owner' user_type",
        "escrows": "select 'c' contract, 'a' customer, 'b' courier, 1L amount_due, true paid, false closed, timestamp_ntz'2024-01-01' opened_at",
    }
    stored = {name: spark.sql(sql) for name, sql in tables.items()}
    lines = spark.sql("select 7L upload_id, 0L line_no, concat('Kitchen,', repeat('x', 50), ',2') line")
    with pytest.raises(IntegrityBreach, match="products:max_length:name"):
        store.store_update.publish_or_stop(base, stored, store.store_update.catalog_set(stored, lines, {}))
    assert versions.current_version(spark, base).paths == {}
    # The new product takes id 2, which a stored link names: that link stays a breach.
    good = store.store_update.catalog_set(stored, lines.selectExpr("upload_id", "line_no", "'Kitchen,Jug,2' line"), {})
    report = {(r.table_name, r.rule): (r.before, r.after, r.written) for r in store.store_update.publish_sound_sets(base, stored, [good]).collect()}
    assert report["category_product", "foreign_key:product_id"] == (1, 1, True) and not report["accounts", "duplicate_key"][2]
    assert {(r.table_name, r.rule) for r in store_integrity_check(stored).collect()} == set(report)


def test_merging_statuses_twice_changes_nothing(spark, root, base):
    first = rows(store.order_status_merge(spark, root, base))
    escrows = rows(versions.current_version(spark, base).table("escrows"))
    s = Store(spark, root)
    replay = lifecycle.replay_events(s.events(), s.shop_orders, s.escrows)
    assert first == rows(lifecycle.merge_statuses(s.shop_orders, replay)) and escrows == rows(lifecycle.replayed_escrows(s.escrows, replay))
    assert rows(store.order_status_merge(spark, root, base)) == first
    assert rows(versions.current_version(spark, base).table("escrows")) == escrows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_catalog(spark, data_dir, base, folder):
    root = os.path.join(data_dir, folder)
    got = {r.id: r for r in store.published_catalog(spark, root, base).collect()}
    s, load = Store(spark, root), catalog.load_catalog_uploads(spark, root)
    products, categories = {r.id: r for r in load.products.collect()}, {r.id: r.name for r in load.categories.collect()}
    old_products, old_categories = {r.id for r in s.products.collect()}, {r.id for r in s.categories.collect()}
    links = [(r.product_id, r.category_id) for r in s.category_product.collect() if r.product_id in old_products and r.category_id in old_categories]
    links += [(r.product_id, r.category_id) for r in load.new_links.collect()]
    assert set(got) == set(products) and sum(r.links for r in got.values()) == len(links)
    names = {i: set() for i in products}
    for product, category in links:
        names[product].add(categories[category])
    assert all(got[i].categories == sorted(names[i]) and got[i].name == products[i].name and got[i].price == products[i].price for i in got)


def test_snapshot_is_written_without_repeated_rows(spark, root, base):
    counts = {r.table_name: r.rows_out for r in store.store_snapshot_load(spark, root, base).collect()}
    version = versions.current_version(spark, base)
    assert {name: version.table(name).count() for name in version.paths} == counts
