"""Reading the shop's Parquet tables with their declared schemas (and checks)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from marketlane.sources.schemas import SCHEMAS


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for tables where rows sharing a key are copies of each other.

    Equivalent to ``dropDuplicates(keys)``; written as a grouped ``any_value``
    (partially aggregated before the shuffle like any aggregate), which also
    composes with every set operation downstream.
    """
    others = [F.any_value(c).alias(c) for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*others).select(*df.columns)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the declared schema of ``name``.

    With ``check`` the file footers are compared with the declaration first,
    so a missing column or a changed type fails loudly instead of reading as
    NULLs. Only metadata is read for the check.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if check:
        found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        for f in declared.fields:
            if f.name not in found:
                raise SchemaMismatch(f"{name}: column {f.name} is missing")
            if found[f.name] != f.dataType:
                raise SchemaMismatch(
                    f"{name}: column {f.name} is {found[f.name].simpleString()}, "
                    f"expected {f.dataType.simpleString()}"
                )
    return spark.read.schema(declared).parquet(path)


@dataclass
class Store:
    """Lazily read tables of one folder; each table is read once per instance."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    # Stored tables.
    @property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def category_product(self) -> DataFrame:
        return self.table("category_product")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def order_product(self) -> DataFrame:
        return self.table("order_product")

    @property
    def escrows(self) -> DataFrame:
        return self.table("escrows")

    # Raw feeds. Rows that share a seq are copies of one request.
    @property
    def order_events(self) -> DataFrame:
        return self.table("order_events")

    @property
    def api_requests(self) -> DataFrame:
        return self.table("api_requests")

    @property
    def catalog_lines(self) -> DataFrame:
        return self.table("catalog_lines")

    def requests(self, *actions: str) -> DataFrame:
        """API requests of the given actions, one row per seq.

        The action filter runs before the de-duplication so it reaches the scan.
        """
        df = self.api_requests
        if actions:
            df = df.filter(df.action.isin(*actions))
        return one_per_key(df, ["seq"])

    def events(self) -> DataFrame:
        """Lifecycle events, one row per seq."""
        return one_per_key(self.order_events, ["seq"])

    def lines(self) -> DataFrame:
        """Order lines, one row per line id (repeated exports removed)."""
        return one_per_key(self.order_product, ["id"])


# How the shop database names its tables and columns, per table of ours.
DATABASE_TABLES: dict[str, tuple[str, dict[str, str]]] = {
    "products": ("products", {"id": "id", "name": "name", "price": "price"}),
    "categories": ("categories", {"id": "id", "name": "name"}),
    "category_product": ("category_product", {"id": "id", "product_id": "product", "category_id": "category"}),
    "shop_orders": (
        "orders",
        {"id": "id", "status": "status", "price": "price", "time": "time", "email": "email", "contract": "contract"},
    ),
    "order_product": (
        "order_product",
        {"id": "id", "quantity": "quantity", "product_id": "productId", "order_id": "orderId"},
    ),
    # Passwords are hashed as they are read, see ``from_database``.
    "accounts": (
        "user",
        {"id": "id", "email": "email", "password_digest": "password", "forename": "forename", "surname": "surname", "user_type": "user_type"},
    ),
}


def read_store_jdbc(
    spark: SparkSession, url: str, name: str, properties: dict[str, str], partitions: int = 8
) -> DataFrame:
    """One store table read over JDBC, split into ``partitions`` ranges of ``id``.

    The id bounds come from a MIN/MAX query run by the database, so each
    executor reads one range in parallel; columns are renamed and cast to the
    declared schema.
    """
    table, _ = DATABASE_TABLES[name]
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=properties
    ).first()
    lo, hi = (bounds.lo or 0), (bounds.hi or 0)
    raw = spark.read.jdbc(
        url, table, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=partitions, properties=properties,
    )
    return from_database(raw, name)


def from_database(raw: DataFrame, name: str) -> DataFrame:
    """Rows of a database table under our column names and types; a password becomes its SHA-256 digest."""
    _, columns = DATABASE_TABLES[name]

    def value(f: StructField) -> Column:
        column = F.col(columns[f.name])
        return F.sha2(column, 256) if f.name == "password_digest" else column.cast(f.dataType)

    return raw.select(*[value(f).alias(f.name) for f in SCHEMAS[name].fields])
