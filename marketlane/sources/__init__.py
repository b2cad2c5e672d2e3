"""Sources and sinks: declared-schema table reads, raw feeds, report and table writers."""

from marketlane.sources.schemas import KEYS, SCHEMAS, STORED_TABLES
from marketlane.sources.tables import SchemaMismatch, Store, read_table, table_path

__all__ = ["KEYS", "SCHEMAS", "STORED_TABLES", "SchemaMismatch", "Store", "read_table", "table_path"]
