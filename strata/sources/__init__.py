"""Reading feeds and layer tables, and writing layer tables safely."""

from strata.sources.feeds import add_lineage, scan_feed, scan_parquet
from strata.sources.tables import (
    SchemaMismatchError,
    SelfOverwriteError,
    preview_table,
    read_table,
    same_schema,
    stored_schema,
    write_table,
)

__all__ = [
    "SchemaMismatchError", "SelfOverwriteError", "add_lineage", "preview_table", "read_table",
    "same_schema", "scan_feed", "scan_parquet", "stored_schema", "write_table",
]
