"""Reading and writing tables: declared schemas, scans, partition and bucket writes."""

from tessera.sources.schemas import SCHEMAS
from tessera.sources.tables import read_csv, read_table
from tessera.sources.writers import (
    declare_table,
    overwrite_table,
    upsert_partition,
    write_bucketed,
    write_partitioned,
    write_snapshot,
)

__all__ = [
    "SCHEMAS", "read_table", "read_csv", "declare_table", "overwrite_table",
    "upsert_partition", "write_bucketed", "write_partitioned", "write_snapshot",
]
