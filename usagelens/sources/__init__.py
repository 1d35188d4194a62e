"""Readers and writers: raw Parquet tables, CSV seeds and exports, stored models."""

from usagelens.sources.csv import csv_load, csv_load_typed
from usagelens.sources.sinks import (
    checkpointed,
    publish_table,
    publish_view,
    workspace_dir,
    write_partitioned,
)
from usagelens.sources.tables import RawTables, read_raw

__all__ = [
    "RawTables",
    "checkpointed",
    "csv_load",
    "csv_load_typed",
    "publish_table",
    "publish_view",
    "read_raw",
    "workspace_dir",
    "write_partitioned",
]
