"""Readers and writers: Parquet tables, CSV shards, tables kept in partitions, the shared work folder."""

from lategame.sources.csv import read_csv, read_raw
from lategame.sources.tables import (
    Inputs,
    conform,
    read_input,
    read_inputs,
    read_partitioned,
    read_table,
    replace_partitions,
    shared_dir,
    table_path,
    work_dir,
    write_batch,
    write_table,
)

__all__ = [
    "Inputs",
    "conform",
    "read_csv",
    "read_input",
    "read_inputs",
    "read_partitioned",
    "read_raw",
    "read_table",
    "replace_partitions",
    "shared_dir",
    "table_path",
    "work_dir",
    "write_batch",
    "write_table",
]
