"""Sources and sinks: raw schemas, landed-table readers, warehouse tables
and CSV export."""

from storelens.sources.landing import (
    empty_landed,
    landed_path,
    read_landed,
    read_landed_optional,
    read_landed_or_empty,
)
from storelens.sources.tables import ChangeTable, VersionedTable, read_table, replace_table

__all__ = [
    "VersionedTable",
    "ChangeTable",
    "empty_landed",
    "landed_path",
    "read_landed",
    "read_landed_optional",
    "read_landed_or_empty",
    "read_table",
    "replace_table",
]
