"""Sources and sinks."""

from epiforge.sources.files import (
    inline_table,
    read_feed_files,
    read_input,
    read_json_array,
    read_keyed_json,
)
from epiforge.sources.jdbc import jdbc_append, jdbc_scan
from epiforge.sources.store import TableStore

__all__ = [
    "TableStore",
    "inline_table",
    "jdbc_append",
    "jdbc_scan",
    "read_feed_files",
    "read_input",
    "read_json_array",
    "read_keyed_json",
]
