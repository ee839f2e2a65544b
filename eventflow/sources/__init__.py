"""Table loaders, text/CSV readers and the raw-feed parser."""

from eventflow.sources.tables import (
    SCHEMAS,
    from_rows,
    read_lines,
    read_table,
    stream_table,
)

__all__ = ["SCHEMAS", "from_rows", "read_lines", "read_table", "stream_table"]
