"""Table readers (batch and bounded stream), line streams and corpus excerpts."""

from eventide.sources.tables import SCHEMAS, read_table, read_table_stream, table_path

__all__ = ["SCHEMAS", "read_table", "read_table_stream", "table_path"]
