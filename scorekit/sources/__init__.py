"""Table readers with declared schemas, and the sinks jobs write to."""

from scorekit.sources.readers import load_table, read_table, table_path
from scorekit.sources.schemas import SCHEMAS
from scorekit.sources.sinks import read_back, write_report, write_table

__all__ = ["SCHEMAS", "load_table", "read_table", "table_path", "read_back", "write_report", "write_table"]
