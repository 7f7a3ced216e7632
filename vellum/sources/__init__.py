"""Reading tables and files; writing tables, versions and JSON lines."""

from vellum.sources.tables import SCHEMAS, read_table
from vellum.sources.files import from_records, scan_binary, scan_csv, scan_jsonl, scan_text
from vellum.sources.sinks import catalog_table, sink_parquet, sql_view, write_version

__all__ = [
    "SCHEMAS", "read_table", "from_records", "scan_binary", "scan_csv", "scan_jsonl", "scan_text",
    "catalog_table", "sink_parquet", "sql_view", "write_version",
]
