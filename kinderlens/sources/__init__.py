"""Readers of the exported service tables and the activity log."""

from kinderlens.sources.tables import ServiceTables, load_tables, read_table, table_path
from kinderlens.sources.activity_log import latest_log_day, scan_daily_log

__all__ = [
    "ServiceTables",
    "latest_log_day",
    "load_tables",
    "read_table",
    "scan_daily_log",
    "table_path",
]
