"""Publishing reports: numbered documents, dated snapshots and bulk-format NDJSON."""

from kinderlens.sinks.documents import encode_documents, number_center_count, number_device_ver, number_user_count
from kinderlens.sinks.ndjson import bulk_lines, write_bulk_ndjson
from kinderlens.sinks.snapshots import read_snapshot, upsert_snapshot, write_snapshot

__all__ = [
    "bulk_lines",
    "encode_documents",
    "number_center_count",
    "number_device_ver",
    "number_user_count",
    "read_snapshot",
    "upsert_snapshot",
    "write_bulk_ndjson",
    "write_snapshot",
]
