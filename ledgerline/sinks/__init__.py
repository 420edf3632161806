"""Writing tables: ensure, guarded overwrite, upsert, append, copy, reset, freeze."""

from ledgerline.sinks.snapshots import freeze_snapshot
from ledgerline.sinks.tables import (
    append_by_name,
    copy_by_position,
    ensure_table,
    overwrite_table,
    reset_table,
    write_replacing,
)
from ledgerline.sinks.upsert import MergeConflictError, conflicting_changes, upsert, upsert_partitioned

__all__ = [
    "MergeConflictError",
    "append_by_name",
    "conflicting_changes",
    "copy_by_position",
    "ensure_table",
    "freeze_snapshot",
    "overwrite_table",
    "reset_table",
    "upsert",
    "upsert_partitioned",
    "write_replacing",
]
