"""Figures of the batch jobs maintained continuously with Structured Streaming."""

from ledgerline.streaming.figures import (
    land_audit_log,
    maintain_factor_daily,
    maintain_latest_positions,
    maintain_limit_increases,
)
from ledgerline.streaming.keyed import KeyedChangelog, read_stream, run_update_stream

__all__ = [
    "KeyedChangelog",
    "land_audit_log",
    "maintain_factor_daily",
    "maintain_latest_positions",
    "maintain_limit_increases",
    "read_stream",
    "run_update_stream",
]
