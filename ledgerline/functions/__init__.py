"""Column expressions: defaults, strict note parsing, names and calendar fields."""

from ledgerline.functions.columns import (
    audit_stamp,
    calendar_columns,
    clamp_negative,
    date_lit,
    days_since,
    dmy_date,
    dmy_date_is_bad,
    fail_if,
    from_cents,
    full_name,
    midnight_utc,
    note_amount,
    note_amount_is_bad,
    override_date,
    strict_note_amount,
    to_cents,
    trim_unicode,
    utc_date,
)

__all__ = [
    "audit_stamp",
    "calendar_columns",
    "clamp_negative",
    "date_lit",
    "days_since",
    "dmy_date",
    "dmy_date_is_bad",
    "fail_if",
    "from_cents",
    "full_name",
    "midnight_utc",
    "note_amount",
    "note_amount_is_bad",
    "override_date",
    "strict_note_amount",
    "to_cents",
    "trim_unicode",
    "utc_date",
]
