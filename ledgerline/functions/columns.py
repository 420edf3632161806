"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str

# Day/month/year with one or two digits for day and month and four for the year.
DMY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# A decimal number: no hexadecimal digits, type suffixes, NaN or infinity.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading or trailing white space, Unicode included (tabs, no-break spaces).
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(value: dt.date | str) -> Column:
    """A DATE literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def midnight_utc(value: dt.date | str) -> Column:
    """Midnight UTC of a date as a TIMESTAMP literal (the session is pinned to UTC)."""
    return date_lit(value).cast("timestamp")


def utc_date(c: ColumnLike) -> Column:
    """The UTC calendar date of a timestamp column (the session is pinned to UTC)."""
    return F.to_date(_col(c))


def fail_if(bad: Column, value: Column, message: Column | str) -> Column:
    """``value``, but the query fails with ``message`` on a row where ``bad`` holds."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(bad, F.raise_error(msg)).otherwise(value)


def to_cents(money: ColumnLike) -> Column:
    """A two-decimal money value as whole cents (a 64-bit integer), exactly.

    Sums of cents run on primitive integers; wide decimal sums (precision above
    18) need arbitrary-precision arithmetic.  Under ANSI mode an overflow fails
    the query instead of wrapping.
    """
    return (_col(money) * F.lit(100)).cast("bigint")


def from_cents(cents: ColumnLike) -> Column:
    """Whole cents back to money as ``decimal(38,2)``, exactly."""
    return (_col(cents).cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")


def dmy_date(note: ColumnLike) -> Column:
    """Read ``d/m/yyyy`` text as a DATE; NULL when it is not such a valid date."""
    c = _col(note)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def dmy_date_is_bad(note: ColumnLike) -> Column:
    """True for a non-NULL note that is not a valid day/month/year date."""
    c = _col(note)
    return c.isNotNull() & dmy_date(c).isNull()


def override_date(note: ColumnLike, fallback: ColumnLike) -> Column:
    """The date written in a day/month/year note, else the fallback date.

    A NULL note gives the fallback; a note that is not a valid date fails the query.
    """
    c = _col(note)
    parsed = dmy_date(c)
    return (
        F.when(c.isNull(), _col(fallback).cast("date"))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit("unparseable date note: "), c)))
        .otherwise(parsed)
    )


def note_amount(note: ColumnLike) -> Column:
    """A note read as a decimal number, surrounding blanks allowed; NULL for other text."""
    text = F.trim(_col(note))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def note_amount_is_bad(note: ColumnLike) -> Column:
    """True for a non-NULL note that is not a number."""
    c = _col(note)
    return c.isNotNull() & note_amount(c).isNull()


def strict_note_amount(note: ColumnLike, null_as: float | None = 0.0) -> Column:
    """A note read as a number; NULL notes become ``null_as``; other text fails."""
    c = _col(note)
    parsed = note_amount(c)
    value = parsed if null_as is None else F.coalesce(parsed, F.lit(float(null_as)))
    return fail_if(note_amount_is_bad(c), value, F.concat(F.lit("unparseable amount note: "), c))


def days_since(c: ColumnLike, as_of: dt.date | str) -> Column:
    """Whole days from the (UTC) date of ``c`` to ``as_of``; negative for later dates."""
    return F.datediff(date_lit(as_of), F.to_date(_col(c))).cast("bigint")


def trim_unicode(c: ColumnLike) -> Column:
    """Strip leading and trailing white space, Unicode included; inner spaces stay."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def full_name(*parts: ColumnLike) -> Column:
    """Trimmed parts joined with one space; NULL parts are skipped, empty ones kept."""
    return F.concat_ws(" ", *[trim_unicode(p) for p in parts])


def clamp_negative(c: ColumnLike) -> Column:
    """Negative values become 0; NULL stays NULL."""
    x = _col(c)
    return F.when(x < 0, F.lit(0).cast("bigint")).otherwise(x)


def calendar_columns(d: ColumnLike) -> dict[str, Column]:
    """Week (Monday to Sunday), ISO week, month bounds, month and calendar year of a date.

    The ISO week is paired with the calendar year, so 2024-12-30 is week 1 of 2024.
    """
    day = _col(d).cast("date")
    week_start = F.date_trunc("week", day).cast("date")
    return {
        "week_start": week_start,
        "week_end": F.date_add(week_start, 6),
        "iso_week": F.weekofyear(day),
        "month_start": F.trunc(day, "month"),
        "month_end": F.last_day(day),
        "month": F.month(day),
        "year": F.year(day),
    }


def audit_stamp(df: DataFrame, at: dt.datetime, user_id: int = 9) -> DataFrame:
    """Add the creating user and one creation time for the whole batch."""
    return df.withColumns(
        {"created_by": F.lit(user_id).cast("bigint"), "created_at": F.lit(at).cast("timestamp")}
    )
