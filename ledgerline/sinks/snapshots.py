"""Freezing one day of a dated snapshot into a 'current' table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import date_lit
from ledgerline.operators.relational import count_for_day
from ledgerline.sinks.tables import write_replacing


def freeze_snapshot(
    source: DataFrame,
    target: str,
    as_of: dt.date,
    gate_col: str,
    copy_col: str,
) -> bool:
    """Replace ``target`` with the source rows of ``as_of`` when that day has data.

    The gate counts source rows with ``gate_col = as_of``.  When it is zero the
    target is left untouched and False is returned.  Otherwise the target becomes
    exactly the rows with ``copy_col = as_of`` (possibly none).  Both predicates
    are plain equalities on the date column, so a source partitioned by that date
    reads only the day's partition.
    """
    if count_for_day(source, gate_col, as_of) == 0:
        return False
    write_replacing(source.where(F.col(copy_col) == date_lit(as_of)), target)
    return True
