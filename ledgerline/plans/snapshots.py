"""Contingency freeze: one day's payment and note snapshots become the 'current' tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sinks.snapshots import freeze_snapshot


def contingency_freeze(
    spark: SparkSession,
    payments: DataFrame,
    notes: DataFrame,
    payments_target: str,
    notes_target: str,
    as_of: dt.date,
    payments_gate: str = "run_date",
    payments_copy: str = "run_date",
    notes_gate: str = "run_date",
    notes_copy: str = "process_date",
) -> dict[str, bool]:
    """Freeze payments, then notes; notes are tried only if payments were replaced.

    Each copy is gated on a count of its source's rows for ``as_of``, so a day
    without data leaves both targets as they were.  The notes gate and copy
    columns differ by default, as the note snapshots are counted on their run date
    but copied on their processing date.
    """
    done = {"payments": False, "notes": False}
    done["payments"] = freeze_snapshot(payments, payments_target, as_of, payments_gate, payments_copy)
    if done["payments"]:
        done["notes"] = freeze_snapshot(notes, notes_target, as_of, notes_gate, notes_copy)
    return done


def rows_per_day(df, day_col: str, first: dt.date, last: dt.date, other_col: str | None = None):
    """Rows per day of ``[first, last]`` (0 when none), optionally also counted on a second date column.

    The day list is generated by Spark (``sequence``) and each count is one
    grouped aggregate, pre-aggregated before the shuffle.
    """
    from pyspark.sql import functions as F

    from ledgerline.functions.columns import date_lit

    spark = df.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(date_lit(first), date_lit(last))).alias(day_col)
    )
    window = (F.col("__d") >= date_lit(first)) & (F.col("__d") <= date_lit(last))
    counts = df.select(F.col(day_col).alias("__d")).where(window).groupBy("__d").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    out = days.join(counts, days[day_col] == counts["__d"], "left").select(
        day_col, F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count")
    )
    if other_col:
        other = df.select(F.col(other_col).alias("__d")).where(window).groupBy("__d").agg(
            F.count(F.lit(1)).alias("other_rows")
        )
        out = out.join(other, out[day_col] == other["__d"], "left").select(
            out[day_col], "row_count", F.coalesce(F.col("other_rows"), F.lit(0)).alias("process_rows")
        )
    return out


def count_rows_for_day_job(spark: SparkSession, root: str, month_start: dt.date = dt.date(2026, 6, 1)):
    """Snapshot rows per run date and per process date for each day of a month."""
    import calendar

    from ledgerline.sources.parquet import read_table

    last = month_start.replace(day=calendar.monthrange(month_start.year, month_start.month)[1])
    positions = read_table(spark, root, "positions")
    return rows_per_day(positions, "run_date", month_start, last, other_col="process_date")
