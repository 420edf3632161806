"""The book of positions on past days, and how many rows each day of it has."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import date_lit
from ledgerline.session import default_target
from ledgerline.sinks.row_versions import record_snapshot, row_changes, row_periods
from ledgerline.sinks.tables import write_replacing
from ledgerline.sources.footers import stored_rows
from ledgerline.sources.parquet import Tables

#: Days on which the book of positions is recorded: week ends and the month's last day.
RECORDED_DAYS = tuple(dt.date(2026, 6, day) for day in (7, 14, 21, 28, 30))


def positions_on(positions: DataFrame, day: dt.date) -> DataFrame:
    """The book of a day: per account and drawdown, the rows last computed on or before it."""
    newest = Window.partitionBy("account", "drawdown_no").orderBy(F.desc("run_date"), F.desc("process_date"))
    return positions.where(F.col("run_date") <= date_lit(day)).withColumn("rank", F.rank().over(newest)).where("rank = 1").drop("rank")


def position_periods_job(spark: SparkSession, root: str, days: tuple[dt.date, ...] = RECORDED_DAYS, target: str | None = None) -> DataFrame:
    """Record the book of positions on several days, each as changes to the one before.

    Returns every distinct row with its number of ``copies`` and the days from
    ``valid_from`` to ``valid_to`` on which it stood in the book.
    """
    positions = Tables(spark, root).positions
    # A target of its own for each run, as a day can't be recorded once later ones are.
    target = target or f"{default_target(spark, root, 'position_versions')}/{dt.datetime.now():%Y%m%d-%H%M%S-%f}"
    for day in sorted(days):
        record_snapshot(positions_on(positions, day), target, day)
    return row_periods(row_changes(spark, target))


def archived_positions_per_day_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Archive positions in a folder for each run date, and count the rows of each from file footers.

    The count tells whether a day's snapshot is there before it is frozen, without reading it.
    """
    target = target or default_target(spark, root, "position_archive")
    write_replacing(Tables(spark, root).positions.repartition("run_date"), target, partition_by="run_date")
    return stored_rows(spark, target, "run_date")
