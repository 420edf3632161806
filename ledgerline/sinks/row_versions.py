"""Daily snapshots of a table kept as changes, from which any past day can be rebuilt.

A full copy a day stores every row again, though few differ from the day before.  Here a
day adds only what changed: each distinct row with the number of copies that it has from
then on, 0 if it is gone.  No key is needed, and repeated rows and NULLs come back as they were.

    <target>/recorded_on=2026-06-29   all rows, if it is the first day
    <target>/recorded_on=2026-06-30   rows that came, went or changed their number
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import date_lit
from ledgerline.sinks.tables import folder_names, table_schema, write_replacing

DAY, COPIES = "recorded_on", "copies"


def recorded_days(spark: SparkSession, target: str) -> list[dt.date]:
    """Days whose snapshot is recorded, in order."""
    names = [x.split("=", 1)[1] for x in folder_names(spark, target) if x.startswith(f"{DAY}=")]
    return sorted(dt.date.fromisoformat(x) for x in names if len(x) == 10)


def row_changes(spark: SparkSession, target: str) -> DataFrame:
    """Every recorded change: the snapshot's columns, ``copies`` and ``recorded_on``."""
    days = recorded_days(spark, target)
    if not days:
        raise FileNotFoundError(f"no snapshot is recorded under {target}")
    stored = table_schema(spark, f"{target.rstrip('/')}/{DAY}={days[0]}")
    schema = T.StructType([*stored.fields, T.StructField(DAY, T.DateType())])
    folders = [f"{target.rstrip('/')}/{DAY}={day}" for day in days]
    return spark.read.schema(schema).option("basePath", target).parquet(*folders)


def latest_copies(changes: DataFrame) -> DataFrame:
    """Each distinct row with its number of copies after the last of ``changes``."""
    columns = [c for c in changes.columns if c not in (DAY, COPIES)]
    return changes.groupBy(*(F.col(f"`{c}`") for c in columns)).agg(F.max_by(COPIES, DAY).alias(COPIES))


def record_snapshot(rows: DataFrame, target: str, day: dt.date) -> int:
    """Record ``rows`` as the snapshot of ``day`` and return the number of changes written.

    The day may be recorded again as long as no later one is, as later days build on it.
    Columns must be the same every day and of types that Spark can group by.
    """
    spark = rows.sparkSession
    if {DAY, COPIES} & {c.lower() for c in rows.columns}:
        raise ValueError(f"a snapshot can't have columns named {DAY} or {COPIES}")
    days = recorded_days(spark, target)
    if days and days[-1] > day:
        raise ValueError(f"{target} already holds {days[-1]}, which builds on the days before it")
    columns = [F.col(f"`{c}`") for c in rows.columns]
    both = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES)).withColumn("copies before", F.lit(0).cast("bigint"))
    if any(x < day for x in days):
        changes = row_changes(spark, target)
        if set(changes.columns) != {*rows.columns, DAY, COPIES}:
            raise ValueError(f"the columns differ from those recorded under {target}")
        before = latest_copies(changes.where(F.col(DAY) < date_lit(day))).where(F.col(COPIES) > 0)
        both = both.unionByName(before.select(*columns, F.lit(0).cast("bigint").alias(COPIES), F.col(COPIES).alias("copies before")))
        both = both.groupBy(*columns).agg(F.sum(COPIES).alias(COPIES), F.sum("copies before").alias("copies before"))
        both = both.where(F.col(COPIES) != F.col("copies before"))
    return write_replacing(both.drop("copies before"), f"{target.rstrip('/')}/{DAY}={day}")


def snapshot_of(spark: SparkSession, target: str, day: dt.date) -> DataFrame:
    """The rows of ``day``, or of the last recorded day before it."""
    days = recorded_days(spark, target)
    if not days or day < days[0]:
        raise ValueError(f"no snapshot of {day} or before is recorded under {target}")
    held = latest_copies(row_changes(spark, target).where(F.col(DAY) <= date_lit(day))).where(F.col(COPIES) > 0)
    return held.withColumn(COPIES, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(COPIES)))).drop(COPIES)


def row_periods(changes: DataFrame) -> DataFrame:
    """Each distinct row with the days it held: ``copies``, ``valid_from`` and ``valid_to`` (NULL: still)."""
    columns = [c for c in changes.columns if c not in (DAY, COPIES)]
    by_day = Window.partitionBy(*(F.col(f"`{c}`") for c in columns)).orderBy(DAY)
    until = F.date_sub(F.lead(DAY).over(by_day), 1)
    return changes.withColumn("valid_to", until).where(F.col(COPIES) > 0).withColumnRenamed(DAY, "valid_from")
