"""Making a replica equal its source, deleted rows included, with a journal of what changed.

A change set by timestamps misses rows that were deleted, and changes with old timestamps.
Here source and replica are compared by digests of key ranges: one pass over each, and a row
per range to compare.  Only rows of ranges that differ are matched key by key.  So a run
with few changes shuffles few rows, however large the tables are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import date_lit
from ledgerline.operators.conform import align
from ledgerline.sinks.tables import ensure_table, table_exists
from ledgerline.sinks.upsert import merge_by_file

#: Keys in a range, as a power of two.
RANGE_BITS = 12


def key_range(df: DataFrame, key: str, bits: int) -> Column:
    """The range a key is in: consecutive whole numbers, or keys of one hash prefix."""
    whole = isinstance(df.schema[key].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    value = F.col(f"`{key}`").cast("bigint") if whole else F.xxhash64(F.col(f"`{key}`"))
    return F.shiftright(value, bits if whole else 64 - 2 * bits)


def range_digests(df: DataFrame, key: str, bits: int = RANGE_BITS) -> DataFrame:
    """One row per key range: ``range``, ``rows`` and two halves of a sum of row hashes.

    Equal ranges have equal digests, whatever the order of their rows.  NULLs are hashed
    with their place, as Spark's hash alone passes over them.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    digest = F.xxhash64(*columns, *[F.isnull(c) for c in columns])
    hashed = df.where(F.col(f"`{key}`").isNotNull()).select(key_range(df, key, bits).alias("range"), digest.alias("digest"))
    return hashed.groupBy("range").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("digest").bitwiseAND(0xFFFFFFFF)).alias("low"),
        F.sum(F.shiftright("digest", 32)).alias("high"),
    )


def differing_ranges(source: DataFrame, replica: DataFrame, key: str, bits: int = RANGE_BITS) -> DataFrame:
    """Ranges whose digests differ, or that only one side has."""
    a, b = (range_digests(x, key, bits).select("range", F.struct("rows", "low", "high").alias(n)) for x, n in ((source, "a"), (replica, "b")))
    return a.join(b, "range", "full_outer").where(~F.col("a").eqNullSafe(F.col("b"))).select("range")


def differing_keys(source: DataFrame, replica: DataFrame, key: str, bits: int = RANGE_BITS) -> DataFrame:
    """Whole-number keys whose rows differ, as one column; keys may have several rows.

    Ranges are compared first, then the single keys of those that differ.
    """
    ranges = differing_ranges(source, replica, key, bits)
    opened = [x.join(ranges, key_range(x, key, bits) == ranges["range"], "left_semi") for x in (source, replica)]
    return differing_ranges(*opened, key, bits=0)


def row_differences(source: DataFrame, replica: DataFrame, key: str, bits: int = RANGE_BITS) -> DataFrame:
    """What makes ``replica`` equal ``source``: ``key``, ``action`` and the source's ``row``.

    ``action`` is 'insert', 'update' (any column differs; NULLs equal each other) or 'delete'.
    Both tables have the same columns.  Rows with a NULL key take no part.
    """
    ranges = differing_ranges(source, replica, key, bits)

    def open_rows(df: DataFrame, name: str) -> DataFrame:
        rows = df.select(F.col(f"`{key}`").alias("key"), key_range(df, key, bits).alias("range"), F.struct(*[F.col(f"`{c}`") for c in source.columns]).alias(name))
        return rows.where("key IS NOT NULL").join(ranges, "range", "left_semi").drop("range")

    both = open_rows(source, "row").join(open_rows(replica, "old"), "key", "full_outer")
    action = (
        F.when(F.col("old").isNull(), "insert").when(F.col("row").isNull(), "delete")
        .when(~F.col("row").eqNullSafe(F.col("old")), "update")
    )
    return both.select("key", action.alias("action"), "row").where("action IS NOT NULL")


def journal_day(journal: str, changes: DataFrame, key: str, run_date: dt.date) -> None:
    """Note a run's changes in the journal, in the partition of its date.

    A second run of a date is joined with the first, so that each key has one entry that
    tells the whole day's change; what was inserted and deleted again has none.
    """
    spark = changes.sparkSession
    new = changes.select(F.col("key").alias(key), F.col("action").alias("last"))
    if table_exists(spark, journal):
        before = spark.read.parquet(journal).where(F.col("run_date") == date_lit(run_date)).select(key, F.col("action").alias("first"))
        both = before.join(new, key, "full_outer")
    else:
        both = new.withColumn("first", F.lit(None).cast("string"))
    net = (
        F.when((F.col("first") == "insert") & (F.col("last") == "delete"), None)
        .when((F.col("first") == "insert") & (F.col("last") == "update"), "insert")
        .when((F.col("first") == "delete") & (F.col("last") == "insert"), "update")
        .otherwise(F.coalesce("last", "first"))
    )
    entries = both.select(key, net.alias("action"), date_lit(run_date).alias("run_date")).where("action IS NOT NULL")
    entries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(journal)


def synchronise(
    spark: SparkSession, source: DataFrame, replica: str, journal: str, key: str, run_date: dt.date, bits: int = RANGE_BITS
) -> int:
    """Make the table at ``replica`` equal ``source`` and note the changes in ``journal``.

    Returns how many rows changed.  The replica is created if it is missing.  Only files
    that hold a changed row are rewritten.  The journal is written first: after a stop in
    between, the next run finds and notes the same changes.
    """
    ensure_table(spark, replica, source.schema)
    held = spark.read.parquet(replica)
    changes = row_differences(align(source, held.schema), held, key, bits).persist()
    try:
        count = changes.count()
        if count:
            journal_day(journal, changes, key, run_date)
            merge_by_file(
                spark, replica, changes.where("action != 'delete'").select("row.*"), key,
                deleted=changes.where("action = 'delete'").select(F.col("key").alias(key)),
            )
        return count
    finally:
        changes.unpersist()


def read_journal(spark: SparkSession, journal: str, key: str) -> DataFrame:
    """All entries of a journal: ``run_date``, the key and ``action``."""
    return spark.read.parquet(journal).select("run_date", key, "action")
