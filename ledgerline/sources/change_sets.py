"""Source reads for replication: whole tables, queries and incremental change sets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import midnight_utc


def look_back_cutoff(as_of: dt.date, days: int = 1) -> dt.date:
    """Day whose midnight (UTC) starts the incremental window."""
    return as_of - dt.timedelta(days=days)


def changed_since(created: str, modified: str, as_of: dt.date, days: int = 1) -> Column:
    """Rows created or modified on or after midnight of ``as_of - days``; NULL compares false.

    Two literal comparisons on raw columns, so they reach the Parquet scan or the
    JDBC source as pushed filters.
    """
    cut = midnight_utc(look_back_cutoff(as_of, days))
    return (F.col(created) >= cut) | (F.col(modified) >= cut)


def scan_incremental(
    df: DataFrame,
    as_of: dt.date,
    days: int = 1,
    created: str = "created_at",
    modified: str = "modified_at",
) -> DataFrame:
    """The change set of a source: rows created or modified since the look-back cut-off.

    There is no upper bound, so rows stamped after ``as_of`` are kept; deleted rows
    cannot appear.  Columns and values are the source's.
    """
    return df.where(changed_since(created, modified, as_of, days))


def scan_query(spark: SparkSession, sql: str | None, args: dict | None = None) -> DataFrame:
    """The result of a source query over registered tables, with bound parameters.

    ``args`` binds named ``:markers`` (lists bind as arrays).  A missing query is
    an error rather than a silent full-table read.
    """
    if not sql:
        raise ValueError("a query read needs a query")
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def scan_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 20_000,
) -> DataFrame:
    """Read a whole source table over JDBC, split into ranges of a numeric column.

    With a partition column each executor reads one key range; filters applied
    afterwards are pushed into the generated SQL.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC read needs bounds and a partition count")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def scan_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    fetch_size: int = 20_000,
) -> DataFrame:
    """Read the result of a source query over JDBC."""
    if not query:
        raise ValueError("a query read needs a query")
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    reader = reader.option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def incremental_change_set_job(
    spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 15), days: int = 1
) -> DataFrame:
    """Loans created or modified since midnight of ``as_of - days``."""
    from ledgerline.session import pin_utc
    from ledgerline.sources.parquet import read_table

    pin_utc(spark)
    return scan_incremental(read_table(spark, root, "loans"), as_of, days)
