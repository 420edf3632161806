"""Dated newline-delimited JSON extracts: write a table out, read it back typed.

An extract pins one consistent copy of a live source.  It lives at
``<root>/<source>/<table>/<yyyy-mm-dd>/`` as part files of at most
``max_records_per_file`` rows each (rows, not bytes, bound a chunk: a chunk of
20,000 rows of the audit log is about 10 MB).  Rewriting a date replaces its whole
folder, so no chunk of an earlier attempt survives.

Times are written and read with six fractional digits so nothing is lost on the
round trip, and the load uses the target's schema with ``FAILFAST``: unknown fields
are ignored, missing fields are NULL and a value of the wrong type fails the load.
:func:`read_fitting` sets such records aside instead, and :func:`export_sized` bounds files
by their bytes, however wide the rows.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sinks.tables import file_sizes, write_replacing, write_replacing_json

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DEFAULT_CHUNK_ROWS = 20_000
DEFAULT_CHUNK_BYTES = 10_000_000

#: How values are written and read.
TIMES = {"timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT}


class MissingExtractError(FileNotFoundError):
    """An extract folder holds no data files."""


def extract_path(root: str, source: str, table: str, as_of: dt.date) -> str:
    """Folder of one dated extract."""
    return os.path.join(root, source, table, as_of.isoformat())


def export_ndjson(
    df: DataFrame,
    root: str,
    source: str,
    table: str,
    as_of: dt.date,
    max_records_per_file: int = DEFAULT_CHUNK_ROWS,
) -> str:
    """Write ``df`` as the dated extract of ``source.table``; returns its folder."""
    return export_ndjson_counted(df, root, source, table, as_of, max_records_per_file)[0]


def export_ndjson_counted(
    df: DataFrame,
    root: str,
    source: str,
    table: str,
    as_of: dt.date,
    max_records_per_file: int = DEFAULT_CHUNK_ROWS,
) -> tuple[str, int]:
    """Write the dated extract; returns its folder and the rows written (counted while writing)."""
    path = extract_path(root, source, table, as_of)
    rows = write_replacing_json(
        df,
        path,
        max_records_per_file=max_records_per_file,
        options=TIMES,
    )
    return path, rows


def export_sized(
    df: DataFrame, root: str, source: str, table: str, as_of: dt.date, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> tuple[str, int]:
    """Write the dated extract in files of about ``chunk_bytes``; returns its folder and the rows written.

    A file exceeds the bound by its last record at most.  Each task joins its records to texts
    of that size and writes each text to a file of its own, so no record is shuffled or sorted.
    """

    def fill(batches: Iterator) -> Iterator:
        kind, held, size = None, [], 0  # the records and bytes of the file that is being filled
        for batch in batches:
            kind = type(batch)
            for line in batch.column(0).cast("binary").to_pylist():
                held.append(line)
                size += len(line) + 1
                if size >= chunk_bytes:
                    yield kind.from_pydict({"value": [b"\n".join(held).decode()]})
                    held, size = [], 0
        if held:
            yield kind.from_pydict({"value": [b"\n".join(held).decode()]})

    record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), TIMES)
    counted = Observation()
    lines = df.select(record.alias("value")).observe(counted, F.count(F.lit(1)).alias("rows"))
    path = extract_path(root, source, table, as_of)
    write_replacing(lines.mapInArrow(fill, "value string"), path, max_records_per_file=1, fmt="text")
    return path, int(counted.get["rows"])


def extract_manifest(spark: SparkSession, extracts: dict[str, tuple[str, int]]) -> DataFrame:
    """One row per extract, given by name as its folder and rows: what a loader should find.

    ``source``, ``extracted_rows``, ``files`` that hold records, ``largest_file`` and
    ``total_bytes``.
    """
    told = []
    for name, (path, rows) in extracts.items():
        sizes = [n for n in file_sizes(spark, path).values() if n]
        told.append((name, rows, len(sizes), max(sizes, default=0), sum(sizes)))
    return spark.createDataFrame(told, "source string, extracted_rows bigint, files bigint, largest_file bigint, total_bytes bigint")


def read_ndjson(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an extract with the target's schema; no files is an error.

    Fields match by name: unknown ones are dropped and missing ones are NULL.  A
    value that cannot be read as its column's type fails the read (``FAILFAST``).
    The check happens when the rows are read, so callers that only count rows
    validate nothing; the loaders here always read every column.
    """
    if not file_sizes(spark, path):
        raise MissingExtractError(f"no extract files under {path}")
    return (
        spark.read.schema(schema)
        .options(**TIMES)
        .option("mode", "FAILFAST")
        .option("allowNumericLeadingZeros", "false")
        .option("recursiveFileLookup", "true")
        .json(path)
    )


def read_judged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every record of an extract: its text ``record``, the ``row`` read from it, and what is wrong.

    ``fits`` says whether the record is complete and every value fits its column.
    ``bad_columns`` names those that don't, in order; they are NULL in ``row``.  Of an
    incomplete record nothing is read: ``row`` is NULL and ``bad_columns`` empty.
    """
    if not file_sizes(spark, path):
        raise MissingExtractError(f"no extract files under {path}")
    lines = spark.read.option("recursiveFileLookup", "true").text(path).where(F.trim("value") != "").select(F.col("value").alias("record"))
    corrupt = "__corrupt"
    options = TIMES | {"columnNameOfCorruptRecord": corrupt, "allowNumericLeadingZeros": "false"}
    whole = T.StructType([*schema.fields, T.StructField(corrupt, T.StringType())])
    read = lines.withColumn("__read", F.from_json("record", whole, options))
    fits = F.col(f"__read.{corrupt}").isNull()
    # Only records with a fault are read again, as texts, to see which values were there.
    texts = F.when(~fits, F.from_json("record", T.MapType(T.StringType(), T.StringType())))
    read = read.withColumn("__texts", texts)
    complete = fits | F.col("__texts").isNotNull()
    bad = [
        F.when(F.col("__texts")[f.name].isNotNull() & F.col(f"__read.`{f.name}`").isNull(), F.lit(f.name))
        for f in sorted(schema.fields, key=lambda f: f.name)
    ]
    row = F.struct(*[F.col(f"__read.`{f.name}`").alias(f.name) for f in schema.fields])
    return read.select(
        "record", fits.alias("fits"), F.when(complete, row).alias("row"),
        F.when(~fits & complete, F.array_compact(F.array(*bad))).otherwise(F.array().cast("array<string>")).alias("bad_columns"),
    )


def read_fitting(spark: SparkSession, path: str, schema: T.StructType, rejects: str) -> DataFrame:
    """The records of an extract that fit ``schema``; the others go to the table at ``rejects``.

    That table is replaced.  It holds each rejected record's text, its ``bad_columns`` and the
    ``row`` of what could be read.
    """
    judged = read_judged(spark, path, schema)
    write_replacing(judged.where("NOT fits").drop("fits"), rejects)
    return judged.where("fits").select("row.*")


def table_extract_ndjson_job(
    spark: SparkSession,
    root: str,
    as_of: dt.date = dt.date(2026, 6, 15),
    extract_root: str | None = None,
    table: str = "audit_log",
) -> DataFrame:
    """Write a table's dated extract and read it back with the table's schema."""
    from ledgerline.session import default_target, pin_utc
    from ledgerline.sources.parquet import read_table

    pin_utc(spark)
    df = read_table(spark, root, table)
    out = extract_root or default_target(spark, root, "extracts")
    path = export_ndjson(df, out, "warehouse", table, as_of)
    return read_ndjson(spark, path, df.schema)


def warehouse_extracts(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, as_of: dt.date, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Write every table's dated extract, in place of an earlier one of that date; returns the manifest."""
    made = {name: export_sized(df, root, "warehouse", name, as_of, chunk_bytes) for name, df in tables.items()}
    return extract_manifest(spark, made)


#: Tables that make up the warehouse.
WAREHOUSE = (
    "loans", "applications", "positions", "drawdowns", "installments", "installment_lines", "audit_log", "loan_attrs",
    "catalog_codes", "employees", "factor_history", "allowance", "staff_buckets",
)


def warehouse_extract_manifest_job(
    spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 15), extract_root: str | None = None
) -> DataFrame:
    """Extract the whole warehouse for one date, in files of about 10 MB, and return the manifest."""
    from ledgerline.session import default_target
    from ledgerline.sources.parquet import Tables

    t = Tables(spark, root)
    out = extract_root or default_target(spark, root, "warehouse_extracts")
    return warehouse_extracts(spark, {name: t[name] for name in WAREHOUSE}, out, as_of)
