"""Parquet tables that change safely.

A Parquet folder has no transactions, and Spark's own overwrite deletes the old
files before it writes the new ones, so a failed overwrite would leave a table
empty.  Every replacement here therefore writes a complete sibling folder first and
swaps it into place only after the write succeeded:

    <table>.staging-<id>   new contents, written by the executors
    <table>                renamed to <table>.replaced-<id>, then
    <table>.staging-<id>   renamed to <table>; the replaced copy is removed.

This assumes one writer per table.  On an object store without atomic rename,
use a transactional table format instead; the functions behave the same.
Appends add new files and never rewrite existing ones.
"""

from __future__ import annotations

import uuid
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.conform import align, conform, nullable_schema


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists."""
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file (on any Hadoop file system)."""
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it doesn't exist."""
    fs, jpath, _ = _fs(spark, path)
    return [x.getPath().getName() for x in fs.listStatus(jpath)] if fs.exists(jpath) else []


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Bytes of each data file in a folder and its subfolders; none if it doesn't exist."""
    fs, jpath, _ = _fs(spark, path)
    found: dict[str, int] = {}
    listed = fs.listFiles(jpath, True) if fs.exists(jpath) else None
    while listed and listed.hasNext():
        status = listed.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found[status.getPath().toString()] = status.getLen()
    return found


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created in the same run (staging or replaced copy)."""
    fs, jpath, _ = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc, jvm = _fs(spark, src)
    if not fs.rename(jsrc, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not rename {src} to {dst}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by this module."""
    return spark.read.parquet(path)


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema of an existing table (read from the Parquet footers, no data scan)."""
    return spark.read.parquet(path).schema


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A DataFrame with no rows and the given schema."""
    return spark.createDataFrame([], nullable_schema(schema))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty, all-nullable table with ``schema`` unless ``path`` exists.

    Returns True if it created the table.  An existing table is left as it is,
    even when its schema differs.
    """
    if table_exists(spark, path):
        return False
    write_replacing(empty_frame(spark, schema), path)
    return True


def write_replacing(
    df: DataFrame,
    path: str,
    skip_if_empty: bool = False,
    max_records_per_file: int | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partition_by: str | None = None,
) -> int | None:
    """Replace the folder at ``path`` with ``df``, only once the new copy is complete.

    Returns the number of rows written.  With ``skip_if_empty`` an empty ``df``
    leaves the old contents and returns None.  Rows are counted while they are
    written (an observed metric), so ``df`` is computed once.
    """
    spark = df.sparkSession
    tag = uuid.uuid4().hex
    staging = f"{path.rstrip('/')}.staging-{tag}"
    written = Observation(f"rows_{tag}")
    df = df.observe(written, F.count(F.lit(1)).alias("rows"))
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    try:
        writer.save(staging)
        rows = int(written.get["rows"])
        if skip_if_empty and rows == 0:
            remove_own_folder(spark, staging)
            return None
        if table_exists(spark, path):
            replaced = f"{path.rstrip('/')}.replaced-{tag}"
            _rename(spark, path, replaced)
            try:
                _rename(spark, staging, path)
            except Exception:
                _rename(spark, replaced, path)
                raise
            remove_own_folder(spark, replaced)
        else:
            parent = path.rstrip("/").rsplit("/", 1)[0]
            fs, _, jvm = _fs(spark, parent)
            fs.mkdirs(jvm.org.apache.hadoop.fs.Path(parent))
            _rename(spark, staging, path)
    finally:
        remove_own_folder(spark, staging)
    return rows


def write_replacing_json(
    df: DataFrame, path: str, max_records_per_file: int | None = None, options: dict[str, str] | None = None
) -> int:
    """Replace the folder at ``path`` with ``df`` as newline-delimited JSON; returns the rows written."""
    return write_replacing(df, path, max_records_per_file=max_records_per_file, fmt="json", options=options)


def overwrite_table(df: DataFrame, path: str, skip_if_empty: bool = True, sanitize: bool = False) -> bool:
    """Replace a table's rows, keeping the table's schema when it exists.

    The rows are matched to the existing schema by name (columns added, dropped,
    reordered and cast).  With ``sanitize`` they are conformed instead, which also
    turns the texts that stand for NULL into NULL (see ``operators.conform``), on the
    first write as on later ones.  With
    ``skip_if_empty`` no rows means no write.  A write that fails leaves the
    previous contents.  Returns whether the table changed.
    """
    spark = df.sparkSession
    exists = table_exists(spark, path)
    schema = table_schema(spark, path) if exists else df.schema
    if sanitize:
        df = conform(df, schema)
    elif exists:
        df = align(df, schema)
    return write_replacing(df, path, skip_if_empty=skip_if_empty) is not None


def append_by_name(df: DataFrame, path: str) -> None:
    """Append rows by column name; target columns the rows lack are NULL.

    Existing files are not touched; new files are added beside them.
    """
    align(df, table_schema(df.sparkSession, path)).write.mode("append").parquet(path)


def copy_by_position(source: DataFrame, path: str) -> None:
    """Append all rows of ``source`` to a table of the same layout, matching columns by position."""
    spark = source.sparkSession
    target = table_schema(spark, path)
    if len(target.fields) != len(source.columns):
        raise ValueError(
            f"copy by position needs {len(target.fields)} columns, source has {len(source.columns)}"
        )
    cols = [
        F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(source.columns, target.fields)
    ]
    source.select(*cols).write.mode("append").parquet(path)


def reset_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> None:
    """Empty a table, keeping its schema, or replace it by an empty one with ``schema``."""
    if schema is None:
        schema = table_schema(spark, path)
    write_replacing(empty_frame(spark, schema), path)


def schema_rows(spark: SparkSession, schema: T.StructType, with_nullable: bool = True) -> DataFrame:
    """A schema as rows: ordinal (1-based), column_name, data_type and nullable."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(schema.fields)
    ]
    df = spark.createDataFrame(rows, "ordinal int, column_name string, data_type string, nullable boolean")
    return df if with_nullable else df.drop("nullable")
