"""Parquet tables stored in buckets of a join key.

Two tables with the same key and number of buckets join, and either aggregates by the key,
without a shuffle: the rows were dealt once, when they were written.  Worth it for tables
that are written once and joined often.  The folder's name holds the key and the number of
buckets, so a session without the catalogue that wrote it can declare the table again.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sinks.tables import folder_names, table_schema

LAYOUT = re.compile(r"(?P<name>.+)\.by_(?P<key>.+)\.(?P<buckets>\d+)$")


def write_bucketed(df: DataFrame, root: str, name: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as table ``name`` under ``root``, in ``buckets`` buckets of ``key`` sorted by it.

    Choose the number so that a bucket suits one task, a few hundred megabytes, and use the
    same for all tables that are joined on the key.  A table of that layout must not exist.
    """
    path = f"{root.rstrip('/')}/{name}.by_{key}.{buckets}"
    # Dealt as the buckets are, so that each bucket is one file.
    dealt = df.repartition(buckets, f"`{key}`")
    declared = f"bucketed_{uuid.uuid4().hex}"
    dealt.write.mode("errorifexists").format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(declared)
    return df.sparkSession.table(declared)


def open_bucketed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Declare a stored table to this session's catalogue and open it."""
    found = [m for x in folder_names(spark, root) if (m := LAYOUT.match(x)) and m["name"] == name]
    if len(found) != 1:
        raise FileNotFoundError(f"{len(found)} bucketed tables {name!r} under {root}")
    path, key = f"{root.rstrip('/')}/{found[0][0]}", found[0]["key"]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table_schema(spark, path))
    declared = f"bucketed_{uuid.uuid4().hex}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {declared} ({columns}) USING parquet "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {found[0]['buckets']} BUCKETS LOCATION '{location}'"
    )
    return spark.table(declared)
