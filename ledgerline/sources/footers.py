"""Row counts of partitioned Parquet tables from their files' footers.

Parquet stores each file's number of rows in its footer.  Counting by the columns that a
table is partitioned by therefore needs no data page, whatever the table's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import pin_utc


def stored_rows(spark: SparkSession, path: str, *partition_by: str) -> DataFrame:
    """Rows of each partition of the table at ``path``: its partition columns and ``row_count``.

    ``partition_by`` names all columns that the table is partitioned by.  Filters on them
    skip the footers of other partitions.  Spark pushes counts to footers in its newer
    Parquet reader only, so the result belongs to a session of its own, with that reader on.
    """
    own = spark.newSession()
    pin_utc(own)
    own.conf.set("spark.sql.sources.useV1SourceList", "")
    own.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return own.read.parquet(path).groupBy(*partition_by).agg(F.count(F.lit(1)).alias("row_count"))
