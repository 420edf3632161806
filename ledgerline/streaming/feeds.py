"""Landing a feed of dated extracts that overlap: every entry once, with the run that first brought it.

A daily run looks back over the day before, so that nothing is missed, and delivers entries
twice.  Entries are kept in partitions of their own day and of the batch that landed them.
A batch is compared with the partitions of the days that it holds, and only with these.
Memory of what came before is thus the table itself, read no further back than the feed
reaches.  A batch that runs again after a stop replaces its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import utc_date
from ledgerline.session import pin_utc
from ledgerline.sinks.tables import folder_names
from ledgerline.streaming.keyed import state_location


def landed(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The landed entries with ``first_run``, ``entry_date`` and ``batch_id``."""
    whole = T.StructType([*schema.fields, *T.StructType.fromDDL("first_run date, entry_date date, batch_id bigint")])
    if not any(name.startswith("entry_date=") for name in folder_names(spark, target)):
        return spark.createDataFrame([], whole)
    return spark.read.schema(whole).parquet(target)


def land_feed(
    spark: SparkSession, feed: str, target: str, schema: T.StructType, key: str, time: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in the new extracts under ``feed`` and return the landed table.

    Extracts are Parquet files in folders ``run_date=<yyyy-mm-dd>`` and arrive in that order.
    ``key`` alone tells entries apart; ``time`` is when they were made and never changes.
    Both must be filled.  If one batch holds several runs, the earliest counts as the first.
    """
    pin_utc(spark)
    reader = spark.readStream.schema(T.StructType([*schema.fields, T.StructField("run_date", T.DateType())]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        entry = F.struct(*[F.col(f"`{c}`") for c in schema.names])
        once = batch.groupBy(key).agg(F.min("run_date").alias("first_run"), F.min_by(entry, "run_date").alias("entry"))
        new = once.select("entry.*", "first_run").withColumn("entry_date", utc_date(time))
        first, last = batch.agg(F.min(utc_date(time)), F.max(utc_date(time))).first()
        if first is None:
            return
        before = landed(session, target, schema).where(F.col("entry_date").between(F.lit(first), F.lit(last)) & (F.col("batch_id") != batch_id))
        fresh = new.join(before.select(key, "entry_date"), [key, "entry_date"], "left_anti").select(*schema.names, "first_run", "entry_date")
        (
            fresh.withColumn("batch_id", F.lit(batch_id)).repartition("entry_date")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("entry_date", "batch_id").parquet(target)
        )

    query = (
        reader.parquet(feed).writeStream.foreachBatch(land)
        .option("checkpointLocation", state_location(spark, target, "feed")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return landed(spark, target, schema).select(*schema.names, "first_run")
