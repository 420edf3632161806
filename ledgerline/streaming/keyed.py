"""Structured Streaming plumbing: file-table sources and a keyed, replayable sink.

Streaming aggregations run in ``update`` mode: each micro-batch emits the new
value of every key it touched.  :class:`KeyedChangelog` lands each batch in its
own ``batch_id=<n>`` partition, overwriting that partition if the batch is
replayed after a failure, so a restart neither loses nor double-counts.  The
current table is the latest batch's row per key (``max_by`` over the batch id,
aggregated partially before its shuffle).  Only the touched keys are written per
batch.  Every so many batches the current table is saved as a snapshot, and readers
start from the latest one, so they never scan more than that many batches.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sinks.tables import folder_names, is_file, table_exists, write_replacing


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table (a folder, or a single file) as an append-only stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        # The file source watches folders; a lone file is read as a one-file glob.
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("basePath", parent).parquet(os.path.join(parent, f"{name[:-1]}[{name[-1]}]"))
    return reader.parquet(path)


def state_location(spark: SparkSession, target: str, name: str) -> str:
    """Checkpoint folder of a stream, kept inside its target table's folder.

    Progress and output live and go together: a target removed or copied elsewhere
    takes its progress with it, so a restart never skips input whose output is
    gone.  Readers of the table ignore folders whose names start with '_'.
    """
    return f"{target.rstrip('/')}/_checkpoint/{name}"


class SourceChangedError(RuntimeError):
    """A file that a stream has read was changed or removed afterwards."""


def source_files(spark: SparkSession, source: str) -> dict[str, tuple[int, int]]:
    """Length and modification time of each data file of a source table."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = {}
    while listed.hasNext():
        status = listed.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found[status.getPath().toString()] = (status.getLen(), status.getModificationTime())
    return found


def check_source(spark: SparkSession, source: str, state: str) -> None:
    """Fail if the files that a stream has read so far are no longer as they were.

    A stream takes in new files only; after a refresh in place its figures would silently
    stay old.  New files are noted for the next run.
    """
    seen, now, schema = f"{state}-files", source_files(spark, source), "path string, length bigint, modified bigint"
    if table_exists(spark, seen):
        for row in spark.read.schema(schema).json(seen).collect():
            if now.get(row.path) != (row.length, row.modified):
                raise SourceChangedError(f"{row.path} has changed since it was read; start with a new target")
    rows = [(path, *told) for path, told in now.items()]
    spark.createDataFrame(rows, schema).write.mode("overwrite").json(seen)


class KeyedChangelog:
    """A keyed table fed by update-mode micro-batches (see the module docstring)."""

    BATCH = "batch_id"

    def __init__(self, path: str, key: Sequence[str], snapshot_every: int = 50):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch handler: land one batch in its own partition, replacing a replay."""
        (
            batch.write.mode("overwrite")
            .parquet(f"{self.path}/{self.BATCH}={int(batch_id)}")
        )
        if (batch_id + 1) % self.snapshot_every == 0:
            self.save_snapshot(batch.sparkSession, batch_id)

    def save_snapshot(self, spark: SparkSession, batch_id: int) -> None:
        """Save the table as of ``batch_id``.  A replayed batch has the same rows, so one copy is enough."""
        target = f"{self.path}/_snapshots/{int(batch_id)}"
        if not table_exists(spark, target):
            write_replacing(self.current(spark), target)

    def changes(self, spark: SparkSession) -> DataFrame:
        """The latest snapshot and the batches after it, each row with its batch id."""
        rows = spark.read.parquet(self.path)
        saved = [int(name) for name in folder_names(spark, f"{self.path}/_snapshots") if name.isdigit()]
        if not saved:
            return rows
        last = max(saved)
        snapshot = spark.read.parquet(f"{self.path}/_snapshots/{last}").withColumn(self.BATCH, F.lit(last))
        return rows.where(F.col(self.BATCH) > last).unionByName(snapshot)

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest value per key over all landed batches."""
        rows = self.changes(spark)
        value_cols = [c for c in rows.columns if c not in self.key and c != self.BATCH]
        latest = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(self.BATCH)).alias("__v")
        return rows.groupBy(*self.key).agg(latest).select(
            *self.key, *[F.col(f"__v.{c}").alias(c) for c in value_cols]
        )


def run_update_stream(
    updates: DataFrame,
    sink: KeyedChangelog,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start an update-mode query into a keyed changelog; waits when ``available_now``."""
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.write_batch)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()
