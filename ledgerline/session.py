"""Spark session settings the jobs rely on.

All business timestamps are UTC, so every job pins the session time zone to UTC
before it turns a timestamp into a date.  ``build_session`` gives a session with
settings suited to these jobs; on a cluster the same keys belong in the cluster's
defaults.
"""

from __future__ import annotations

import zlib

from pyspark.sql import SparkSession

#: Settings every job assumes.  Adaptive execution re-plans joins at run time,
#: coalesces small shuffle partitions and splits skewed ones (one account of the
#: audit log can hold a large share of its rows).  Stream state lives in RocksDB,
#: off the JVM heap, since the maintained figures keep one row per key forever.
JOB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}


def pin_utc(spark: SparkSession) -> None:
    """Read and write all times in UTC, whatever the session was started with.

    Errors are pinned on as well: a sum that overflows fails the query and never wraps.
    """
    if spark.conf.get("spark.sql.ansi.enabled") != "true":
        spark.conf.set("spark.sql.ansi.enabled", "true")
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(
    master: str | None = None,
    app_name: str = "ledgerline",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(JOB_SETTINGS)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    pin_utc(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf or None


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def default_target(spark: SparkSession, root: str, name: str) -> str:
    """Default location of a job's output table for the source tables under ``root``.

    ``<warehouse>/<name>/<last folder of root>-<checksum of the whole root>``: one table
    per job and source folder, replaced on every run, so reruns do not pile up copies
    and folders that end alike do not share a table.
    """
    root = root.rstrip("/")
    tail = root.rsplit("/", 1)[-1] or "tables"
    return f"{warehouse_dir(spark)}/{name}/{tail}-{zlib.crc32(root.encode()):08x}"
