"""Report figures maintained continuously from append-only feeds.

No watermark drops anything: entries may arrive days late and must still count,
so the aggregation state keeps every key.  Sessions built by
``ledgerline.session.build_session`` keep that state in RocksDB, off the heap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import strict_note_amount, utc_date
from ledgerline.plans.allowance import bucket_factor_column
from ledgerline.plans.codes import ALLOWANCE, PORTFOLIO, AllowanceCodes, PortfolioCodes
from ledgerline.session import default_target, pin_utc
from ledgerline.sources.parquet import table_path
from ledgerline.streaming.keyed import KeyedChangelog, check_source, read_stream, run_update_stream, state_location

POSITION_KEY = ("account", "drawdown_no")

#: Most files that one batch of the landed audit log writes for a day.
FILES_PER_DAY = 4


def limit_increase_updates(audit_log: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Per account, running credit-limit increase figures (streaming or batch input)."""
    inc = audit_log.where(
        (F.col("log_type_id") == codes.limit_increase_log_type) & F.col("account").isNotNull()
    )
    return inc.groupBy("account").agg(
        F.max(utc_date("created_at")).alias("last_increase"),
        F.max(strict_note_amount("note")).alias("largest_increase"),
        F.count(F.lit(1)).alias("increases"),
    )


def factor_daily_updates(factor_history: DataFrame, codes: AllowanceCodes = ALLOWANCE) -> DataFrame:
    """Per staff member and UTC day, the highest bucket factor (others count 0.0)."""
    return factor_history.groupBy("employee_id", utc_date("created_at").alias("factor_date")).agg(
        F.max(bucket_factor_column(codes)).alias("factor")
    )


def latest_position_updates(positions: DataFrame) -> DataFrame:
    """Per (account, drawdown), the row with the greatest run date, then process date.

    Rows still tied are decided by the remaining columns in table order (NULL
    lowest), so replays pick the same row.  ``max`` of a struct is a declarative
    aggregate: it keeps one row of state per key and merges partial results.
    """
    cols = [c for c in positions.columns if c not in POSITION_KEY]
    ordered = ["run_date", "process_date"] + [c for c in cols if c not in ("run_date", "process_date")]
    best = F.max(F.struct(*[F.col(c) for c in ordered])).alias("__best")
    return positions.groupBy(*POSITION_KEY).agg(best).select(
        *POSITION_KEY, *[F.col(f"__best.{c}").alias(c) for c in cols]
    )


def _maintain(spark: SparkSession, source: str, updates: DataFrame, target: str, key, name: str) -> DataFrame:
    check_source(spark, source, state_location(spark, target, name))
    sink = KeyedChangelog(target, key)
    run_update_stream(updates, sink, state_location(spark, target, name))
    return sink.current(spark)


def maintain_limit_increases(spark: SparkSession, source: str, target: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold every new audit-log file into per-account increase figures; returns the table."""
    pin_utc(spark)
    schema = spark.read.parquet(source).schema
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    return _maintain(spark, source, limit_increase_updates(stream), target, ["account"], "limit_increases")


def maintain_factor_daily(spark: SparkSession, source: str, target: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold every new factor-history file into per-day bucket factors; returns the table."""
    pin_utc(spark)
    schema = spark.read.parquet(source).schema
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    return _maintain(spark, source, factor_daily_updates(stream), target, ["employee_id", "factor_date"], "factor_daily")


def maintain_latest_positions(spark: SparkSession, source: str, target: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest position per (account, drawdown) from a positions feed."""
    schema = spark.read.parquet(source).schema
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    return _maintain(spark, source, latest_position_updates(stream), target, list(POSITION_KEY), "latest_positions")


def land_audit_log(spark: SparkSession, source: str, target: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the audit-log feed to a table partitioned by UTC event day, exactly once.

    The file sink records every committed batch in its metadata log, and readers
    of the table see only committed files, so a restart neither loses nor repeats
    rows.  Late entries land in their own day's partition.
    """
    pin_utc(spark)
    schema = spark.read.parquet(source).schema
    check_source(spark, source, state_location(spark, target, "audit_landing"))
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    query = (
        stream.withColumn("log_date", utc_date("created_at"))
        .repartition("log_date", F.pmod("log_id", F.lit(FILES_PER_DAY)))
        .writeStream.format("parquet")
        .option("checkpointLocation", state_location(spark, target, "audit_landing"))
        .partitionBy("log_date")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    return spark.read.parquet(target)


# --------------------------------------------------------- jobs over a table root


def fresh_target(spark: SparkSession, root: str, name: str) -> str:
    """A new target for one run, so that the run reads its source from the beginning."""
    return f"{default_target(spark, root, name)}/{uuid.uuid4().hex}"


def limit_increases_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Credit-limit increase figures per account, maintained from the audit log as a stream."""
    target = fresh_target(spark, root, "limit_increases_stream")
    return maintain_limit_increases(spark, table_path(root, "audit_log"), target)


def factor_daily_max_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Bucket factor per staff member and day, maintained from the factor history as a stream."""
    target = fresh_target(spark, root, "factor_daily_max_stream")
    return maintain_factor_daily(spark, table_path(root, "factor_history"), target)


def position_latest_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest position per account and drawdown, maintained from the positions feed as a stream."""
    target = fresh_target(spark, root, "position_latest_stream")
    return maintain_latest_positions(spark, table_path(root, "positions"), target)


def audit_log_append_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """The audit log landed exactly once into a table partitioned by UTC day."""
    target = fresh_target(spark, root, "audit_log_append_stream")
    return land_audit_log(spark, table_path(root, "audit_log"), target).select(
        "log_id", "log_type_id", "account", "note", "created_at", "log_date"
    )

