"""Past portfolio reports, kept by run date."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.columns import date_lit
from ledgerline.operators.conform import conform
from ledgerline.plans.portfolio import portfolio_report, resolve_portfolio_codes
from ledgerline.session import default_target
from ledgerline.sinks.tables import empty_frame, remove_own_folder, table_exists, write_replacing
from ledgerline.sources.parquet import Tables


def past_report(history: DataFrame, run_date: dt.date) -> DataFrame:
    """The report of one run date; only its partition is read."""
    return history.where(history.run_date == date_lit(run_date)).drop("run_date")


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether two tables of one layout hold the same rows equally often."""
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def keep_report(report: DataFrame, path: str, run_date: dt.date) -> bool:
    """Keep ``report`` as the rows of ``run_date`` in the history at ``path``.

    The report is computed once into a staged copy and compared with the rows kept for that
    date.  Only a report that differs replaces them; other dates are never touched.  A
    report without rows, or one that fails, leaves its date as it was.  Returns whether the
    history changed.
    """
    spark = report.sparkSession
    staged = f"{path.rstrip('/')}.staged-{uuid.uuid4().hex}"
    try:
        if not write_replacing(report, staged, skip_if_empty=True):
            return False
        fresh = spark.read.schema(report.schema).parquet(staged)
        if table_exists(spark, path) and same_rows(fresh, past_report(read_history(spark, path, report), run_date)):
            return False
        (
            fresh.withColumn("run_date", date_lit(run_date))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)
        )
        return True
    finally:
        remove_own_folder(spark, staged)


def read_history(spark: SparkSession, path: str, report: DataFrame) -> DataFrame:
    """The whole history at ``path``: ``run_date`` and the columns of ``report``."""
    schema = report.withColumn("run_date", date_lit("1970-01-01")).schema
    kept = spark.read.schema(schema).parquet(path) if table_exists(spark, path) else empty_frame(spark, schema)
    return kept.select("run_date", *report.columns)


def portfolio_report_history_job(
    spark: SparkSession,
    root: str,
    run_dates: Sequence[dt.date] = (
        dt.date(2026, 6, 13), dt.date(2026, 6, 14), dt.date(2026, 6, 15), dt.date(2026, 6, 14),
    ),
    target: str | None = None,
) -> DataFrame:
    """Run the portfolio report for each of ``run_dates`` in turn; returns the history table."""
    t = Tables(spark, root)
    path = target or f"{default_target(spark, root, 'portfolio_report_history')}/{uuid.uuid4().hex}"
    ids = resolve_portfolio_codes(t.catalog_codes)
    for run_date in run_dates:
        report = portfolio_report(
            t.loans, t.applications, t.positions, t.drawdowns, t.installments, t.installment_lines,
            t.audit_log, t.loan_attrs, t.catalog_codes, run_date, ids=ids,
        )
        report = conform(report, report.schema)
        keep_report(report, path, run_date)
    return read_history(spark, path, report)
