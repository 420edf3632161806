"""The daily run: context, monthly rollover, bucket refresh, allowance and report.

The steps run in this order for one run date.  The rollover must precede the
allowance, because the allowance's "not yet paid" test reads the live table the
rollover empties.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.allowance import monthly_rollover, refresh_and_mirror, weekly_allowance
from ledgerline.plans.context import run_context
from ledgerline.plans.portfolio import portfolio_balance_report_job
from ledgerline.session import pin_utc
from ledgerline.sources.parquet import Tables


@dataclass(frozen=True)
class DailyTargets:
    """Tables the daily run writes."""

    allowance: str
    allowance_history: str
    buckets: str
    buckets_mirror: str
    report: str


def daily_run(
    spark: SparkSession,
    root: str,
    targets: DailyTargets,
    as_of: dt.date,
    roles: Sequence[int] = (21, 22),
    bucket_rows: DataFrame | None = None,
    second_factor: float = 0.0,
) -> DataFrame:
    """Run the daily steps in order; returns one row per step with its row count.

    ``bucket_rows`` stands in for the staff-bucket table's producer; without it the
    refresh step is skipped.
    """
    pin_utc(spark)
    t = Tables(spark, root)
    steps: list[tuple[str, int]] = []

    context = run_context(t.catalog_codes, as_of)
    steps.append(("run_context", context.count()))

    moved = monthly_rollover(spark, targets.allowance, targets.allowance_history, as_of)
    steps.append(("monthly_rollover", moved.count()))

    if bucket_rows is not None:
        mirror = refresh_and_mirror(spark, bucket_rows, targets.buckets, targets.buckets_mirror)
        steps.append(("refresh_and_mirror", mirror.count()))

    paid = weekly_allowance(
        spark, t.employees, t.factor_history, t.catalog_codes, targets.allowance, as_of, list(roles), second_factor
    )
    steps.append(("weekly_allowance", paid.count()))

    report = portfolio_balance_report_job(spark, root, as_of, targets.report)
    steps.append(("portfolio_balance_report", report.count()))

    return spark.createDataFrame(steps, "step string, rows bigint").withColumn("run_date", F.lit(as_of))
