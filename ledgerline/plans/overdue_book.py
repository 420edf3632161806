"""The overdue book of every day, kept as periods instead of daily copies.

A loan's entry changes only when an installment falls overdue or is paid.  Its row therefore
holds from one such day to the next, and any past day's book is a filter on the periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import date_lit
from ledgerline.plans.codes import PORTFOLIO, PortfolioCodes
from ledgerline.plans.delinquency import due_installments
from ledgerline.plans.portfolio import eligible_loans
from ledgerline.session import default_target
from ledgerline.sinks.tables import write_replacing
from ledgerline.sources.parquet import Tables


def overdue_periods(
    loans: DataFrame, drawdowns: DataFrame, installments: DataFrame, first: dt.date, last: dt.date, codes: PortfolioCodes = PORTFOLIO
) -> DataFrame:
    """Per approved loan, unbroken runs of days from ``first`` to ``last`` with the same open installments.

    ``valid_from`` and ``valid_to`` are the run's first and last day, ``open_installments``
    how many were overdue and unpaid, and ``oldest_due`` their earliest due date.  Days
    without any have no row.

    Installments that are open on the same days are counted together first, so a loan has at
    most a row for each due date and day of payment in a window, whatever its number of
    installments.
    """
    after = date_lit(last + dt.timedelta(days=1))
    unpaid = F.col("paid_date").isNull() & (F.col("status") != codes.paid_status)
    opened = F.greatest(F.date_add("due_date", 1), date_lit(first))
    closed = F.least(F.when(unpaid, after).otherwise(F.col("paid_date")), after)
    open_days = (
        due_installments(drawdowns, installments, codes)
        .join(eligible_loans(loans, codes).select("loan_id"), "loan_id", "left_semi")
        .where(F.col("due_date").isNotNull() & (unpaid | F.col("paid_date").isNotNull()))
        .select("loan_id", "due_date", opened.alias("opened"), closed.alias("closed")).where("opened < closed")
        .groupBy("loan_id", "due_date", "opened", "closed").agg(F.count(F.lit(1)).alias("n"))
    )
    # An installment is the oldest one from when all due before it are paid until it is paid itself.
    by_due = Window.partitionBy("loan_id").orderBy("due_date", "closed").rowsBetween(Window.unboundedPreceding, -1)
    oldest_from = F.greatest("opened", F.coalesce(F.max("closed").over(by_due), "opened"))
    no_date = F.lit(None).cast("date")
    steps = F.array(
        F.struct(F.col("opened").alias("day"), F.col("n").alias("change"), no_date.alias("oldest")),
        F.struct(F.col("closed").alias("day"), (-F.col("n")).alias("change"), no_date.alias("oldest")),
        F.struct(F.when(F.col("oldest_from") < F.col("closed"), F.col("oldest_from")).alias("day"),
                 F.lit(0).cast("bigint").alias("change"), F.col("due_date").alias("oldest")),
    )
    days = (
        open_days.withColumn("oldest_from", oldest_from).select("loan_id", F.inline(steps)).where("day IS NOT NULL")
        .groupBy("loan_id", "day").agg(F.sum("change").alias("change"), F.max("oldest").alias("oldest"))
    )
    by_day = Window.partitionBy("loan_id").orderBy("day")
    states = days.select(
        "loan_id", "day", F.sum("change").over(by_day).alias("open_installments"),
        F.last("oldest", ignorenulls=True).over(by_day).alias("oldest"),
    ).withColumn("oldest_due", F.when(F.col("open_installments") > 0, F.col("oldest")))
    state = F.struct("open_installments", "oldest_due")
    moved = states.withColumn("before", F.lag(state).over(by_day)).where(~F.col("before").eqNullSafe(state))
    until = F.date_sub(F.lead("day").over(by_day), 1)
    return moved.select(
        "loan_id", F.col("day").alias("valid_from"), until.alias("valid_to"), "open_installments", "oldest_due"
    ).where("open_installments > 0")


def book_of(periods: DataFrame, day: dt.date) -> DataFrame:
    """The overdue book of one day: ``loan_id``, ``open_installments``, ``oldest_due``."""
    return periods.where(date_lit(day).between(F.col("valid_from"), F.col("valid_to"))).select("loan_id", "open_installments", "oldest_due")


def overdue_book_history_job(
    spark: SparkSession, root: str, first: dt.date = dt.date(2026, 1, 1), last: dt.date = dt.date(2026, 6, 30), target: str | None = None
) -> DataFrame:
    """Write the overdue book of a range of days as periods, and return them."""
    t = Tables(spark, root)
    target = target or default_target(spark, root, "overdue_book")
    write_replacing(overdue_periods(t.loans, t.drawdowns, t.installments, first, last), target)
    return spark.read.parquet(target)
