"""How approved loans fall behind over time: monthly roll rates and vintage curves.

Past days are rebuilt from due and payment dates.  Installments are reduced to one row
per loan before they meet the loans, with one column for each day looked at, so neither
installments nor loans are repeated per month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import date_lit
from ledgerline.plans.codes import PORTFOLIO, PortfolioCodes
from ledgerline.plans.portfolio import eligible_loans, live_drawdowns
from ledgerline.sources.parquet import Tables

#: Month ends whose bands the roll rates compare.
MONTH_ENDS = tuple(dt.date(2026, m, 1) - dt.timedelta(days=1) for m in range(1, 8))
#: Days overdue from which on a loan counts as bad in the vintage curves.
BAD_DAYS = 30


def due_installments(drawdowns: DataFrame, installments: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Installments in force: not cancelled, and of a drawdown that isn't cancelled either."""
    live = live_drawdowns(drawdowns, codes).select("loan_id", "drawdown_no")
    kept = installments.where(~F.col("status").eqNullSafe(codes.cancelled_installment))
    return kept.join(live, ["loan_id", "drawdown_no"], "left_semi")


def unpaid_on(day: Column, codes: PortfolioCodes = PORTFOLIO) -> Column:
    """Whether an installment was still unpaid at the end of ``day``."""
    never = F.col("paid_date").isNull() & ~F.col("status").eqNullSafe(codes.paid_status)
    return never | F.coalesce(F.col("paid_date") > day, F.lit(False))


def overdue_band(days: Column) -> Column:
    """Band of the days overdue; NULL means that nothing is open."""
    return (
        F.when(days.isNull(), "current").when(days <= 30, "1-30").when(days <= 60, "31-60")
        .when(days <= 90, "61-90").otherwise("91+")
    )


def overdue_roll_rates(
    loans: DataFrame,
    drawdowns: DataFrame,
    installments: DataFrame,
    month_ends: Sequence[dt.date] = MONTH_ENDS,
    codes: PortfolioCodes = PORTFOLIO,
) -> DataFrame:
    """Approved loans by their bands at one month end and the next.

    A loan takes part from the first month end on or after its contract date.
    ``share`` is the part of the loans of ``from_band`` that moved to ``to_band``.
    """
    days = [date_lit(d) for d in month_ends]
    oldest = due_installments(drawdowns, installments, codes).groupBy("loan_id").agg(
        *[F.min(F.when((F.col("due_date") < d) & unpaid_on(d, codes), F.col("due_date"))).alias(f"open_{i}")
          for i, d in enumerate(days)]
    )
    bands = [overdue_band(F.datediff(d, F.col(f"open_{i}"))) for i, d in enumerate(days)]
    moves = F.array(*[
        F.struct(days[i - 1].alias("since"), days[i].alias("month_end"),
                 bands[i - 1].alias("from_band"), bands[i].alias("to_band"))
        for i in range(1, len(days))
    ])
    moved = (
        eligible_loans(loans, codes)
        .select("loan_id", "contract_date")
        .join(oldest, "loan_id", "left")
        .select("contract_date", F.inline(moves))
        .where(F.col("contract_date") <= F.col("since"))
        .groupBy("month_end", "from_band", "to_band")
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    all_of_band = F.sum("loans").over(Window.partitionBy("month_end", "from_band"))
    return moved.withColumn("share", F.col("loans") / all_of_band)


def vintage_delinquency(
    loans: DataFrame,
    drawdowns: DataFrame,
    installments: DataFrame,
    last_month: dt.date = dt.date(2026, 6, 1),
    months: int = 24,
    codes: PortfolioCodes = PORTFOLIO,
) -> DataFrame:
    """Per contract month and months on the books: loans that had ever been 30 days overdue.

    A loan stays bad after a late payment.  Each cohort is followed for up to ``months``
    months, none later than ``last_month``.  Loans without a contract date are left out.
    """
    reached = F.date_add("due_date", BAD_DAYS)
    bad = due_installments(drawdowns, installments, codes).groupBy("loan_id").agg(
        F.min(F.when(unpaid_on(reached, codes), reached)).alias("bad_on")
    )
    by_month = [
        F.count(F.when(F.col("bad_on") <= F.add_months("contract_date", m), 1)).alias(f"bad_{m}")
        for m in range(1, months + 1)
    ]
    cohorts = (
        eligible_loans(loans, codes)
        .where(F.col("contract_date").isNotNull())
        .select("loan_id", "contract_date")
        .join(bad, "loan_id", "left")
        .groupBy(F.trunc("contract_date", "month").alias("cohort"))
        .agg(F.count(F.lit(1)).alias("loans"), *by_month)
    )
    points = F.array(*[
        F.struct(F.lit(m).alias("months_on_book"), F.col(f"bad_{m}").alias("bad_loans")) for m in range(1, months + 1)
    ])
    return (
        cohorts.select("cohort", "loans", F.inline(points))
        .where(F.add_months("cohort", F.col("months_on_book")) <= date_lit(last_month))
        .select("cohort", "months_on_book", "loans", "bad_loans", (F.col("bad_loans") / F.col("loans")).alias("bad_share"))
    )


def overdue_roll_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Roll rates between the month ends of December 2025 to June 2026."""
    t = Tables(spark, root)
    return overdue_roll_rates(t.loans, t.drawdowns, t.installments)


def vintage_delinquency_job(spark: SparkSession, root: str) -> DataFrame:
    """Vintage curves of all contract months up to June 2026."""
    t = Tables(spark, root)
    return vintage_delinquency(t.loans, t.drawdowns, t.installments)
