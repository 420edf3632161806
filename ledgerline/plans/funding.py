"""What approved loans still owe, by who funded them and when it falls due."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import date_lit, from_cents
from ledgerline.operators.relational import resolve_codes
from ledgerline.plans.codes import PORTFOLIO, PortfolioCodes
from ledgerline.plans.portfolio import eligible_loans, scheduled_installments
from ledgerline.sources.parquet import Tables


def funding_sources(attrs: DataFrame, concept_id: int | None) -> DataFrame:
    """Each loan's funding source, where its loan-level attributes name just one."""
    rows = attrs.where(F.col("drawdown_no").isNull() & (F.col("concept_id") == F.lit(concept_id)) & F.col("value").isNotNull())
    named = rows.groupBy("loan_id").agg(F.min("value").alias("funding_source"), F.max("value").alias("other"))
    return named.where("funding_source = other").select("loan_id", "funding_source")


def maturity_ladder(
    loans: DataFrame, attrs: DataFrame, catalog: DataFrame, drawdowns: DataFrame, installments: DataFrame, lines: DataFrame,
    as_of: dt.date, codes: PortfolioCodes = PORTFOLIO,
) -> DataFrame:
    """Per funding source and month of due dates from ``as_of`` on: loans, principal and interest owed.

    ``due_month`` is NULL for what is overdue or has no date.  ``principal_later`` is the
    source's principal in all later months; for the NULL month, in all months.
    """
    concept = resolve_codes(catalog, [("concept", codes.funding_concept)])[("concept", codes.funding_concept)]
    month = F.when(F.col("due_date") >= date_lit(as_of), F.trunc("due_date", "month"))
    owed = [(F.coalesce(F.col(c), F.lit(0)) * F.col("repeat")).alias(c) for c in ("principal", "interest")]
    per_loan = (
        scheduled_installments(drawdowns, installments, lines, codes)
        .select("loan_id", month.alias("due_month"), *owed)
        .groupBy("loan_id", "due_month").agg(F.sum("principal").alias("principal"), F.sum("interest").alias("interest"))
        .join(eligible_loans(loans, codes).select("loan_id"), "loan_id", "left_semi")
        .join(funding_sources(attrs, concept), "loan_id", "left")
    )
    rungs = per_loan.groupBy("funding_source", "due_month").agg(
        F.count("loan_id").alias("loans"), F.sum("principal").alias("principal"), F.sum("interest").alias("interest")
    )
    # One row per source and month by now.
    later = Window.partitionBy("funding_source").orderBy(F.col("due_month").asc_nulls_first()).rowsBetween(1, Window.unboundedFollowing)
    return rungs.select(
        "funding_source", "due_month", "loans", from_cents("principal").alias("principal"), from_cents("interest").alias("interest"),
        from_cents(F.coalesce(F.sum("principal").over(later), F.lit(0))).alias("principal_later"),
    )


def funding_maturity_ladder_job(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 15)) -> DataFrame:
    """What approved loans owe from ``as_of`` on, per funding source and month."""
    t = Tables(spark, root)
    return maturity_ladder(t.loans, t.loan_attrs, t.catalog_codes, t.drawdowns, t.installments, t.installment_lines, as_of)
