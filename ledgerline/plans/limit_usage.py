"""How much of its credit limit each loan had in use whenever money was drawn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import from_cents, to_cents
from ledgerline.operators.intervals import join_periods, with_running_sum
from ledgerline.plans.codes import PORTFOLIO, PortfolioCodes
from ledgerline.plans.exposure import credit_limit_history
from ledgerline.plans.portfolio import live_drawdowns
from ledgerline.sources.parquet import Tables


def principal_steps(drawdowns: DataFrame, installments: DataFrame, lines: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """When principal came into use and when it was paid back: ``loan_id``, ``at``, ``cents``.

    An installment is in use from the first booking of its drawdown until the day after its
    payment.  One marked as paid without a date never is.
    """
    booked = drawdowns.groupBy("loan_id", "drawdown_no").agg(F.min("created_at").alias("start"))
    principal = F.when(F.col("concept_id").isin(list(codes.principal)), to_cents("amount"))
    owed = lines.groupBy("installment_id").agg(F.coalesce(F.sum(principal), F.lit(0)).alias("cents"))
    paid = F.col("status") == codes.paid_status
    end = F.date_add("paid_date", 1).cast("timestamp")
    used = (
        installments.where((F.col("status") != codes.cancelled_installment) & ~(paid & F.col("paid_date").isNull()))
        .select("installment_id", "loan_id", "drawdown_no", end.alias("end"))
        .join(booked, ["loan_id", "drawdown_no"]).where("end IS NULL OR end > start")
        .join(owed, "installment_id")
    )
    steps = F.array(F.struct(F.col("start").alias("at"), F.col("cents").alias("cents")), F.struct(F.col("end").alias("at"), (-F.col("cents")).alias("cents")))
    return used.select("loan_id", F.inline(steps)).where("at IS NOT NULL").groupBy("loan_id", "at").agg(F.sum("cents").alias("cents"))


def limit_usage(
    drawdowns: DataFrame, installments: DataFrame, lines: DataFrame, loans: DataFrame, audit_log: DataFrame,
    codes: PortfolioCodes = PORTFOLIO,
) -> DataFrame:
    """For each live drawdown: the loan's credit limit then, the principal in use, and whether that was more.

    The drawdown's own principal counts as in use.  Repeated drawdowns stay.  A drawdown
    without a known loan has no limit.
    """
    live = live_drawdowns(drawdowns, codes).where("drawdown_no IS NOT NULL AND created_at IS NOT NULL")
    live = live.select("loan_id", "drawdown_no", "created_at")
    steps = principal_steps(live, installments, lines, codes)
    # What changes at the moment of a drawdown counts for it, so steps go first.
    both = live.select("loan_id", F.col("created_at").alias("at"), F.lit(0).cast("bigint").alias("cents"), "drawdown_no", F.lit(1).alias("asks"))
    both = both.unionByName(steps.withColumn("asks", F.lit(0)), allowMissingColumns=True)
    used = with_running_sum(both, "loan_id", "at", "cents", "used", then="asks").where("asks = 1")
    used = used.select("loan_id", "drawdown_no", F.col("at").alias("created_at"), from_cents(F.col("used")).alias("in_use"))

    limits = credit_limit_history(loans, audit_log, codes).select("loan_id", "valid_from", "valid_to", "credit_limit")
    known = join_periods(used, limits, "loan_id", "created_at", "valid_from", "valid_to")
    unknown = used.join(loans.select("loan_id"), "loan_id", "left_anti").withColumn("credit_limit", F.lit(None).cast("double"))
    found = known.select(unknown.columns).unionByName(unknown)
    over = F.col("in_use").cast("double") > F.col("credit_limit")
    return found.select("loan_id", "drawdown_no", "created_at", "credit_limit", "in_use", over.alias("over_limit"))


def limit_usage_at_drawdown_job(spark: SparkSession, root: str) -> DataFrame:
    """Credit limit and principal in use at every drawdown."""
    t = Tables(spark, root)
    return limit_usage(t.drawdowns, t.installments, t.installment_lines, t.loans, t.audit_log)
