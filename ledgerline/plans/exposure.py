"""Who holds the portfolio, and how far each loan may be drawn over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import fail_if, from_cents, note_amount, note_amount_is_bad, to_cents
from ledgerline.plans.codes import PORTFOLIO, PortfolioCodes
from ledgerline.plans.portfolio import aging_balances, eligible_loans, summary_positions
from ledgerline.sources.parquet import Tables

#: Position column that names the staff member in charge, for each owner of bucket scales.
OWNERS = {"ASESOR": "advisor_id", "GESTOR": "collector_id"}


def bucket_balances(
    staff_buckets: DataFrame,
    catalog: DataFrame,
    positions: DataFrame,
    loans: DataFrame,
    aging: DataFrame,
    codes: PortfolioCodes = PORTFOLIO,
) -> DataFrame:
    """Per owner and bucket scale: its staff, and the approved loans and principal in their hands.

    A loan counts once per bucket, and in each bucket that its staff member holds.  One row
    per owner with a NULL scale has the loans that are in none of the owner's buckets.
    """
    of_owner = F.col("code").isin(*OWNERS)
    buckets = catalog.where((F.col("catalog") == "bucket") & of_owner).select(
        F.col("code").alias("owner"), F.col("id").alias("scale")
    ).distinct()
    roles = catalog.where((F.col("catalog") == "role") & of_owner).select(
        F.col("code").alias("owner"), F.col("id").alias("role_id")
    )
    holders = (
        staff_buckets.join(roles, "role_id").join(buckets, ["owner", "scale"])
        .select("owner", "scale", "employee_id").distinct()
    )
    staff = holders.groupBy("owner", "scale").agg(F.count("employee_id").alias("staff"))

    per_owner = F.array(*[F.struct(F.lit(k).alias("owner"), F.col(c).alias("employee_id")) for k, c in OWNERS.items()])
    approved = eligible_loans(loans, codes).select("loan_id", "account")
    held = (
        summary_positions(positions, codes).select("account", F.inline(per_owner)).distinct()
        .join(holders, ["owner", "employee_id"])
        .join(approved, "account")
        .select("owner", "loan_id", "scale").distinct()
    )
    money = aging.select("loan_id", "principal_balance", "principal_overdue")
    sums = (
        approved.select("loan_id", F.explode(F.array(*map(F.lit, OWNERS))).alias("owner")).distinct()
        .join(held, ["owner", "loan_id"], "left")
        .join(money, "loan_id", "left")
        .groupBy("owner", "scale")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum(to_cents("principal_balance")).alias("balance"),
            F.sum(to_cents("principal_overdue")).alias("overdue"),
        )
    )
    unheld = loans.sparkSession.createDataFrame([(k, None) for k in OWNERS], buckets.schema)
    rows, same = buckets.unionByName(unheld), lambda x: (F.col("b.owner") == F.col(f"{x}.owner")) & F.col(
        "b.scale").eqNullSafe(F.col(f"{x}.scale"))
    zero = F.lit(0).cast("bigint")
    return (
        rows.alias("b").join(staff.alias("s"), same("s"), "left").join(sums.alias("m"), same("m"), "left")
        .select(
            "b.owner", "b.scale",
            F.coalesce("s.staff", zero).alias("staff"),
            F.coalesce("m.loans", zero).alias("loans"),
            from_cents(F.coalesce("m.balance", zero)).alias("principal_balance"),
            from_cents(F.coalesce("m.overdue", zero)).alias("principal_overdue"),
        )
    )


def limit_steps(audit_log: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Per account and time of an increase: the sum raised so far and the time of the next step.

    Running sums are taken within each month and then moved up by the months before, so the
    entries of one busy account don't meet in one task.  ``previous`` is NULL for an
    account's first step; ``bad_notes`` counts notes that are not numbers.
    """
    steps = (
        audit_log.where((F.col("log_type_id") == codes.limit_increase_log_type) & F.col("account").isNotNull())
        .groupBy("account", F.trunc("created_at", "month").alias("month"), "created_at")
        .agg(
            F.sum(F.coalesce(note_amount("note"), F.lit(0.0))).alias("increase"),
            F.count(F.when(note_amount_is_bad("note"), 1)).alias("bad_notes"),
        )
    )
    by_month = Window.partitionBy("account").orderBy("month")
    months = (
        steps.groupBy("account", "month")
        .agg(F.sum("increase").alias("total"), F.min("created_at").alias("first"), F.max("created_at").alias("last"))
        .select(
            "account", "month",
            F.coalesce(F.sum("total").over(by_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("before"),
            F.lead("first").over(by_month).alias("next_first"),
            F.lag("last").over(by_month).alias("previous_last"),
        )
    )
    within = Window.partitionBy("account", "month").orderBy("created_at")
    return steps.join(months, ["account", "month"]).select(
        "account",
        "created_at",
        (F.col("before") + F.sum("increase").over(within)).alias("raised"),
        F.coalesce(F.lead("created_at").over(within), "next_first").alias("next"),
        F.coalesce(F.lag("created_at").over(within), "previous_last").alias("previous"),
        "bad_notes",
    )


def credit_limit_history(loans: DataFrame, audit_log: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Credit limit of every loan as gapless periods: its amount and all increases so far.

    The first period of a loan has no start, the last one no end.  Entries of an account
    count for all its loans.  A note of a loan's account that is not a number fails the query.
    """
    step = F.struct(F.col("created_at").alias("valid_from"), F.col("next").alias("valid_to"), "raised", "bad_notes")
    start = F.struct(
        F.lit(None).cast("timestamp").alias("valid_from"), F.col("created_at").alias("valid_to"),
        F.lit(0.0).alias("raised"), F.lit(0).cast("bigint").alias("bad_notes"),
    )
    periods = limit_steps(audit_log, codes).select(
        "account", F.inline(F.when(F.col("previous").isNull(), F.array(start, step)).otherwise(F.array(step)))
    )
    raised = fail_if(
        F.coalesce("bad_notes", F.lit(0)) > 0,
        F.coalesce("raised", F.lit(0.0)),
        F.concat(F.lit("unparseable increase note for account "), "account"),
    )
    return (
        loans.select("loan_id", "account", "amount")
        .join(periods, "account", "left")
        .select("loan_id", "valid_from", "valid_to", raised.alias("raised"), "amount")
        .select("loan_id", "valid_from", "valid_to", "raised",
                (F.col("amount").cast("double") + F.col("raised")).alias("credit_limit"))
    )


def bucket_balance_breakdown_job(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 15)) -> DataFrame:
    """Staff, approved loans and principal per bucket scale at ``as_of``."""
    t = Tables(spark, root)
    aging = aging_balances(t.drawdowns, t.installments, t.installment_lines, as_of)
    return bucket_balances(t.staff_buckets, t.catalog_codes, t.positions, t.loans, aging)


def credit_limit_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Credit limit periods of every loan."""
    t = Tables(spark, root)
    return credit_limit_history(t.loans, t.audit_log)
