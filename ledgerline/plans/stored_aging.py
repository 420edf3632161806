"""Loan aging balances kept in a table and brought up to date from what changed.

Each installment adds its sums to its loan's row.  A daily update takes the old figures of
changed installments out and puts the new ones in, so loans without a change cost nothing
but the comparison of digests.  An installment counts as changed if its own row, one of
its lines or its drawdown did, or if it fell due since.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import date_lit, from_cents
from ledgerline.plans.codes import PORTFOLIO, PortfolioCodes
from ledgerline.plans.portfolio import AGING_SUMS, drawdown_multiplicity, scheduled_installments
from ledgerline.plans.synchronise import differing_keys
from ledgerline.session import default_target
from ledgerline.sinks.bucketed import open_bucketed, write_bucketed
from ledgerline.sinks.tables import write_replacing
from ledgerline.sinks.upsert import merge_by_file
from ledgerline.sources.parquet import Tables

SUMS = [name for name, _, _ in AGING_SUMS]


@dataclass(frozen=True)
class Schedule:
    """The tables that aging balances come from, as they stand at one time."""

    drawdowns: DataFrame
    installments: DataFrame
    lines: DataFrame

    def only(self, installments: DataFrame) -> Schedule:
        """The schedule of the installments in the one column of ``installments``."""
        chosen = installments.toDF("installment_id")
        return Schedule(self.drawdowns, *(x.join(chosen, "installment_id", "left_semi") for x in (self.installments, self.lines)))


def contributions(schedule: Schedule, as_of: dt.date, sign: int, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """What each installment adds to its loan, in cents: the ten sums, and ``scheduled``, its rows."""

    def part(group: str, when: str) -> Column:
        weighted = F.coalesce(F.col(group), F.lit(0)) * F.col("repeat") * sign
        due = F.col("due_date") >= date_lit(as_of)
        chosen = {"any": F.lit(True), "current": due, "overdue": ~due}[when]
        return F.when(chosen, weighted).otherwise(0)

    rows = scheduled_installments(schedule.drawdowns, schedule.installments, schedule.lines, codes)
    return rows.select("loan_id", *[part(g, w).alias(n) for n, g, w in AGING_SUMS], (F.col("repeat") * sign).alias("scheduled"))


def summed(rows: DataFrame) -> DataFrame:
    """Contributions added up per loan, as money."""
    sums = [from_cents(F.sum(n)).alias(n) for n in SUMS]
    return rows.groupBy("loan_id").agg(*sums, F.sum("scheduled").alias("scheduled"))


def store_aging(schedule: Schedule, as_of: dt.date, target: str) -> None:
    """Compute all balances and store them, sorted by loan, in place of what ``target`` held."""
    rows = summed(contributions(schedule, as_of, 1)).repartitionByRange("loan_id").sortWithinPartitions("loan_id")
    write_replacing(rows, target)


def changed_installments(before: Schedule, after: Schedule, since: dt.date, as_of: dt.date) -> DataFrame:
    """Installments whose part in the balances may differ between two days."""
    lines = differing_keys(after.lines, before.lines, "installment_id")
    rows = differing_keys(after.installments, before.installments, "installment_id")
    loans = differing_keys(*(drawdown_multiplicity(x.drawdowns) for x in (after, before)), "loan_id").toDF("loan_id")
    of_loans = [x.installments.join(loans, "loan_id", "left_semi").select("installment_id") for x in (before, after)]
    first, last = sorted((since, as_of))
    due = after.installments.where((F.col("due_date") >= date_lit(first)) & (F.col("due_date") < date_lit(last)))
    found = lines.toDF("installment_id").union(rows).union(of_loans[0]).union(of_loans[1]).union(due.select("installment_id"))
    return found.where("installment_id IS NOT NULL").distinct()


def update_aging(
    spark: SparkSession, target: str, changes: str, before: Schedule, after: Schedule, since: dt.date, as_of: dt.date
) -> DataFrame:
    """Bring the balances stored at ``target`` from ``since`` to ``as_of``; returns the changes.

    ``before`` is the schedule that the stored balances were computed from, ``after`` the
    present one.  The changes replace what the folder ``changes`` held: per loan whose row
    moved, ``change`` ('added', 'changed' or 'removed') and the new sums, NULL when removed.
    Loans without scheduled lines have no stored row.
    """
    # Needed on both sides, and small next to the tables it comes from.
    moved = changed_installments(before, after, since, as_of).persist()
    try:
        old, new = contributions(before.only(moved), since, -1), contributions(after.only(moved), as_of, 1)
        delta = summed(old.unionByName(new)).alias("d")
        stored = spark.read.parquet(target)
        now = [
            (F.coalesce(F.col(f"s.{n}"), F.lit(0)) + F.col(f"d.{n}")).cast(stored.schema[n].dataType).alias(n) for n in [*SUMS, "scheduled"]
        ]
        moves = F.lit(False)
        for n in SUMS:
            moves = moves | (F.col(f"d.{n}") != 0)
        rows = delta.join(stored.alias("s"), "loan_id", "left").select("loan_id", F.col("s.scheduled").alias("was"), moves.alias("moves"), *now)
        change = (
            F.when((F.col("scheduled") == 0) & F.col("was").isNull(), None)
            .when(F.col("scheduled") == 0, "removed").when(F.col("was").isNull(), "added")
            .when(F.col("moves"), "changed").when(F.col("scheduled") != F.col("was"), "same sums")
        )
        write_replacing(rows.withColumn("change", change).where("change IS NOT NULL").drop("was", "moves"), changes)
    finally:
        moved.unpersist()
    found = spark.read.parquet(changes)
    gone = F.col("change") == "removed"
    merge_by_file(spark, target, found.where(~gone).drop("change"), "loan_id", deleted=found.where(gone))
    return found.where("change != 'same sums'").select("loan_id", "change", *[F.when(~gone, F.col(n)).alias(n) for n in SUMS])


def bucketed_aging(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Aging balances from lines and installments stored in buckets of ``installment_id``.

    The two large tables are summed and joined without a shuffle; only what is left, a row
    per installment, is dealt by loan.
    """
    lines, installments = (open_bucketed(spark, root, name) for name in ("installment_lines", "installments"))
    schedule = Schedule(open_bucketed(spark, root, "drawdowns"), installments, lines)
    return summed(contributions(schedule, as_of, 1)).select("loan_id", *SUMS)


def bucketed_aging_job(
    spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 15), target: str | None = None, buckets: int = 16
) -> DataFrame:
    """Store the schedule's tables in buckets, then compute the ten aging sums per loan from them."""
    t = Tables(spark, root)
    target = target or f"{default_target(spark, root, 'bucketed')}/{uuid.uuid4().hex}"
    write_bucketed(t.installment_lines, target, "installment_lines", "installment_id", buckets)
    write_bucketed(t.installments, target, "installments", "installment_id", buckets)
    write_bucketed(t.drawdowns, target, "drawdowns", "loan_id", buckets)
    return bucketed_aging(spark, target, as_of)
