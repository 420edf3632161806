"""Data checks that explain why report rows multiply, vanish or fail.

Each check is a plain aggregate or join over the raw tables; none collects rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import dmy_date_is_bad, note_amount_is_bad
from ledgerline.plans.codes import PORTFOLIO, PortfolioCodes
from ledgerline.plans.portfolio import (
    aging_balances,
    eligible_loans,
    report_header,
    summary_positions,
)
from ledgerline.session import pin_utc
from ledgerline.sources.parquet import Tables


def attribute_conflicts(loans: DataFrame, attrs: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """(loan, concept) pairs with two or more loan-level attribute rows."""
    per = (
        attrs.where(F.col("drawdown_no").isNull())
        .groupBy("loan_id", "concept_id")
        .agg(F.count(F.lit(1)).alias("value_rows"), F.count_distinct("value").alias("distinct_values"))
        .where(F.col("value_rows") >= 2)
    )
    ok = eligible_loans(loans, codes).select("loan_id", F.lit(True).alias("__eligible"))
    return per.join(ok, "loan_id", "left").select(
        "loan_id",
        "concept_id",
        "value_rows",
        "distinct_values",
        F.coalesce(F.col("__eligible"), F.lit(False)).alias("eligible"),
    )


def unparseable_notes(
    audit_log: DataFrame, date_type: int = 2, amount_type: int | None = None, codes: PortfolioCodes = PORTFOLIO
) -> DataFrame:
    """Entries whose note is not the day/month/year date or the number their type needs."""
    amount = codes.limit_increase_log_type if amount_type is None else amount_type
    bad = ((F.col("log_type_id") == date_type) & dmy_date_is_bad("note")) | (
        (F.col("log_type_id") == amount) & note_amount_is_bad("note")
    )
    return audit_log.where(F.col("log_type_id").isin(date_type, amount)).where(bad).select(
        "log_id", "log_type_id", "account", "note"
    )


def duplicate_summary_positions(positions: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Accounts with more than one summary position row, and how many distinct rows."""
    rows = summary_positions(positions, codes)
    cols = rows.columns
    return (
        rows.groupBy("account")
        .agg(
            F.count(F.lit(1)).alias("summary_rows"),
            F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("distinct_rows"),
        )
        .where(F.col("summary_rows") > 1)
    )


def orphan_positions(positions: DataFrame, loans: DataFrame) -> DataFrame:
    """Position accounts matching no loan, flagging those that match once trimmed."""
    accounts = loans.select(F.col("account").alias("__loan_account")).distinct()
    per = positions.groupBy("account").agg(F.count(F.lit(1)).alias("row_count"))
    orphans = per.join(accounts, F.col("account") == F.col("__loan_account"), "left_anti")
    trimmed = accounts.select(F.col("__loan_account").alias("__trimmed"), F.lit(True).alias("__hit"))
    return orphans.join(trimmed, F.trim(F.col("account")) == F.col("__trimmed"), "left").select(
        "account", "row_count", F.coalesce(F.col("__hit"), F.lit(False)).alias("trimmed_match")
    )


def band_overlaps(catalog: DataFrame) -> DataFrame:
    """Pairs of bands of one role whose inclusive ranges overlap."""
    bands = catalog.where(F.col("catalog") == "allowance_band").select("id", "code", "range_start", "range_end")
    a = bands.select(*[F.col(c).alias(f"a_{c}") for c in bands.columns])
    b = (bands.select(*[F.col(c).alias(f"b_{c}") for c in bands.columns]))
    pairs = a.join(b, (F.col("a_id") == F.col("b_id")) & (F.col("a_code") < F.col("b_code")), "inner")
    start = F.greatest("a_range_start", "b_range_start")
    end = F.least("a_range_end", "b_range_end")
    return pairs.where(start <= end).select(
        F.col("a_id").alias("role_id"),
        F.col("a_code").alias("band_a"),
        F.col("b_code").alias("band_b"),
        start.alias("overlap_start"),
        end.alias("overlap_end"),
    )


def loans_dropped_from_report(
    loans: DataFrame, applications: DataFrame, positions: DataFrame, catalog: DataFrame,
    codes: PortfolioCodes = PORTFOLIO,
) -> DataFrame:
    """Approved loans without a report header row and the first partner they miss."""
    elig = eligible_loans(loans, codes).select("loan_id", "account", "scheme_id", "application_id")
    header = report_header(loans, applications, positions, catalog, codes).select("loan_id").distinct()
    dropped = elig.join(header, "loan_id", "left_anti")
    schemes = (
        catalog.where(F.col("catalog") == "scheme").select(F.col("id").alias("scheme_id")).distinct()
        .withColumn("__scheme", F.lit(True))
    )
    products = (
        catalog.where(F.col("catalog") == "product").select(F.col("id").alias("product_id")).distinct()
        .withColumn("__product", F.lit(True))
    )
    apps = applications.select("application_id", "product_id").withColumn("__app", F.lit(True))
    summary_accounts = (
        summary_positions(positions, codes).select("account").distinct().withColumn("__pos", F.lit(True))
    )
    d = (
        dropped.join(schemes, "scheme_id", "left")
        .join(apps, "application_id", "left")
        .join(products, "product_id", "left")
        .join(summary_accounts, "account", "left")
    )
    # An application id repeated in applications gives several rows; any matching
    # product is enough to pass that check.
    per = d.groupBy("loan_id").agg(
        F.max(F.col("__scheme").isNotNull()).alias("has_scheme"),
        F.max(F.col("__app").isNotNull()).alias("has_app"),
        F.max(F.col("__product").isNotNull()).alias("has_product"),
        F.max(F.col("__pos").isNotNull()).alias("has_pos"),
    )
    reason = (
        F.when(~F.col("has_scheme"), "no_scheme")
        .when(~F.col("has_app"), "no_application")
        .when(~F.col("has_product"), "no_product")
        .when(~F.col("has_pos"), "no_summary_position")
    )
    return per.select("loan_id", reason.alias("reason"))


def installments_without_lines(installments: DataFrame, lines: DataFrame) -> DataFrame:
    """Installments that have no lines."""
    ids = lines.select("installment_id").distinct()
    return installments.join(ids, "installment_id", "left_anti").select(
        "installment_id", "loan_id", "status", "due_date"
    )


def allowance_repeat_rows(allowance: DataFrame) -> DataFrame:
    """Staff with more than one live allowance row."""
    return (
        allowance.groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
        )
        .where(F.col("row_count") > 1)
    )


def aging_gaps(drawdowns: DataFrame, installments: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Loans whose current plus overdue sums differ from their totals."""
    a = aging_balances(drawdowns, installments, lines, as_of)
    pg = (F.col("principal_balance") - F.col("principal_current") - F.col("principal_overdue")).cast("decimal(38,2)")
    ig = (F.col("interest_balance") - F.col("interest_current") - F.col("interest_overdue")).cast("decimal(38,2)")
    return a.select("loan_id", pg.alias("principal_gap"), ig.alias("interest_gap")).where(
        (F.col("principal_gap") != 0) | (F.col("interest_gap") != 0)
    )


def reconcile(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Keys that differ between a source and its replica: missing, extra or changed.

    One full outer join on the key; columns compare NULL-safely.  Every key with
    a NULL is ignored, since NULL keys cannot be matched.
    """
    cols = [c for c in source.columns if c != key]
    s = source.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__k"), F.struct(*[F.col(c) for c in cols]).alias("__s")
    )
    r = replica.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__rk"), F.struct(*[F.col(c) for c in cols]).alias("__r")
    )
    j = s.join(r, F.col("__k") == F.col("__rk"), "full_outer")
    issue = (
        F.when(F.col("__rk").isNull(), "missing")
        .when(F.col("__k").isNull(), "extra")
        .when(~F.col("__s").eqNullSafe(F.col("__r")), "changed")
    )
    out = j.select(F.coalesce(F.col("__k"), F.col("__rk")).alias(key), issue.alias("issue"))
    return out.where(F.col("issue").isNotNull()).distinct()


# --------------------------------------------------------- jobs over a table root


def loan_attribute_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Loans with two or more loan-level rows of one attribute concept, and whether they are approved."""
    t = Tables(spark, root)
    return attribute_conflicts(t.loans, t.loan_attrs)


def unparseable_log_notes_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit entries whose note is not the date or number their type requires."""
    return unparseable_notes(Tables(spark, root).audit_log)


def duplicate_summary_positions_job(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with repeated summary positions, which repeat report rows."""
    return duplicate_summary_positions(Tables(spark, root).positions)


def orphan_positions_job(spark: SparkSession, root: str) -> DataFrame:
    """Position accounts that match no loan, and whether trimming blanks would match one."""
    t = Tables(spark, root)
    return orphan_positions(t.positions, t.loans)


def allowance_band_overlaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping allowance bands of one role, which repeat allowance rows."""
    return band_overlaps(Tables(spark, root).catalog_codes)


def loans_dropped_from_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Approved loans missing from the report and the first partner they lack."""
    t = Tables(spark, root)
    return loans_dropped_from_report(t.loans, t.applications, t.positions, t.catalog_codes)


def installments_without_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Installments without lines, invisible to every schedule figure."""
    t = Tables(spark, root)
    return installments_without_lines(t.installments, t.installment_lines)


def allowance_repeat_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Staff with more than one row in the live allowance table."""
    return allowance_repeat_rows(Tables(spark, root).allowance)


def aging_reconciliation_job(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 15)) -> DataFrame:
    """Loans whose current plus overdue sums differ from their totals at ``as_of``."""
    pin_utc(spark)
    t = Tables(spark, root)
    return aging_gaps(t.drawdowns, t.installments, t.installment_lines, as_of)

