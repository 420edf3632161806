"""Audit entries with the loan that they are about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.skew import join_spread
from ledgerline.sources.parquet import Tables


def entries_with_loans(audit_log: DataFrame, loans: DataFrame, applications: DataFrame) -> DataFrame:
    """Every audit entry with its account's loan, branch and product, and the loan's age in days then.

    Entries of accounts without a loan stay, with NULLs.  One account may hold any share of
    the log.
    """
    about = (
        loans.where("account IS NOT NULL").select("account", "loan_id", "application_id", "contract_date")
        .join(applications.select("application_id", "branch_id", "product_id"), "application_id", "left")
    )
    entries = audit_log.select("log_id", "log_type_id", "account", "created_at")
    found = join_spread(entries, about, "account")
    age = F.datediff(F.col("created_at").cast("date"), "contract_date")
    return found.select("log_id", "log_type_id", "account", "created_at", "loan_id", "branch_id", "product_id", age.alias("loan_age_days"))


def audit_entries_with_loans_job(spark: SparkSession, root: str) -> DataFrame:
    """The audit log with each entry's loan, branch and product, for reviews of who changed what where."""
    t = Tables(spark, root)
    return entries_with_loans(t.audit_log, t.loans, t.applications)
