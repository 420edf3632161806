"""Portfolio, staff and audit summaries built on the report's per-loan figures.

All are grouped aggregates with partial aggregation before the shuffle; the
per-loan aging figures are computed once per summary through the same reduced
schedule as the report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import clamp_negative, from_cents, strict_note_amount, to_cents, utc_date
from ledgerline.plans.codes import PORTFOLIO, PortfolioCodes
from ledgerline.plans.portfolio import (
    aging_balances,
    aging_balances_for_dates,
    eligible_loans,
    summary_positions,
)
from ledgerline.session import pin_utc
from ledgerline.sources.parquet import Tables

AS_OF = dt.date(2026, 6, 15)


def _approved_with_application(loans: DataFrame, applications: DataFrame) -> DataFrame:
    apps = applications.select("application_id", "branch_id", "product_id")
    return eligible_loans(loans).select("loan_id", "account", "amount", "application_id").join(
        apps, "application_id", "inner"
    )


def _product_names(catalog: DataFrame) -> DataFrame:
    """One row per product id, so that a repeated catalogue row doesn't count a loan twice."""
    products = catalog.where(F.col("catalog") == "product")
    return products.groupBy(F.col("id").alias("product_id")).agg(F.min("description").alias("product"))


def branch_summary(loans: DataFrame, applications: DataFrame, aging: DataFrame) -> DataFrame:
    """Per branch: approved loans, principal balance, overdue principal and loans overdue."""
    base = _approved_with_application(loans, applications)
    base = base.join(aging.select("loan_id", "principal_balance", "principal_overdue"), "loan_id", "left")
    pb = F.coalesce(to_cents("principal_balance"), F.lit(0))
    po = F.coalesce(to_cents("principal_overdue"), F.lit(0))
    return base.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("loans"),
        from_cents(F.sum(pb)).alias("principal_balance"),
        from_cents(F.sum(po)).alias("principal_overdue"),
        F.count(F.when(po > 0, 1)).alias("overdue_loans"),
    )


def collector_summary(loans: DataFrame, positions: DataFrame, aging: DataFrame,
                      codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Per collector: approved loans assigned through summary positions and their arrears."""
    elig = eligible_loans(loans, codes).select("loan_id", "account")
    pos = summary_positions(positions, codes).select("account", "collector_id", "days_overdue")
    rows = pos.join(elig, "account", "inner")
    pairs = rows.select("collector_id", "loan_id").distinct()
    per_pair = pairs.join(aging.select("loan_id", "principal_overdue"), "loan_id", "left")
    money = per_pair.groupBy("collector_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        from_cents(F.sum(F.coalesce(to_cents("principal_overdue"), F.lit(0)))).alias("principal_overdue"),
    )
    worst = rows.groupBy(F.col("collector_id").alias("__collector")).agg(
        F.max(clamp_negative("days_overdue")).alias("max_days_overdue")
    )
    return money.join(worst, F.col("collector_id").eqNullSafe(F.col("__collector")), "inner").select(
        "collector_id", "accounts", "principal_overdue", "max_days_overdue"
    )


def product_summary(loans: DataFrame, applications: DataFrame, catalog: DataFrame, aging: DataFrame) -> DataFrame:
    """Per product: approved loans, contracted amount and outstanding principal."""
    products = _product_names(catalog)
    base = _approved_with_application(loans, applications).join(products, "product_id", "left")
    base = base.join(aging.select("loan_id", "principal_balance"), "loan_id", "left")
    return base.groupBy("product").agg(
        F.count(F.lit(1)).alias("loans"),
        from_cents(F.sum(to_cents("amount"))).alias("amount"),
        from_cents(F.sum(F.coalesce(to_cents("principal_balance"), F.lit(0)))).alias("principal_balance"),
    )


#: Days-overdue buckets of the collections view: (order, label, lowest day, highest day).
OVERDUE_BUCKETS = (
    (1, "current", 0, 0),
    (2, "1-30", 1, 30),
    (3, "31-60", 31, 60),
    (4, "61-90", 61, 90),
    (5, "91+", 91, None),
)


def overdue_bucket(days) -> tuple:
    """(order, label) columns of the bucket of a clamped days-overdue column; NULL is 'unknown'."""
    order = F.when(days.isNull(), F.lit(6))
    label = F.when(days.isNull(), F.lit("unknown"))
    for rank, name, lo, hi in OVERDUE_BUCKETS:
        cond = days >= lo if hi is None else days.between(lo, hi)
        order = order.when(cond, F.lit(rank))
        label = label.when(cond, F.lit(name))
    return order, label


def overdue_buckets(loans: DataFrame, positions: DataFrame, aging: DataFrame,
                    codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Approved loans by the days-overdue bucket of their summary positions.

    A loan counts once per bucket its summary rows fall in; its principal and
    overdue principal come from the aging figures (absent = 0).
    """
    elig = eligible_loans(loans, codes).select("loan_id", "account")
    pos = summary_positions(positions, codes).select("account", clamp_negative("days_overdue").alias("d"))
    order, label = overdue_bucket(F.col("d"))
    pairs = pos.join(elig, "account", "inner").select(
        order.alias("bucket_order"), label.alias("bucket"), "loan_id"
    ).distinct()
    money = aging.select("loan_id", "principal_balance", "principal_overdue")
    return pairs.join(money, "loan_id", "left").groupBy("bucket_order", "bucket").agg(
        F.count(F.lit(1)).alias("loans"),
        from_cents(F.sum(F.coalesce(to_cents("principal_balance"), F.lit(0)))).alias("principal_balance"),
        from_cents(F.sum(F.coalesce(to_cents("principal_overdue"), F.lit(0)))).alias("principal_overdue"),
    )


def month_end_indicators(aging_by_date: DataFrame) -> DataFrame:
    """Per cut-off date: loans with principal, principal and overdue principal, overdue share.

    Built on the multi-date aging (one pass over the lines for all cut-offs).
    ``overdue_share`` is overdue principal over principal, NULL when there is none.
    """
    has_principal = F.col("principal_balance") != 0
    out = aging_by_date.groupBy("as_of").agg(
        F.count(F.when(has_principal, 1)).alias("loans_with_principal"),
        F.count(F.when(F.col("principal_overdue") > 0, 1)).alias("loans_overdue"),
        from_cents(F.sum(to_cents("principal_balance"))).alias("principal_balance"),
        from_cents(F.sum(to_cents("principal_overdue"))).alias("principal_overdue"),
    )
    share = F.when(
        F.col("principal_balance") != 0,
        F.round(F.col("principal_overdue").cast("double") / F.col("principal_balance").cast("double"), 6),
    )
    return out.withColumn("overdue_share", share)


def rating_profile(positions: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Per rating as stored: summary positions, how many are overdue and their balance."""
    return summary_positions(positions, codes).groupBy("rating").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count(F.when(F.col("days_overdue") > 0, 1)).alias("overdue"),
        from_cents(F.coalesce(F.sum(to_cents("balance")), F.lit(0))).alias("balance"),
    )


def allowance_cost_by_role(allowance: DataFrame, employees: DataFrame) -> DataFrame:
    """Per creation week (Monday) and role: staff paid and total allowance."""
    rows = allowance.where(F.col("created_at").isNotNull()).join(
        employees.select("employee_id", "role_id"), "employee_id", "inner"
    )
    week = F.date_trunc("week", utc_date("created_at")).cast("date")
    return rows.groupBy(week.alias("week_start"), "role_id").agg(
        F.count_distinct("employee_id").alias("staff"),
        F.sum("allowance").cast("bigint").alias("total_allowance"),
    )


def audit_daily_type_counts(audit_log: DataFrame) -> DataFrame:
    """Per UTC day and event type: entries and distinct subject accounts."""
    return audit_log.groupBy(utc_date("created_at").alias("log_date"), "log_type_id").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("account").alias("accounts")
    )


def drawdown_status_summary(drawdowns: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per drawdown status: drawdowns, loans and first and last creation dates."""
    statuses = (
        catalog.where(F.col("catalog") == "drawdown_status")
        .groupBy(F.col("id").alias("status_id"))
        .agg(F.max("code").alias("status_code"))
    )
    per = drawdowns.groupBy("status_id").agg(
        F.count(F.lit(1)).alias("drawdowns"),
        F.count_distinct("loan_id").alias("loans"),
        F.min(utc_date("created_at")).alias("first_created"),
        F.max(utc_date("created_at")).alias("last_created"),
    )
    return per.join(statuses, "status_id", "left").select(
        "status_id", "status_code", "drawdowns", "loans", "first_created", "last_created"
    )


def late_paid_installments(installments: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Per loan: installments paid after their due date and the longest delay in days."""
    late = installments.where(
        (F.col("status") == codes.paid_status)
        & F.col("paid_date").isNotNull()
        & F.col("due_date").isNotNull()
        & (F.col("paid_date") > F.col("due_date"))
    )
    return late.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("late_installments"),
        F.max(F.datediff("paid_date", "due_date")).cast("bigint").alias("max_delay_days"),
    )


def limit_increase_monthly(audit_log: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Per UTC month: credit-limit increase entries, accounts and total amount."""
    inc = audit_log.where(F.col("log_type_id") == codes.limit_increase_log_type)
    return inc.groupBy(F.trunc(utc_date("created_at"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("account").alias("accounts"),
        F.sum(strict_note_amount("note")).alias("total_amount"),
    )


def approx_accounts_by_log_type(audit_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event type: estimated distinct accounts (HyperLogLog++) and exact entries.

    The sketch merges across partitions, so no task sees all accounts of a type.
    """
    return audit_log.groupBy("log_type_id").agg(
        F.approx_count_distinct("account", rsd).alias("accounts"), F.count(F.lit(1)).alias("entries")
    )


def approx_amount_quantiles(loans: DataFrame, applications: DataFrame, catalog: DataFrame,
                            accuracy: int = 10_000) -> DataFrame:
    """Per product: approximate median, 90th and 99th percentile of approved amounts.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with
    ``accuracy`` 10,000 the rank error is at most 1/10,000 of the group size.
    """
    products = _product_names(catalog)
    base = (
        eligible_loans(loans)
        .where(F.col("amount").isNotNull())
        .select("loan_id", "amount", "application_id")
        .join(applications.select("application_id", "product_id"), "application_id", "inner")
        .join(products, "product_id", "left")
    )
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return base.groupBy("product").agg(F.count(F.lit(1)).alias("loans"), q.alias("__q")).select(
        "product",
        "loans",
        F.col("__q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("__q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("__q")[2].cast("decimal(18,2)").alias("p99"),
    )


# --------------------------------------------------------- jobs over a table root


def _aging(t: Tables, as_of: dt.date) -> DataFrame:
    return aging_balances(t.drawdowns, t.installments, t.installment_lines, as_of)


def branch_portfolio_summary_job(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Approved loans, principal and overdue principal per branch at ``as_of``."""
    pin_utc(spark)
    t = Tables(spark, root)
    return branch_summary(t.loans, t.applications, _aging(t, as_of))


def collector_portfolio_summary_job(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Approved loans, overdue principal and worst arrears per collector at ``as_of``."""
    pin_utc(spark)
    t = Tables(spark, root)
    return collector_summary(t.loans, t.positions, _aging(t, as_of))


def product_portfolio_summary_job(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Approved loans, contracted amount and principal per product at ``as_of``."""
    pin_utc(spark)
    t = Tables(spark, root)
    return product_summary(t.loans, t.applications, t.catalog_codes, _aging(t, as_of))


def portfolio_overdue_buckets_job(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Approved loans and their principal by days-overdue bucket at ``as_of``."""
    pin_utc(spark)
    t = Tables(spark, root)
    return overdue_buckets(t.loans, t.positions, _aging(t, as_of))


def portfolio_month_end_indicators_job(spark: SparkSession, root: str) -> DataFrame:
    """Month-end indicators for January to June 2026 from the current schedule."""
    pin_utc(spark)
    t = Tables(spark, root)
    dates = [dt.date(2026, m, 1) for m in range(2, 8)]
    month_ends = [d - dt.timedelta(days=1) for d in dates]
    return month_end_indicators(
        aging_balances_for_dates(t.drawdowns, t.installments, t.installment_lines, month_ends)
    )


def rating_overdue_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary positions, overdue positions and balance per stored rating."""
    return rating_profile(Tables(spark, root).positions)


def allowance_cost_by_role_job(spark: SparkSession, root: str) -> DataFrame:
    """Staff paid and total allowance per creation week and role."""
    pin_utc(spark)
    t = Tables(spark, root)
    return allowance_cost_by_role(t.allowance, t.employees)


def audit_log_daily_type_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit entries and distinct subject accounts per UTC day and event type."""
    pin_utc(spark)
    return audit_daily_type_counts(Tables(spark, root).audit_log)


def drawdown_status_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Drawdowns, loans and first and last creation dates per drawdown status."""
    pin_utc(spark)
    t = Tables(spark, root)
    return drawdown_status_summary(t.drawdowns, t.catalog_codes)


def late_paid_installments_job(spark: SparkSession, root: str) -> DataFrame:
    """Installments paid after their due date and the longest delay, per loan."""
    return late_paid_installments(Tables(spark, root).installments)


def limit_increase_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Credit-limit increase entries, accounts and amount per UTC month."""
    pin_utc(spark)
    return limit_increase_monthly(Tables(spark, root).audit_log)


def approx_accounts_by_log_type_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct subject accounts and exact entries per audit event type."""
    return approx_accounts_by_log_type(Tables(spark, root).audit_log)


def approx_amount_quantiles_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of approved amounts per product."""
    t = Tables(spark, root)
    return approx_amount_quantiles(t.loans, t.applications, t.catalog_codes)
