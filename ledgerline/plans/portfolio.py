"""Loan-portfolio balance and aging report and the per-loan figures it is built from.

Shape of the plan: every child table is first reduced to one row per loan (or per
account), and only then joined to the report's loans.  The largest tables never
meet the loan table row by row:

- installment lines are summed per installment (six concept groups) before they
  are joined to the schedule, so the line table is shuffled once, pre-aggregated;
- drawdowns are reduced to one multiplicity per (loan, drawdown) before they
  meet the schedule, so repeated drawdown rows multiply sums without fanning rows;
- the audit log is filtered by type and aggregated per account (partial
  aggregation first, so one very busy account does not land whole in one task).

The ``as_of`` cut-off is applied after those reductions, so several run dates can
reuse one pass over the lines (see ``aging_balances_for_dates``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    clamp_negative,
    date_lit,
    days_since,
    fail_if,
    from_cents,
    note_amount,
    note_amount_is_bad,
    override_date,
    strict_note_amount,
    to_cents,
    utc_date,
)
from ledgerline.operators.relational import catalog_decoder, lookup_value, resolve_codes
from ledgerline.plans.codes import PORTFOLIO, PortfolioCodes
from ledgerline.session import pin_utc
from ledgerline.sources.parquet import Tables

MONEY = "decimal(38,2)"

#: The ten money sums, in report order, with their concept group and due-date split.
AGING_SUMS: tuple[tuple[str, str, str], ...] = (
    ("principal_balance", "principal", "any"),
    ("interest_balance", "interest", "any"),
    ("principal_current", "principal", "current"),
    ("interest_current", "interest", "current"),
    ("principal_overdue", "principal", "overdue"),
    ("interest_overdue", "interest", "overdue"),
    ("informative_arrears", "informative_arrears", "any"),
    ("default_interest", "default_interest", "any"),
    ("missed_payment_fees", "missed_payment_fees", "overdue"),
    ("late_payment_fees", "late_payment_fees", "overdue"),
)

CONCEPT_GROUPS = (
    "principal",
    "interest",
    "default_interest",
    "informative_arrears",
    "late_payment_fees",
    "missed_payment_fees",
)

REPORT_COLUMNS = (
    "branch_id",
    "payment_period",
    "next_due_date",
    "contract_date",
    "amount",
    "principal_balance",
    "interest_balance",
    "principal_current",
    "interest_current",
    "principal_overdue",
    "interest_overdue",
    "informative_arrears",
    "overdue_installments",
    "days_overdue",
    "rating",
    "payments",
    "last_payment",
    "funding_source",
    "client_type_id",
    "client_type",
    "account",
    "drawdowns",
    "person_id",
    "collector_id",
    "advisor_id",
    "product",
    "default_interest",
    "missed_payment_fees",
    "late_payment_fees",
    "loan_label",
    "supplier_flag",
    "revolving_note",
    "last_increase",
    "largest_increase",
    "increases",
    "idle_days",
    "scheme_label",
)


# --------------------------------------------------------------------------- loans


def is_approved(codes: PortfolioCodes = PORTFOLIO) -> Column:
    """Both approval flags passed; a NULL flag reads as 0."""
    return (F.coalesce(F.col("validated"), F.lit(0)) == codes.approved) & (
        F.coalesce(F.col("reviewed"), F.lit(0)) == codes.approved
    )


def eligible_loans(loans: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Loans that passed validation and review."""
    return loans.where(is_approved(codes))


def summary_positions(positions: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Each account's summary position rows (repeats kept)."""
    return positions.where(F.col("drawdown_no") == codes.summary_drawdown_no)


def live_drawdowns(drawdowns: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Drawdowns with a status that is not 'cancelled'; a NULL status is excluded."""
    return drawdowns.where(
        F.col("status_id").isNotNull() & (F.col("status_id") != codes.cancelled_status)
    )


# ----------------------------------------------------------------- schedule lines


def installment_line_detail(drawdowns: DataFrame, installments: DataFrame, lines: DataFrame) -> DataFrame:
    """Drawdowns joined to installments on (loan, drawdown number), then to their lines.

    Row-level detail for inspection; the aggregates below never build it.
    """
    d = drawdowns.select("loan_id", "drawdown_no", "status_id")
    i = installments.select("installment_id", "loan_id", "drawdown_no", "due_date", "status")
    ln = lines.select("installment_id", "concept_id", "amount", "paid")
    return (
        d.join(i, ["loan_id", "drawdown_no"], "inner")
        .join(ln, "installment_id", "inner")
        .select(
            "loan_id", "drawdown_no", "status_id", "installment_id", "due_date", "status",
            "concept_id", "amount", "paid",
        )
    )


def line_sums_per_installment(lines: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Per installment with lines: amount minus paid, in cents, summed per concept group.

    Sums run on 64-bit integer cents: exact for two-decimal money, and far cheaper
    than wide decimals (whose sums would need arbitrary precision); an overflow
    fails the query under ANSI mode rather than wrapping.  A line whose amount or
    paid is NULL adds nothing.  Installments without lines do not appear, which
    makes them invisible to every schedule figure.
    """
    owed = to_cents(F.col("amount") - F.col("paid"))
    sums = [
        F.sum(F.when(F.col("concept_id").isin(list(getattr(codes, g))), owed)).alias(g)
        for g in CONCEPT_GROUPS
    ]
    return lines.groupBy("installment_id").agg(*sums)


def drawdown_multiplicity(drawdowns: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Live drawdown rows per (loan, drawdown number): how often each schedule row repeats."""
    return (
        live_drawdowns(drawdowns, codes)
        .where(F.col("loan_id").isNotNull() & F.col("drawdown_no").isNotNull())
        .groupBy("loan_id", "drawdown_no")
        .agg(F.count(F.lit(1)).alias("repeat"))
    )


def scheduled_installments(
    drawdowns: DataFrame,
    installments: DataFrame,
    lines: DataFrame,
    codes: PortfolioCodes = PORTFOLIO,
) -> DataFrame:
    """One row per installment that has lines and belongs to a live drawdown.

    Columns: loan_id, installment_id, due_date, status, repeat, and the six concept
    group sums.  ``repeat`` is how many live drawdown rows share the installment's
    (loan, drawdown number); the per-loan figures weight the sums by it, which is
    exactly what joining line by line would give.
    """
    inst = installments.select("installment_id", "loan_id", "drawdown_no", "due_date", "status").where(
        F.col("installment_id").isNotNull()
    )
    with_lines = inst.join(line_sums_per_installment(lines, codes), "installment_id", "inner")
    return with_lines.join(drawdown_multiplicity(drawdowns, codes), ["loan_id", "drawdown_no"], "inner")


def _split(when: str, as_of: dt.date) -> Column | None:
    due = F.col("due_date")
    if when == "current":
        return due >= date_lit(as_of)
    if when == "overdue":
        return due < date_lit(as_of)
    return None


def aging_measures(as_of: dt.date, codes: PortfolioCodes = PORTFOLIO) -> list[Column]:
    """Aggregates over ``scheduled_installments`` rows: ten sums, next due date, overdue count."""
    out = []
    for name, group, when in AGING_SUMS:
        weighted = F.col(group) * F.col("repeat")
        cond = _split(when, as_of)
        value = weighted if cond is None else F.when(cond, weighted)
        out.append(from_cents(F.coalesce(F.sum(value), F.lit(0))).alias(name))
    out.append(F.min(F.when(F.col("due_date") >= date_lit(as_of), F.col("due_date"))).alias("next_due_date"))
    overdue = (F.col("status") == codes.pending_status) & (F.col("due_date") < date_lit(as_of))
    out.append(F.count(F.when(overdue, F.col("installment_id"))).cast("bigint").alias("overdue_installments"))
    return out


def aging_balances(
    drawdowns: DataFrame,
    installments: DataFrame,
    lines: DataFrame,
    as_of: dt.date,
    codes: PortfolioCodes = PORTFOLIO,
) -> DataFrame:
    """Per loan with joined lines: ten sums, next due date and overdue installments."""
    sched = scheduled_installments(drawdowns, installments, lines, codes)
    return sched.groupBy("loan_id").agg(*aging_measures(as_of, codes))


def aging_balances_for_dates(
    drawdowns: DataFrame,
    installments: DataFrame,
    lines: DataFrame,
    dates: Sequence[dt.date],
    codes: PortfolioCodes = PORTFOLIO,
) -> DataFrame:
    """Aging sums for several cut-offs from one pass over the lines.

    The schedule is reduced once; each installment row is then repeated once per
    cut-off (an ``explode`` of the literal list inside the same stage) and
    aggregated by (as_of, loan).  Only the cut-off moves; past payments are not
    rebuilt.
    """
    sched = scheduled_installments(drawdowns, installments, lines, codes)
    rows = sched.withColumn("as_of", F.explode(F.array(*[date_lit(d) for d in dates])))
    out = []
    for name, group, when in AGING_SUMS:
        weighted = F.col(group) * F.col("repeat")
        due = F.col("due_date")
        if when == "current":
            value = F.when(due >= F.col("as_of"), weighted)
        elif when == "overdue":
            value = F.when(due < F.col("as_of"), weighted)
        else:
            value = weighted
        out.append(from_cents(F.coalesce(F.sum(value), F.lit(0))).alias(name))
    return rows.groupBy("as_of", "loan_id").agg(*out)


# ------------------------------------------------------------ other loan figures


def payment_summary(installments: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Per loan: paid installments (status exactly 'PAG') and the latest payment date."""
    return (
        installments.where(F.col("status") == codes.paid_status)
        .groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.max("paid_date").alias("last_payment"))
    )


def drawdown_counts(drawdowns: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Per loan with live drawdowns: how many."""
    return live_drawdowns(drawdowns, codes).groupBy("loan_id").agg(F.count(F.lit(1)).alias("drawdowns"))


def latest_drawdown(drawdowns: DataFrame) -> DataFrame:
    """Per loan, the drawdown with the greatest number (NULL ranks highest), any status.

    Among rows tied on the number, the most recently created one is taken, so the
    choice is repeatable.
    """
    rank = F.struct(F.col("drawdown_no").isNull(), F.col("drawdown_no"), F.col("created_at"))
    picked = F.max_by(F.struct("drawdown_no", "created_at"), rank).alias("__latest")
    return (
        drawdowns.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(picked)
        .select(
            "loan_id",
            F.col("__latest.drawdown_no").alias("latest_drawdown_no"),
            F.col("__latest.created_at").alias("created_at"),
        )
    )


def drawdown_figures(drawdowns: DataFrame, as_of: dt.date, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Per loan, in one aggregate: live drawdowns and idle days since the latest drawdown.

    The latest drawdown is the highest-numbered one (NULL ranks highest, any
    status; ties go to the most recent creation), as in :func:`latest_drawdown`.
    """
    live = F.col("status_id").isNotNull() & (F.col("status_id") != codes.cancelled_status)
    rank = F.struct(F.col("drawdown_no").isNull(), F.col("drawdown_no"), F.col("created_at"))
    return (
        drawdowns.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.count(F.when(live, 1)).alias("drawdowns"),
            F.max_by(F.col("created_at"), rank).alias("__latest_created"),
        )
        .select("loan_id", "drawdowns", days_since("__latest_created", as_of).alias("idle_days"))
    )


def idle_days(loans: DataFrame, drawdowns: DataFrame, as_of: dt.date) -> DataFrame:
    """Per loan: days since its highest-numbered drawdown was created; NULL without one."""
    latest = latest_drawdown(drawdowns)
    return (
        loans.select("loan_id")
        .join(latest, "loan_id", "left")
        .select("loan_id", "latest_drawdown_no", days_since("created_at", as_of).alias("idle_days"))
    )


def account_labels(
    loans: DataFrame,
    drawdowns: DataFrame,
    attrs: DataFrame,
    label_concept_id: int | None,
    active_status_ids: DataFrame,
) -> DataFrame:
    """Per account: greatest credit label over the active drawdowns of all its loans.

    ``active_status_ids`` holds the drawdown status ids whose code means 'active'.
    Labels compare in binary string order; NULL values are ignored.
    """
    if label_concept_id is None:
        return loans.select("account").where(F.lit(False)).withColumn("loan_label", F.lit(None).cast("string"))
    active = drawdowns.join(
        (active_status_ids.withColumnRenamed("id", "status_id")), "status_id", "left_semi"
    ).select("loan_id", "drawdown_no")
    labels = attrs.where(
        (F.col("concept_id") == label_concept_id)
        & F.col("drawdown_no").isNotNull()
        & F.col("value").isNotNull()
    ).select("loan_id", "drawdown_no", "value")
    per_loan = (
        active.join(labels, ["loan_id", "drawdown_no"], "inner")
        .groupBy("loan_id")
        .agg(F.max("value").alias("value"))
    )
    return (
        loans.select("loan_id", "account")
        .join(per_loan, "loan_id", "inner")
        .groupBy("account")
        .agg(F.max("value").alias("loan_label"))
    )


def limit_increase_figures(audit_log: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Per account: latest increase date, largest amount, entries and unreadable notes.

    ``bad_notes`` counts notes that are not numbers, so a caller can fail only for
    the accounts it returns.  A NULL note counts as 0.0.
    """
    inc = audit_log.where(F.col("log_type_id") == codes.limit_increase_log_type)
    return inc.groupBy("account").agg(
        F.max(utc_date("created_at")).alias("last_increase"),
        F.max(F.coalesce(note_amount("note"), F.lit(0.0))).alias("largest_increase"),
        F.count(F.lit(1)).alias("increases"),
        F.count(F.when(note_amount_is_bad("note"), 1)).alias("bad_notes"),
    )


def attribute_values(
    attrs: DataFrame, frequency_id: int | None, funding_id: int | None
) -> DataFrame:
    """Per loan: raw frequency and funding attribute values and their row counts.

    Loan-level rows only (drawdown_no NULL).  Counts above one mean a conflict.
    """
    lvl = attrs.where(F.col("drawdown_no").isNull())
    ids = [i for i in (frequency_id, funding_id) if i is not None]
    lvl = lvl.where(F.col("concept_id").isin(ids)) if ids else lvl.where(F.lit(False))
    is_freq = F.col("concept_id") == F.lit(frequency_id).cast("bigint")
    is_fund = F.col("concept_id") == F.lit(funding_id).cast("bigint")
    return lvl.groupBy("loan_id").agg(
        F.max(F.when(is_freq, F.col("value"))).alias("frequency_code"),
        F.count(F.when(is_freq, 1)).alias("frequency_rows"),
        F.max(F.when(is_fund, F.col("value"))).alias("funding_source"),
        F.count(F.when(is_fund, 1)).alias("funding_rows"),
    )


def check_attribute_conflicts(df: DataFrame) -> Column:
    """Fails the query on a returned row whose loan holds two values of one attribute."""
    return (F.coalesce(F.col("frequency_rows"), F.lit(0)) > 1) | (
        F.coalesce(F.col("funding_rows"), F.lit(0)) > 1
    )


def decode_attributes(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add payment_period (frequency name) and fail on attribute conflicts of these rows."""
    freq = catalog_decoder(catalog, "frequency", key="code", value="description", prefix="freq")
    out = lookup_value(df, "frequency_code", freq, "payment_period", prefix="freq")
    conflict = check_attribute_conflicts(out)
    return out.withColumn(
        "payment_period",
        fail_if(
            conflict,
            F.col("payment_period"),
            F.concat(F.lit("conflicting loan attributes for loan "), F.col("loan_id").cast("string")),
        ),
    )


def log_entries(audit_log: DataFrame, type_id: int | None, prefix: str) -> DataFrame:
    """Audit entries of one type as (account, <prefix>_log_id, <prefix>_note)."""
    rows = audit_log.where(F.col("log_type_id") == F.lit(type_id).cast("int")) if type_id is not None else (
        audit_log.where(F.lit(False))
    )
    return rows.where(F.col("account").isNotNull()).select(
        F.col("account").alias(f"__{prefix}_account"),
        F.col("log_id").alias(f"{prefix}_log_id"),
        F.col("note").alias(f"{prefix}_note"),
    )


def with_date_notes(df: DataFrame, audit_log: DataFrame, new_type: int | None, previous_type: int | None) -> DataFrame:
    """Every pairing of the account's new-date and previous-date entries.

    m and n entries give m x n rows; no entries give one row with NULLs.  This
    fan-out is the documented grain of the report, not an accident of the plan.
    Each kind of entry is one filtered scan of the log.
    """
    for prefix, type_id in (("new", new_type), ("previous", previous_type)):
        entries = log_entries(audit_log, type_id, prefix)
        df = df.join(entries, F.col("account") == F.col(f"__{prefix}_account"), "left").drop(f"__{prefix}_account")
    return df


def position_flags(positions: DataFrame, loans: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> DataFrame:
    """Per position and loan of the same account: clamped days overdue and supplier label."""
    return positions.join(loans.select("loan_id", "account", "scheme_id"), "account", "inner").select(
        "loan_id",
        "account",
        "drawdown_no",
        clamp_negative("days_overdue").alias("days_overdue"),
        supplier_flag(codes).alias("supplier_flag"),
    )


def supplier_flag(codes: PortfolioCodes = PORTFOLIO) -> Column:
    """'PROV' for loans of the supplier collection scheme, else the empty string."""
    return F.when(F.col("scheme_id") == codes.supplier_scheme_id, F.lit(codes.supplier_label)).otherwise(F.lit(""))


def report_header(
    loans: DataFrame,
    applications: DataFrame,
    positions: DataFrame,
    catalog: DataFrame,
    codes: PortfolioCodes = PORTFOLIO,
    extra_position_columns: Sequence[str] = (),
) -> DataFrame:
    """Eligible loans with scheme, application, product and each summary position.

    Inner joins throughout: a loan missing any partner is dropped, and repeated
    summary positions repeat the loan.
    """
    schemes = (
        catalog.where(F.col("catalog") == "scheme").select(
            F.col("id").alias("scheme_id"), F.col("code").alias("scheme_label")
        )
    )
    products = (
        catalog.where(F.col("catalog") == "product").select(
            F.col("id").alias("product_id"), F.col("description").alias("product")
        )
    )
    pos_cols = ["account", "rating", "client_type_id", "collector_id", "advisor_id", "days_overdue"]
    pos_cols += [c for c in extra_position_columns if c not in pos_cols]
    apps = applications.select("application_id", "branch_id", "person_id", "product_id")
    return (
        eligible_loans(loans, codes)
        .select("loan_id", "account", "amount", "scheme_id", "application_id", "contract_date")
        .join(schemes, "scheme_id", "inner")
        .join(apps, "application_id", "inner")
        .join(products, "product_id", "inner")
        .join(summary_positions(positions, codes).select(*pos_cols), "account", "inner")
    )


# ------------------------------------------------------------------ the report


def resolve_portfolio_codes(catalog: DataFrame, codes: PortfolioCodes = PORTFOLIO) -> dict[str, int | None]:
    """Catalogue ids of the concepts and log types the report reads (one small job)."""
    pairs = {
        "frequency": ("concept", codes.frequency_concept),
        "funding": ("concept", codes.funding_concept),
        "label": ("concept", codes.label_concept),
        "new_date": ("log_type", codes.new_date_log),
        "previous_date": ("log_type", codes.previous_date_log),
    }
    ids = resolve_codes(catalog, pairs.values())
    return {name: ids[pair] for name, pair in pairs.items()}


def portfolio_report(
    loans: DataFrame,
    applications: DataFrame,
    positions: DataFrame,
    drawdowns: DataFrame,
    installments: DataFrame,
    lines: DataFrame,
    audit_log: DataFrame,
    attrs: DataFrame,
    catalog: DataFrame,
    as_of: dt.date,
    codes: PortfolioCodes = PORTFOLIO,
    ids: dict[str, int | None] | None = None,
) -> DataFrame:
    """The 37-column balance and aging report, one row per approved loan and partner rows.

    Attribute conflicts and unreadable notes fail the query only for loans the
    report returns.  Rows are not sorted; sort when presenting, not before a write.
    ``ids`` are the resolved catalogue codes, when the caller already has them.
    """
    ids = ids or resolve_portfolio_codes(catalog, codes)
    header = report_header(loans, applications, positions, catalog, codes)
    header = with_date_notes(header, audit_log, ids["new_date"], ids["previous_date"])

    # Per-loan figures, each one row per loan, joined on loan_id.
    aging = aging_balances(drawdowns, installments, lines, as_of, codes)
    attrs_per_loan = attribute_values(attrs, ids["frequency"], ids["funding"])
    report = (
        header.join(aging, "loan_id", "left")
        .join(payment_summary(installments, codes), "loan_id", "left")
        .join(drawdown_figures(drawdowns, as_of, codes), "loan_id", "left")
        .join(attrs_per_loan, "loan_id", "left")
    )

    # Per-account figures.
    active_ids = catalog.where(
        (F.col("catalog") == "drawdown_status") & (F.col("code") == codes.active_drawdown)
    ).select("id")
    labels = account_labels(loans, drawdowns, attrs, ids["label"], active_ids)
    increases = limit_increase_figures(audit_log, codes)
    report = report.join(labels, "account", "left").join(increases, "account", "left")

    client_types = catalog_decoder(catalog, "client_type", prefix="ct")
    report = lookup_value(report, "client_type_id", client_types, "client_type", prefix="ct")
    report = decode_attributes(report, catalog)

    bad_increase = F.coalesce(F.col("bad_notes"), F.lit(0)) > 0
    zero = F.lit(0).cast(MONEY)
    columns = {
        "branch_id": F.col("branch_id"),
        "payment_period": F.col("payment_period"),
        "next_due_date": F.col("next_due_date"),
        "contract_date": override_date("previous_note", "contract_date"),
        "amount": F.col("amount"),
        **{name: F.coalesce(F.col(name), zero) for name, _, _ in AGING_SUMS},
        "overdue_installments": F.coalesce(F.col("overdue_installments"), F.lit(0)).cast("bigint"),
        "days_overdue": clamp_negative("days_overdue"),
        "rating": F.col("rating"),
        "payments": F.coalesce(F.col("payments"), F.lit(0)).cast("bigint"),
        "last_payment": F.col("last_payment"),
        "funding_source": F.col("funding_source"),
        "client_type_id": F.col("client_type_id"),
        "client_type": F.col("client_type"),
        "account": F.col("account"),
        "drawdowns": F.coalesce(F.col("drawdowns"), F.lit(0)).cast("bigint"),
        "person_id": F.col("person_id"),
        "collector_id": F.col("collector_id"),
        "advisor_id": F.col("advisor_id"),
        "product": F.col("product"),
        "loan_label": F.col("loan_label"),
        "supplier_flag": supplier_flag(codes),
        "revolving_note": F.coalesce(F.col("new_note"), F.lit("")),
        "last_increase": F.col("last_increase"),
        "largest_increase": fail_if(
            bad_increase,
            F.col("largest_increase"),
            F.concat(F.lit("unparseable increase note for account "), F.col("account")),
        ),
        "increases": F.coalesce(F.col("increases"), F.lit(0)).cast("bigint"),
        "idle_days": F.col("idle_days"),
        "scheme_label": F.col("scheme_label"),
    }
    return report.select(*[columns[c].alias(c) for c in REPORT_COLUMNS])


# --------------------------------------------------------- jobs over a table root


def _tables(spark: SparkSession, root: str) -> Tables:
    pin_utc(spark)
    return Tables(spark, root)


def eligible_loans_job(spark: SparkSession, root: str) -> DataFrame:
    """Approved loans: loan_id, account, amount, scheme_id."""
    t = _tables(spark, root)
    return eligible_loans(t.loans).select("loan_id", "account", "amount", "scheme_id")


def loan_aging_balances_job(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 15)) -> DataFrame:
    """Ten aging sums per loan at ``as_of``."""
    t = _tables(spark, root)
    out = aging_balances(t.drawdowns, t.installments, t.installment_lines, as_of)
    return out.select("loan_id", *[name for name, _, _ in AGING_SUMS])


def loan_next_due_date_job(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 15)) -> DataFrame:
    """Earliest due date on or after ``as_of`` per loan with scheduled lines."""
    t = _tables(spark, root)
    sched = scheduled_installments(t.drawdowns, t.installments, t.installment_lines)
    return sched.groupBy("loan_id").agg(
        F.min(F.when(F.col("due_date") >= date_lit(as_of), F.col("due_date"))).alias("next_due_date")
    )


def loan_overdue_installments_job(
    spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 15)
) -> DataFrame:
    """Distinct pending installments fallen due before ``as_of`` per loan with scheduled lines."""
    t = _tables(spark, root)
    sched = scheduled_installments(t.drawdowns, t.installments, t.installment_lines)
    overdue = (F.col("status") == PORTFOLIO.pending_status) & (F.col("due_date") < date_lit(as_of))
    return sched.groupBy("loan_id").agg(
        F.count_distinct(F.when(overdue, F.col("installment_id"))).cast("bigint").alias("overdue_installments")
    )


def loan_payment_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Paid installments and latest payment date per loan."""
    t = _tables(spark, root)
    return payment_summary(t.installments)


def loan_drawdown_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Live drawdowns per loan, 0 when none."""
    t = _tables(spark, root)
    return (
        t.loans.select("loan_id")
        .join(drawdown_counts(t.drawdowns), "loan_id", "left")
        .select("loan_id", F.coalesce(F.col("drawdowns"), F.lit(0)).cast("bigint").alias("drawdowns"))
    )


def account_active_label_job(spark: SparkSession, root: str) -> DataFrame:
    """Greatest active-drawdown credit label per loan account."""
    t = _tables(spark, root)
    ids = resolve_codes(t.catalog_codes, [("concept", PORTFOLIO.label_concept)])
    active_ids = t.catalog_codes.where(
        (F.col("catalog") == "drawdown_status") & (F.col("code") == PORTFOLIO.active_drawdown)
    ).select("id")
    labels = account_labels(
        t.loans, t.drawdowns, t.loan_attrs, ids[("concept", PORTFOLIO.label_concept)], active_ids
    )
    return t.loans.select("account").join(labels, "account", "left")


def account_limit_increases_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest increase date, largest amount and count per loan account."""
    t = _tables(spark, root)
    inc = (
        t.audit_log.where(F.col("log_type_id") == PORTFOLIO.limit_increase_log_type)
        .groupBy("account")
        .agg(
            F.max(utc_date("created_at")).alias("last_increase"),
            F.max(strict_note_amount("note")).alias("largest_increase"),
            F.count(F.lit(1)).alias("increases"),
        )
    )
    return (
        t.loans.select("account")
        .join(inc, "account", "left")
        .select(
            "account",
            "last_increase",
            "largest_increase",
            F.coalesce(F.col("increases"), F.lit(0)).cast("bigint").alias("increases"),
        )
    )


def loan_attribute_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Decoded payment frequency and funding source per approved loan."""
    t = _tables(spark, root)
    ids = resolve_portfolio_codes(t.catalog_codes)
    per_loan = attribute_values(t.loan_attrs, ids["frequency"], ids["funding"])
    out = eligible_loans(t.loans).select("loan_id").join(per_loan, "loan_id", "left")
    out = decode_attributes(out, t.catalog_codes)
    return out.select("loan_id", "payment_period", "funding_source")


def client_type_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Client-type name of every summary position."""
    t = _tables(spark, root)
    pos = summary_positions(t.positions).select("account", "client_type_id")
    dec = catalog_decoder(t.catalog_codes, "client_type", prefix="ct")
    return lookup_value(pos, "client_type_id", dec, "client_type", prefix="ct")


def catalog_code_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the business codes the jobs use; NULL when missing, an error when repeated."""
    from ledgerline.operators.relational import resolve_codes_frame

    t = _tables(spark, root)
    pairs = [
        ("concept", PORTFOLIO.frequency_concept),
        ("concept", PORTFOLIO.funding_concept),
        ("concept", PORTFOLIO.label_concept),
        ("log_type", PORTFOLIO.new_date_log),
        ("log_type", PORTFOLIO.previous_date_log),
        ("drawdown_status", PORTFOLIO.active_drawdown),
        ("concept", "SIN_CODIGO"),
    ]
    return resolve_codes_frame(t.catalog_codes, pairs)


def position_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Clamped days overdue and supplier label per position and loan."""
    t = _tables(spark, root)
    return position_flags(t.positions, t.loans)


def loan_report_header_job(spark: SparkSession, root: str) -> DataFrame:
    """Approved loans with every report partner; loans missing one are dropped."""
    t = _tables(spark, root)
    return report_header(t.loans, t.applications, t.positions, t.catalog_codes).select(
        "loan_id", "account", "amount", "branch_id", "person_id", "product", "scheme_label",
        "rating", "collector_id", "advisor_id",
    )


def installment_line_detail_job(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every installment of every drawdown."""
    t = _tables(spark, root)
    return installment_line_detail(t.drawdowns, t.installments, t.installment_lines)


def account_date_notes_job(spark: SparkSession, root: str) -> DataFrame:
    """New-date by previous-date log entry pairs of each approved loan's account."""
    t = _tables(spark, root)
    ids = resolve_portfolio_codes(t.catalog_codes)
    base = eligible_loans(t.loans).select("loan_id", "account")
    out = with_date_notes(base, t.audit_log, ids["new_date"], ids["previous_date"])
    return out.select("loan_id", "account", "new_log_id", "new_note", "previous_log_id", "previous_note")


def contract_date_from_notes_job(spark: SparkSession, root: str) -> DataFrame:
    """Contract date per approved loan and previous-date entry: the note's date, else the loan's."""
    t = _tables(spark, root)
    ids = resolve_portfolio_codes(t.catalog_codes)
    prev = log_entries(t.audit_log, ids["previous_date"], "previous")
    base = eligible_loans(t.loans).select("loan_id", "account", "contract_date")
    out = base.join(prev, F.col("account") == F.col("__previous_account"), "left")
    return out.select(
        "loan_id", "previous_log_id", override_date("previous_note", "contract_date").alias("contract_date")
    )


def latest_drawdown_idle_days_job(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 15)) -> DataFrame:
    """Days since each loan's highest-numbered drawdown was created."""
    t = _tables(spark, root)
    return idle_days(t.loans, t.drawdowns, as_of)


def aging_backfill_month_ends_job(spark: SparkSession, root: str) -> DataFrame:
    """Aging sums at each month end of January to June 2026, from one pass over the lines."""
    t = _tables(spark, root)
    dates = [
        dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31),
        dt.date(2026, 4, 30), dt.date(2026, 5, 31), dt.date(2026, 6, 30),
    ]
    return aging_balances_for_dates(t.drawdowns, t.installments, t.installment_lines, dates)


def portfolio_balance_report_job(
    spark: SparkSession,
    root: str,
    as_of: dt.date = dt.date(2026, 6, 15),
    target: str | None = None,
) -> DataFrame:
    """Build the report and write it over the report table; returns its rows by account.

    The table is created all-nullable when absent; rows are conformed to its
    schema; an empty report leaves the table as it was; a failed write keeps the
    previous contents.
    """
    from ledgerline.session import default_target
    from ledgerline.sinks.tables import ensure_table, overwrite_table

    t = _tables(spark, root)
    report = portfolio_report(
        t.loans, t.applications, t.positions, t.drawdowns, t.installments, t.installment_lines,
        t.audit_log, t.loan_attrs, t.catalog_codes, as_of,
    )
    target = target or default_target(spark, root, "portfolio_balance_report")
    # A missing table gets the report's own (all-nullable) schema: write the rows
    # directly, and create it empty only when there are none.
    if not overwrite_table(report, target, skip_if_empty=True, sanitize=True):
        ensure_table(spark, target, report.schema)
        return report.where(F.lit(False))
    return spark.read.parquet(target).orderBy(F.asc_nulls_last("account"))
