"""Jobs that run directly over a folder of source tables, by name.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that write a
table put it under the session's warehouse folder and return what they wrote.
Run one from the command line with ``python -m ledgerline <name> <tables_dir>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import (
    allowance,
    audit_context,
    context,
    delinquency,
    exposure,
    funding,
    history,
    limit_usage,
    overdue_book,
    portfolio,
    position_archive,
    quality,
    snapshots,
    stored_aging,
    summaries,
)
from ledgerline.sources import change_sets, extracts
from ledgerline.streaming import figures

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # The report and its per-loan and per-account figures.
    "portfolio_balance_report": portfolio.portfolio_balance_report_job,
    "portfolio_report_history": history.portfolio_report_history_job,
    "eligible_loans": portfolio.eligible_loans_job,
    "loan_report_header": portfolio.loan_report_header_job,
    "installment_line_detail": portfolio.installment_line_detail_job,
    "loan_aging_balances": portfolio.loan_aging_balances_job,
    "loan_next_due_date": portfolio.loan_next_due_date_job,
    "loan_overdue_installments": portfolio.loan_overdue_installments_job,
    "loan_payment_summary": portfolio.loan_payment_summary_job,
    "loan_drawdown_count": portfolio.loan_drawdown_count_job,
    "latest_drawdown_idle_days": portfolio.latest_drawdown_idle_days_job,
    "account_active_label": portfolio.account_active_label_job,
    "account_limit_increases": portfolio.account_limit_increases_job,
    "loan_attribute_values": portfolio.loan_attribute_values_job,
    "client_type_lookup": portfolio.client_type_lookup_job,
    "catalog_code_resolution": portfolio.catalog_code_resolution_job,
    "position_flags": portfolio.position_flags_job,
    "account_date_notes": portfolio.account_date_notes_job,
    "contract_date_from_notes": portfolio.contract_date_from_notes_job,
    "aging_from_buckets": stored_aging.bucketed_aging_job,
    "aging_backfill_month_ends": portfolio.aging_backfill_month_ends_job,
    # Allowance inputs.
    "active_employees_in_roles": allowance.active_employees_in_roles_job,
    "factor_rows_on_lag_day": allowance.factor_rows_on_lag_day_job,
    "employee_bucket_factor": allowance.employee_bucket_factor_job,
    "employee_full_names": allowance.employee_full_names_job,
    "allowance_band_matches": allowance.allowance_band_matches_job,
    "employees_without_allowance": allowance.employees_without_allowance_job,
    "allowance_backtest": allowance.allowance_backtest_job,
    # Context and snapshots.
    "calendar_fields": context.calendar_fields_job,
    "run_context": context.run_context_job,
    "count_rows_for_day": snapshots.count_rows_for_day_job,
    "position_periods": position_archive.position_periods_job,
    "archived_positions_per_day": position_archive.archived_positions_per_day_job,
    # Replication reads.
    "incremental_change_set": change_sets.incremental_change_set_job,
    "table_extract_ndjson": extracts.table_extract_ndjson_job,
    "warehouse_extract_manifest": extracts.warehouse_extract_manifest_job,
    # Data checks.
    "loan_attribute_conflicts": quality.loan_attribute_conflicts_job,
    "unparseable_log_notes": quality.unparseable_log_notes_job,
    "duplicate_summary_positions": quality.duplicate_summary_positions_job,
    "orphan_positions": quality.orphan_positions_job,
    "allowance_band_overlaps": quality.allowance_band_overlaps_job,
    "loans_dropped_from_report": quality.loans_dropped_from_report_job,
    "installments_without_lines": quality.installments_without_lines_job,
    "allowance_repeat_rows": quality.allowance_repeat_rows_job,
    "aging_reconciliation": quality.aging_reconciliation_job,
    # The audit log with what it is about.
    "audit_entries_with_loans": audit_context.audit_entries_with_loans_job,
    # Summaries.
    "branch_portfolio_summary": summaries.branch_portfolio_summary_job,
    "collector_portfolio_summary": summaries.collector_portfolio_summary_job,
    "product_portfolio_summary": summaries.product_portfolio_summary_job,
    "rating_overdue_profile": summaries.rating_overdue_profile_job,
    "portfolio_overdue_buckets": summaries.portfolio_overdue_buckets_job,
    "portfolio_month_end_indicators": summaries.portfolio_month_end_indicators_job,
    "allowance_cost_by_role": summaries.allowance_cost_by_role_job,
    "audit_log_daily_type_counts": summaries.audit_log_daily_type_counts_job,
    "drawdown_status_summary": summaries.drawdown_status_summary_job,
    "late_paid_installments": summaries.late_paid_installments_job,
    "limit_increase_monthly": summaries.limit_increase_monthly_job,
    "approx_accounts_by_log_type": summaries.approx_accounts_by_log_type_job,
    "approx_amount_quantiles_by_product": summaries.approx_amount_quantiles_by_product_job,
    # Delinquency over time and who holds the portfolio.
    "overdue_roll_rates": delinquency.overdue_roll_rates_job,
    "vintage_delinquency": delinquency.vintage_delinquency_job,
    "bucket_balance_breakdown": exposure.bucket_balance_breakdown_job,
    "credit_limit_history": exposure.credit_limit_history_job,
    "limit_usage_at_drawdown": limit_usage.limit_usage_at_drawdown_job,
    "overdue_book_history": overdue_book.overdue_book_history_job,
    "funding_maturity_ladder": funding.funding_maturity_ladder_job,
    # Continuously maintained figures.
    "limit_increases_stream": figures.limit_increases_stream_job,
    "factor_daily_max_stream": figures.factor_daily_max_stream_job,
    "position_latest_stream": figures.position_latest_stream_job,
    "audit_log_append_stream": figures.audit_log_append_stream_job,
}
