"""Past reports are kept by run date and compared with their reruns."""

import datetime as dt

from helpers import rows
from ledgerline.plans.history import keep_report, past_report, portfolio_report_history_job, read_history
from ledgerline.plans.portfolio import portfolio_balance_report_job

DAY, NEXT = dt.date(2026, 6, 14), dt.date(2026, 6, 15)


def test_a_rerun_replaces_only_its_own_date(spark, tmp_dir):
    path = f"{tmp_dir}/history"
    report = spark.createDataFrame([("a", 1), ("a", 1), ("b", None)], "account string, loans int")
    assert keep_report(report, path, DAY) and keep_report(report.limit(1), path, NEXT)
    assert not keep_report(report, path, DAY)
    assert not keep_report(report.where("false"), path, DAY)
    assert keep_report(report.distinct(), path, DAY)
    kept = read_history(spark, path, report)
    assert rows(past_report(kept, DAY)) == rows(report.distinct())
    assert rows(past_report(kept, NEXT)) == rows(report.limit(1))


def test_history_of_no_reports_is_empty(spark, tmp_dir):
    report = spark.createDataFrame([], "account string")
    assert not keep_report(report, f"{tmp_dir}/none", DAY)
    assert read_history(spark, f"{tmp_dir}/none", report).columns == ["run_date", "account"]


def test_a_kept_report_equals_a_fresh_one(spark, data_root, tmp_dir):
    tables = f"{data_root}/sf0.001"
    kept = portfolio_report_history_job(spark, tables, [DAY, NEXT, DAY], f"{tmp_dir}/history")
    for day in (DAY, NEXT):
        assert rows(past_report(kept, day)) == rows(portfolio_balance_report_job(spark, tables, day, f"{tmp_dir}/{day}"))
