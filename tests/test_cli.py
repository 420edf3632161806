"""The command line runs a named job and writes its rows."""

from ledgerline.__main__ import main


def test_job_writes_its_rows(spark, data_root, tmp_dir):
    out = f"{tmp_dir}/eligible"
    assert main(["eligible_loans", f"{data_root}/sf0.001", "--out", out]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["loan_id", "account", "amount", "scheme_id"]
    assert got.count() == spark.read.parquet(f"{data_root}/sf0.001/loans.parquet").where(
        "coalesce(validated, 0) = 3 AND coalesce(reviewed, 0) = 3").count()


def test_daily_command_runs_every_step(spark, data_root, tmp_dir, capsys):
    spark.read.parquet(f"{data_root}/sf0.001/allowance.parquet").write.parquet(f"{tmp_dir}/wh/allowance")
    assert main(["daily", f"{data_root}/sf0.001", f"{tmp_dir}/wh", "--as-of", "2026-06-01",
                 "--bucket-rows", "employees"]) == 0
    printed = capsys.readouterr().out
    for step in ("run_context", "monthly_rollover", "refresh_and_mirror", "weekly_allowance",
                 "portfolio_balance_report"):
        assert step in printed
