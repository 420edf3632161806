"""Command line.

Run one job over a folder of source tables:

    python -m ledgerline <job> <tables_dir> [--master local[8]] [--out DIR] [--show N]

Run the daily steps for one date, writing under a warehouse folder that holds the
live allowance table (``<warehouse>/allowance``):

    python -m ledgerline daily <tables_dir> <warehouse> --as-of 2026-06-01 [--roles 21,22]

Without ``--out`` a job's first ``--show`` rows are printed; with it they are
written as Parquet to ``DIR``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from ledgerline.jobs import JOBS
from ledgerline.session import build_session


def run_daily(argv: list[str]) -> int:
    from ledgerline.plans.daily import DailyTargets, daily_run
    from ledgerline.sources.parquet import read_table

    parser = argparse.ArgumentParser(prog="ledgerline daily")
    parser.add_argument("tables_dir")
    parser.add_argument("warehouse")
    parser.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    parser.add_argument("--roles", default="21,22")
    parser.add_argument("--bucket-rows", default=None, help="table of staff-bucket rows under tables_dir")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    wh = args.warehouse.rstrip("/")
    targets = DailyTargets(
        allowance=f"{wh}/allowance",
        allowance_history=f"{wh}/allowance_history",
        buckets=f"{wh}/staff_buckets",
        buckets_mirror=f"{wh}/staff_buckets_mirror",
        report=f"{wh}/portfolio_balance_report",
    )
    rows = read_table(spark, args.tables_dir, args.bucket_rows) if args.bucket_rows else None
    roles = [int(r) for r in args.roles.split(",") if r.strip()]
    daily_run(spark, args.tables_dir, targets, args.as_of, roles, rows).show(truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv[:1] == ["daily"]:
        return run_daily(argv[1:])
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--out", default=None)
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
