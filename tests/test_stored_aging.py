"""Stored aging balances after updates against full recomputation, and joins of bucketed tables."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from helpers import DD, INST, LINES, rows
from ledgerline.plans.portfolio import aging_balances
from ledgerline.plans.stored_aging import SUMS, Schedule, bucketed_aging, store_aging, update_aging
from ledgerline.sinks.bucketed import open_bucketed, write_bucketed

FIRST = dt.date(2026, 6, 10)


def made_up_days(spark, days):
    """Schedules of consecutive days; every day some rows change, come or go."""
    draw = random.Random(8)
    drawdowns = {(loan, n): draw.choice([0, 1, 2, None]) for loan in range(60) for n in (1, 2)}
    installments = {i: (draw.randrange(60), draw.choice([1, 2, None]), FIRST + dt.timedelta(days=draw.randint(-5, 8)), "PEND", None) for i in range(300)}
    lines = [(draw.randrange(300), draw.choice([47, 48, 51, 141, 204, 206]), Decimal(draw.randint(0, 999)) / 100, draw.choice([None, Decimal(1)]))
             for _ in range(900)]
    for _ in range(days):
        yield Schedule(
            spark.createDataFrame([(a, n, s, None) for (a, n), s in drawdowns.items()] + [(3, 1, 1, None)] * 2, DD),
            spark.createDataFrame([(i, *x) for i, x in installments.items()], INST),
            spark.createDataFrame(lines, LINES),
        )
        for key in draw.sample(sorted(drawdowns), 3):
            drawdowns[key] = draw.choice([0, 1])
        del drawdowns[draw.choice(sorted(drawdowns))], installments[draw.choice(sorted(installments))]
        for _ in range(4):
            at = draw.randrange(len(lines))
            lines[at] = (*lines[at][:3], Decimal(draw.randint(0, 500)) / 100)
        lines.pop(draw.randrange(len(lines)))


def test_updates_equal_full_recomputation(spark, tmp_dir):
    before, day, target = None, FIRST, f"{tmp_dir}/balances"
    for after in made_up_days(spark, 4):
        if before is None:
            store_aging(after, day, target)
        else:
            old = {r[0]: tuple(r)[1:] for r in spark.read.parquet(target).select("loan_id", *SUMS).collect()}
            changes = update_aging(spark, target, f"{tmp_dir}/changes", before, after, day, day + dt.timedelta(days=1)).collect()
            day += dt.timedelta(days=1)
            new = {r[0]: tuple(r)[1:] for r in spark.read.parquet(target).select("loan_id", *SUMS).collect()}
            told = {r.loan_id: r.change for r in changes}
            assert told == {k: "added" if k not in old else "removed" if k not in new else "changed"
                            for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
            assert 0 < len(told) < len(new)
        full = aging_balances(after.drawdowns, after.installments, after.lines, day).select("loan_id", *SUMS)
        assert rows(spark.read.parquet(target).select("loan_id", *SUMS)) == rows(full)
        before = after


def test_bucketed_tables_join_without_a_shuffle(spark, tmp_dir):
    schedule = next(made_up_days(spark, 1))
    write_bucketed(schedule.lines, tmp_dir, "installment_lines", "installment_id", 4)
    write_bucketed(schedule.installments, tmp_dir, "installments", "installment_id", 4)
    write_bucketed(schedule.drawdowns, tmp_dir, "drawdowns", "loan_id", 4)
    found = bucketed_aging(spark, tmp_dir, FIRST)
    assert rows(found) == rows(aging_balances(schedule.drawdowns, schedule.installments, schedule.lines, FIRST).select("loan_id", *SUMS))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = bucketed_aging(spark, tmp_dir, FIRST)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(loan_id" in plan and "hashpartitioning(installment_id" not in plan
    assert len([n for n in os.listdir(f"{tmp_dir}/installment_lines.by_installment_id.4") if n.endswith(".parquet")]) <= 4


def test_bucketed_tables_are_never_overwritten(spark, tmp_dir):
    write_bucketed(spark.range(5), tmp_dir, "t", "id", 2)
    with pytest.raises(Exception, match="non-empty directory"):
        write_bucketed(spark.range(6), tmp_dir, "t", "id", 2)
    assert open_bucketed(spark, tmp_dir, "t").count() == 5
    with pytest.raises(FileNotFoundError):
        open_bucketed(spark, tmp_dir, "other")
