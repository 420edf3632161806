"""Snapshots kept as changes, and counts from file footers."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import rows
from ledgerline.sinks.row_versions import recorded_days, record_snapshot, row_changes, row_periods, snapshot_of
from ledgerline.sources.footers import stored_rows

SCHEMA = "k int, v string, `odd name` double"


def day(n):
    return dt.date(2026, 6, n)


def test_every_past_day_comes_back_as_it_was(spark, tmp_dir):
    draw, target = random.Random(5), f"{tmp_dir}/versions"
    held, copies = [(i, "x", 0.5) for i in range(30)] + [(1, None, None)] * 3, {}
    for n in (1, 2, 3, 5):
        copies[n] = spark.createDataFrame(held, SCHEMA)
        record_snapshot(copies[n], target, day(n))
        held = [x for x in held if draw.random() > 0.1] + [(draw.randrange(30), draw.choice(["x", "y", None]), 0.5) for _ in range(3)]
    for n, df in copies.items():
        assert rows(snapshot_of(spark, target, day(n))) == rows(df)
        valid = row_periods(row_changes(spark, target)).where(F.lit(day(n)).between(F.col("valid_from"), F.coalesce("valid_to", F.lit(day(30)))))
        assert valid.agg(F.sum("copies")).first()[0] == df.count()
    assert rows(snapshot_of(spark, target, day(4))) == rows(copies[3])
    assert recorded_days(spark, target) == [day(1), day(2), day(3), day(5)]
    with pytest.raises(ValueError, match="no snapshot"):
        snapshot_of(spark, target, dt.date(2026, 5, 31))


def test_a_day_adds_only_its_changes_and_can_be_recorded_again(spark, tmp_dir):
    target = f"{tmp_dir}/versions"
    first = spark.range(1000).withColumn("v", F.lit("a"))
    assert record_snapshot(first, target, day(1)) == 1000
    assert record_snapshot(first, target, day(2)) == 0
    assert record_snapshot(first.where("id > 1"), target, day(3)) == 2
    assert record_snapshot(first.where("id > 0"), target, day(3)) == 1
    assert snapshot_of(spark, target, day(3)).count() == 999
    with pytest.raises(ValueError, match="builds on"):
        record_snapshot(first, target, day(2))
    with pytest.raises(ValueError, match="columns differ"):
        record_snapshot(first.drop("v"), target, day(4))
    with pytest.raises(ValueError, match="named"):
        record_snapshot(first.withColumn("copies", F.lit(1)), target, day(4))


def test_an_empty_day_empties_the_snapshot(spark, tmp_dir):
    target = f"{tmp_dir}/versions"
    df = spark.createDataFrame([(1, "a", 1.0)], SCHEMA)
    record_snapshot(df.where("false"), target, day(1))
    record_snapshot(df, target, day(2))
    record_snapshot(df.where("false"), target, day(3))
    assert [snapshot_of(spark, target, day(n)).count() for n in (1, 2, 3)] == [0, 1, 0]


def test_counts_come_from_footers(spark, tmp_dir):
    spark.range(100).selectExpr("id", "date_add(date'2026-06-01', int(id % 3)) AS d").write.partitionBy("d").parquet(f"{tmp_dir}/t")
    found = stored_rows(spark, f"{tmp_dir}/t", "d")
    assert {r.d: r.row_count for r in found.collect()} == {day(1): 34, day(2): 33, day(3): 33}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedAggregation: [COUNT(*)]" in plan
    assert found.where(F.col("d") == day(2)).first().row_count == 33
