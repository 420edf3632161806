"""A feed whose daily extracts overlap lands each entry once, however it is cut into batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import LOG, rows
from ledgerline.streaming.feeds import land_feed

FIRST = dt.date(2026, 6, 1)


def deliver(spark, feed, day, name=""):
    """The extract of one day: entries of that day and the day before, two an hour."""
    since = dt.datetime.combine(day - dt.timedelta(days=1), dt.time(0))
    entries = [(int((since - dt.datetime(2026, 1, 1)).total_seconds()) // 1800 + i, 1, "same", None, since + dt.timedelta(minutes=30 * i)) for i in range(66)]
    spark.createDataFrame(entries, LOG).repartition(2).write.mode("append").parquet(f"{feed}/run_date={day}")
    return {(e[0], day) for e in entries}


@pytest.mark.parametrize("files", [None, 1])
def test_restarts_batches_and_repeated_deliveries_change_nothing(spark, tmp_dir, files):
    feed, target, expected, found = f"{tmp_dir}/feed", f"{tmp_dir}/log", {}, None
    schema = spark.createDataFrame([], LOG).schema
    days = [FIRST + dt.timedelta(days=i) for i in range(4)]
    for i, day in enumerate([*days, days[-1]]):
        for key, run in deliver(spark, feed, day):
            expected.setdefault(key, run)
        if i != 1:  # once, two runs wait for the stream
            found = land_feed(spark, feed, target, schema, "log_id", "created_at", files)
    assert sorted((r.log_id, r.first_run) for r in found.collect()) == sorted(expected.items())
    again = land_feed(spark, feed, target, schema, "log_id", "created_at", files)
    assert rows(again) == rows(found) and again.columns == [*schema.names, "first_run"]


def test_an_empty_feed_lands_nothing(spark, tmp_dir):
    schema = spark.createDataFrame([], LOG).schema
    spark.createDataFrame([], schema).withColumn("run_date", F.lit("2026-06-01")).write.parquet(f"{tmp_dir}/feed/run_date=2026-06-01")
    assert land_feed(spark, f"{tmp_dir}/feed", f"{tmp_dir}/log", schema, "log_id", "created_at").collect() == []
