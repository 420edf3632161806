"""Merges replace only the files that hold a changed key, and never lose the old rows."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.sinks import files
from ledgerline.sinks.files import take_back_unfinished
from ledgerline.sinks.upsert import MergeConflictError, merge_by_file

SCHEMA = "k bigint, v string"


def data_files(path):
    return {n: os.stat(f"{path}/{n}").st_mtime_ns for n in os.listdir(path) if n.endswith(".parquet") and n[0] not in "_."}


def contents(spark, path):
    return sorted((tuple(r) for r in spark.read.parquet(path).collect()), key=str)


@pytest.fixture()
def table(spark, tmp_dir):
    """1,000 rows in 100 files, in the order of their keys."""
    path = f"{tmp_dir}/t"
    spark.range(1000).repartitionByRange(100, "id").selectExpr("id AS k", "concat('old ', id) AS v").write.parquet(path)
    assert len(data_files(path)) == 100
    return path


def test_untouched_files_stay_as_they_are(spark, table):
    before = data_files(table)
    changes = spark.createDataFrame([(5, "new"), (6, None), (995, "new"), (2000, "more"), (None, "keyless")], SCHEMA)
    replaced = merge_by_file(spark, table, changes, "k", deleted=spark.createDataFrame([(7,), (7,), (3000,), (None,)], "k bigint"))
    after = data_files(table)
    assert 2 <= len(replaced) <= 3
    assert {n: t for n, t in before.items() if n not in replaced}.items() <= after.items()
    assert not set(replaced) & set(after)
    expected = {i: f"old {i}" for i in range(1000) if i != 7} | {5: "new", 6: None, 995: "new", 2000: "more", None: "keyless"}
    assert contents(spark, table) == sorted(expected.items(), key=str)


def test_new_rows_touch_no_file(spark, table):
    before = data_files(table)
    assert merge_by_file(spark, table, spark.createDataFrame([(5000, "a"), (5000, "b")], SCHEMA), "k") == []
    assert before.items() <= data_files(table).items()
    assert spark.read.parquet(table).count() == 1002
    assert merge_by_file(spark, table, spark.createDataFrame([], SCHEMA), "k") == []


def test_a_deletion_and_a_change_of_one_row_conflict(spark, table):
    with pytest.raises(MergeConflictError):
        merge_by_file(spark, table, spark.createDataFrame([(5, "new")], SCHEMA), "k", deleted=spark.createDataFrame([(5,)], "k bigint"))


def test_all_rows_can_be_deleted(spark, table):
    merge_by_file(spark, table, spark.createDataFrame([], SCHEMA), "k", deleted=spark.range(1000).select(F.col("id").alias("k")))
    assert contents(spark, table) == [] and spark.read.parquet(table).columns == ["k", "v"]


def test_failed_merges_keep_the_old_rows(spark, table, monkeypatch):
    old = contents(spark, table)
    broken = spark.createDataFrame([(5, "new")], SCHEMA).withColumn("v", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(Exception, match="boom"):
        merge_by_file(spark, table, broken, "k")
    assert contents(spark, table) == old

    real, calls = files._rename, []

    def fail_midway(spark, src, dst):
        calls.append(dst)
        if "/merged-" in dst:
            raise OSError("made-up failure of a rename")
        real(spark, src, dst)

    monkeypatch.setattr(files, "_rename", fail_midway)
    with pytest.raises(OSError):
        merge_by_file(spark, table, spark.createDataFrame([(5, "new"), (500, "new")], SCHEMA), "k")
    assert any("_replaced-" in x for x in calls)
    assert contents(spark, table) == old


def test_merges_of_a_dead_process_are_taken_back(spark, table):
    old = contents(spark, table)
    tag, names = "0" * 32, sorted(data_files(table))
    # One old file already out of sight, one of two new files already in place.
    os.rename(f"{table}/{names[0]}", f"{table}/_replaced-{tag}-{names[0]}")
    new = f"{table}-new"
    spark.createDataFrame([(0, "new"), (1, "new")], SCHEMA).repartition(2, "k").write.parquet(new)
    a, b = sorted(data_files(new))[:2] if len(data_files(new)) > 1 else [*data_files(new)] * 2
    os.rename(f"{new}/{a}", f"{table}/merged-{tag}-0-{a}")
    if a != b:
        os.rename(f"{new}/{b}", f"{table}/_merged-{tag}-0-{b}")
    else:
        open(f"{table}/_merged-{tag}-0-{b}", "w").close()
    assert contents(spark, table) != old
    assert take_back_unfinished(spark, table) == 1
    assert contents(spark, table) == old
    assert take_back_unfinished(spark, table) == 0
