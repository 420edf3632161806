"""Table writes: staged replacement, guards, upsert rules, appends and extracts."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sinks.snapshots import freeze_snapshot
from ledgerline.sinks.tables import (
    append_by_name,
    copy_by_position,
    ensure_table,
    overwrite_table,
    reset_table,
    write_replacing,
)
from ledgerline.sinks.upsert import MergeConflictError, upsert
from ledgerline.sources.extracts import MissingExtractError, export_ndjson, read_ndjson

SCHEMA = "application_id bigint, branch_id int, product_id bigint"


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple((x is None, x) for x in r))


def test_failed_overwrite_keeps_old_contents(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    write_replacing(spark.createDataFrame([(1, 10, 100)], SCHEMA), path)
    bad = spark.createDataFrame([(2, 20, 200)], SCHEMA).withColumn(
        "branch_id", F.when(F.col("application_id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("branch_id"))
    )
    with pytest.raises(Exception, match="boom"):
        overwrite_table(bad, path, skip_if_empty=False)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, 10, 100)]
    leftovers = [n for n in os.listdir(tmp_dir) if n != "t"]
    assert leftovers == []


def test_guarded_overwrite_skips_empty_input(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    write_replacing(spark.createDataFrame([(1, 10, 100)], SCHEMA), path)
    empty = spark.createDataFrame([], SCHEMA)
    assert overwrite_table(empty, path, skip_if_empty=True) is False
    assert spark.read.parquet(path).count() == 1
    assert overwrite_table(empty, path, skip_if_empty=False) is True
    assert spark.read.parquet(path).count() == 0


def test_overwrite_keeps_the_target_schema(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    ensure_table(spark, path, T.StructType.fromDDL(SCHEMA))
    new = spark.createDataFrame([("5", 7, "x")], "branch_id string, application_id bigint, extra string")
    overwrite_table(new, path)
    out = spark.read.parquet(path)
    assert out.columns == ["application_id", "branch_id", "product_id"]
    assert [tuple(r) for r in out.collect()] == [(7, 5, None)]


def test_ensure_table_is_all_nullable_and_leaves_existing(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    strict = T.StructType([T.StructField("a", T.LongType(), False)])
    assert ensure_table(spark, path, strict) is True
    assert spark.read.parquet(path).schema.fields[0].nullable is True
    assert ensure_table(spark, path, T.StructType.fromDDL("b string")) is False
    assert spark.read.parquet(path).columns == ["a"]


def test_upsert_rules(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    target = [(1, 10, 100), (1, 11, 101), (2, 20, 200), (None, 0, 0)]
    write_replacing(spark.createDataFrame(target, SCHEMA), path)
    changes = spark.createDataFrame([(1, 99, None), (3, 30, 300), (3, 31, 301), (None, 5, 5)], SCHEMA)
    out = upsert(spark, path, changes, "application_id")
    assert _rows(out) == _rows(spark.createDataFrame(
        [(1, 99, None), (1, 99, None), (2, 20, 200), (3, 30, 300), (3, 31, 301), (None, 0, 0), (None, 5, 5)], SCHEMA
    ))


def test_upsert_conflict_fails_before_writing(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    write_replacing(spark.createDataFrame([(1, 10, 100)], SCHEMA), path)
    changes = spark.createDataFrame([(1, 1, 1), (1, 2, 2)], SCHEMA)
    with pytest.raises(MergeConflictError):
        upsert(spark, path, changes, "application_id")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, 10, 100)]


def test_upsert_twice_equals_once(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    write_replacing(spark.createDataFrame([(1, 10, 100), (2, 20, 200)], SCHEMA), path)
    changes = spark.createDataFrame([(2, 21, None), (4, 40, 400)], SCHEMA).checkpoint()
    once = _rows(upsert(spark, path, changes, "application_id"))
    twice = _rows(upsert(spark, path, changes, "application_id"))
    assert once == twice


def test_append_by_name_and_copy_by_position(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    write_replacing(spark.createDataFrame([(1, 10, 100)], SCHEMA), path)
    append_by_name(spark.createDataFrame([(2, 5)], "product_id bigint, application_id bigint"), path)
    assert _rows(spark.read.parquet(path)) == _rows(spark.createDataFrame([(1, 10, 100), (5, None, 2)], SCHEMA))
    other = f"{tmp_dir}/o"
    ensure_table(spark, other, T.StructType.fromDDL("x bigint, y int, z bigint"))
    copy_by_position(spark.read.parquet(path), other)
    assert spark.read.parquet(other).columns == ["x", "y", "z"]
    assert spark.read.parquet(other).count() == 2


def test_reset_table_both_modes(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    write_replacing(spark.createDataFrame([(1, 10, 100)], SCHEMA), path)
    reset_table(spark, path)
    assert spark.read.parquet(path).count() == 0
    assert spark.read.parquet(path).columns == ["application_id", "branch_id", "product_id"]
    reset_table(spark, path, T.StructType.fromDDL("employee_id bigint, scale int"))
    assert spark.read.parquet(path).schema.simpleString() == "struct<employee_id:bigint,scale:int>"


def test_freeze_snapshot_gate(spark, tmp_dir):
    day = dt.date(2026, 6, 20)
    src = spark.createDataFrame(
        [(1, day, dt.date(2026, 6, 21)), (2, dt.date(2026, 6, 19), day), (3, dt.date(2026, 6, 19), day)],
        "id bigint, run_date date, process_date date",
    )
    path = f"{tmp_dir}/t"
    write_replacing(spark.createDataFrame([(9, day, day)], "id bigint, run_date date, process_date date"), path)
    assert freeze_snapshot(src.where("id > 1"), path, day, "run_date", "process_date") is False
    assert [r.id for r in spark.read.parquet(path).collect()] == [9]
    assert freeze_snapshot(src, path, day, "run_date", "process_date") is True
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [2, 3]


def test_extract_round_trip_and_replacement(spark, tmp_dir):
    # Made-up audit entries: a long Unicode note, a NULL note and microsecond times.
    rows = [
        (1, 2, "0010000000001", "ñandú " * 3000, dt.datetime(2026, 6, 1, 8, 0, 0, 123456, tzinfo=dt.timezone.utc)),
        (2, 16, None, None, dt.datetime(2026, 6, 2, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)),
        (3, 16, " x ", " 12.50 ", dt.datetime(2025, 5, 17, 0, 0, 0, 1, tzinfo=dt.timezone.utc)),
    ]
    schema = "log_id bigint, log_type_id int, account string, note string, created_at timestamp"
    df = spark.createDataFrame(rows, schema)
    day = dt.date(2026, 6, 15)
    path = export_ndjson(df, tmp_dir, "warehouse", "audit_log", day, max_records_per_file=1)
    sizes = [sum(1 for _ in open(os.path.join(path, n))) for n in os.listdir(path) if n.endswith(".json")]
    assert max(sizes) == 1 and sum(sizes) == 3
    back = read_ndjson(spark, path, df.schema)
    assert _rows(back) == _rows(df)
    path2 = export_ndjson(df.where("log_id = 1"), tmp_dir, "warehouse", "audit_log", day)
    assert path2 == path
    assert read_ndjson(spark, path, df.schema).count() == 1


def test_extract_load_rejects_missing_files_and_bad_values(spark, tmp_dir):
    schema = T.StructType.fromDDL("loan_id bigint, amount decimal(18,2)")
    with pytest.raises(MissingExtractError):
        read_ndjson(spark, f"{tmp_dir}/nothing", schema)
    os.makedirs(f"{tmp_dir}/x")
    with open(f"{tmp_dir}/x/part-0.json", "w") as fh:
        fh.write('{"loan_id": 1, "amount": 10.5, "note": "ignored"}\n{"loan_id": 2}\n')
    got = sorted(read_ndjson(spark, f"{tmp_dir}/x", schema).collect())
    assert got == [(1, Decimal("10.50")), (2, None)]
    with open(f"{tmp_dir}/x/part-1.json", "w") as fh:
        fh.write('{"loan_id": "three", "amount": 1}\n')
    with pytest.raises(Exception):
        read_ndjson(spark, f"{tmp_dir}/x", schema).collect()


def test_overwrite_keeps_text_values_unless_sanitized(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    schema = "id bigint, note string"
    ensure_table(spark, path, T.StructType.fromDDL(schema))
    rows = spark.createDataFrame([(1, "None"), (2, "nan"), (3, "")], schema)
    overwrite_table(rows, path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "None"), (2, "nan"), (3, "")]
    overwrite_table(rows, path, sanitize=True)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, None), (2, None), (3, "")]


def test_partitioned_upsert_rewrites_only_touched_partitions(spark, tmp_dir):
    from ledgerline.sinks.upsert import upsert_partitioned

    schema = "id bigint, day date, v string"
    d1, d2, d3 = dt.date(2026, 6, 1), dt.date(2026, 6, 2), dt.date(2026, 6, 3)
    path = f"{tmp_dir}/t"
    spark.createDataFrame([(1, d1, "a"), (2, d1, "b"), (3, d2, "c")], schema).write.partitionBy("day").parquet(path)
    untouched = sorted(os.listdir(f"{path}/day=2026-06-02"))
    changes = spark.createDataFrame([(2, d1, "B"), (4, d3, "d"), (None, d1, "n")], schema)
    assert upsert_partitioned(spark, path, changes, "id", "day") == 2
    got = sorted(spark.read.parquet(path).select("id", "day", "v").collect(), key=lambda r: (r.id is None, r.id))
    assert [tuple(r) for r in got] == [(1, d1, "a"), (2, d1, "B"), (3, d2, "c"), (4, d3, "d"), (None, d1, "n")]
    assert sorted(os.listdir(f"{path}/day=2026-06-02")) == untouched
    with pytest.raises(MergeConflictError):
        upsert_partitioned(spark, path, spark.createDataFrame([(1, d1, "x"), (1, d1, "y")], schema), "id", "day")
    assert spark.read.parquet(path).count() == 5
