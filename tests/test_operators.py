"""Hand-built rows for the relational operators and column functions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import full_name, override_date, strict_note_amount
from ledgerline.operators.conform import conform
from ledgerline.operators.relational import (
    DuplicateCodeError,
    anti_join_not_in,
    filter_day,
    filter_in_list,
    join_band,
    latest_per_group,
    resolve_codes,
)


def test_conform_adds_drops_reorders_and_casts(spark):
    target = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("ratio", T.DoubleType()),
        T.StructField("day", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("missing", T.IntegerType()),
    ])
    src = spark.createDataFrame(
        [("12.0", "10.50", "NaN", "2026-06-15", "", "x"),
         ("7", "nan", "bad", "not a date", "<NA>", "y"),
         ("junk", "", "1.5", None, "None", "z")],
        "id string, amount string, ratio string, day string, name string, extra string",
    )
    out = conform(src, target)
    assert out.columns == [f.name for f in target.fields]
    assert [f.dataType for f in out.schema.fields] == [f.dataType for f in target.fields]
    got = sorted(out.collect(), key=lambda r: (r.id is None, r.id))
    assert got[0] == (7, None, None, None, None, None)
    assert got[1] == (12, Decimal("10.50"), None, dt.date(2026, 6, 15), "", None)
    assert got[2] == (None, None, 1.5, None, None, None)
    # Conforming twice equals conforming once.
    assert sorted(conform(out, target).collect(), key=str) == sorted(out.collect(), key=str)


def test_conform_fails_on_fractions_and_decimal_junk(spark):
    target = T.StructType([T.StructField("n", T.LongType())])
    with pytest.raises(Exception, match="fraction"):
        conform(spark.createDataFrame([("12.5",)], "n string"), target).collect()
    money = T.StructType([T.StructField("n", T.DecimalType(18, 2))])
    with pytest.raises(Exception, match="cannot read"):
        conform(spark.createDataFrame([("ten",)], "n string"), money).collect()


def test_resolve_codes_missing_and_duplicate(spark):
    cat = spark.createDataFrame(
        [("concept", 11, "A"), ("concept", 12, "B"), ("concept", 13, "B"), ("log_type", 1, "A ")],
        "catalog string, id bigint, code string",
    )
    got = resolve_codes(cat, [("concept", "A"), ("log_type", "A"), ("concept", "Z")])
    assert got == {("concept", "A"): 11, ("log_type", "A"): None, ("concept", "Z"): None}
    with pytest.raises(DuplicateCodeError):
        resolve_codes(cat, [("concept", "B")])


def test_anti_join_not_in_semantics(spark):
    staff = spark.createDataFrame([(1,), (2,), (None,)], "employee_id bigint")
    empty = spark.createDataFrame([], "employee_id bigint")
    with_null = spark.createDataFrame([(1,), (None,)], "employee_id bigint")
    plain = spark.createDataFrame([(1,), (1,)], "employee_id bigint")
    assert sorted(anti_join_not_in(staff, empty, "employee_id").collect(), key=str) == sorted(
        staff.collect(), key=str)
    assert anti_join_not_in(staff, with_null, "employee_id").collect() == []
    assert [r[0] for r in anti_join_not_in(staff, plain, "employee_id").collect()] == [2]


def test_join_band_inclusive_overlaps_and_gaps(spark):
    staff = spark.createDataFrame(
        [(1, 21, 40.0), (2, 21, 45.0), (3, 21, 30.0), (4, 22, 0.0)], "employee_id bigint, role_id bigint, factor double"
    )
    bands = spark.createDataFrame(
        [(21, "A", 0.0, 40.0), (21, "B", 30.0, 60.0), (21, "C", 80.0, 500.0)],
        "band_role_id bigint, band_code string, range_start double, range_end double",
    )
    out = join_band(staff, bands, "role_id", "band_role_id", "factor", "range_start", "range_end")
    got = sorted((r.employee_id, r.band_code) for r in out.collect())
    # 40 sits on both bounds, 30 in the overlap; role 22 has no band.
    assert got == [(1, "A"), (1, "B"), (2, "B"), (3, "A"), (3, "B")]
    assert "CartesianProduct" not in out._jdf.queryExecution().executedPlan().toString()


def test_latest_per_group_null_ranks_highest(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 3, "b"), (1, None, "c"), (2, 2, "d"), (2, 1, "e")], "k bigint, n int, v string"
    )
    got = sorted(latest_per_group(df, "k", [F.col("n")], ["n", "v"]).collect())
    assert got == [(1, None, "c"), (2, 2, "d")]


def test_filter_in_list_empty_and_nulls(spark):
    df = spark.createDataFrame([(1, 21), (2, None), (3, 22)], "employee_id bigint, role_id bigint")
    assert filter_in_list(df, "role_id", []).count() == 0
    assert sorted(r[0] for r in filter_in_list(df, "role_id", [21, 22]).collect()) == [1, 3]


def test_filter_day_is_half_open_and_pushed(spark, tmp_dir):
    rows = [(1, dt.datetime(2026, 6, 12, 0, 0, 0, tzinfo=dt.timezone.utc)),
            (2, dt.datetime(2026, 6, 12, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)),
            (3, dt.datetime(2026, 6, 13, 0, 0, 0, tzinfo=dt.timezone.utc)),
            (4, dt.datetime(2026, 6, 11, 23, 59, 59, tzinfo=dt.timezone.utc))]
    path = f"{tmp_dir}/fh"
    spark.createDataFrame(rows, "employee_id bigint, created_at timestamp").write.parquet(path)
    out = filter_day(spark.read.parquet(path), "created_at", dt.date(2026, 6, 22), lag=10)
    assert sorted(r[0] for r in out.collect()) == [1, 2]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_full_name_trims_unicode_and_skips_nulls(spark):
    # Made-up names for the test, with a tab, a no-break space and empty parts.
    df = spark.createDataFrame(
        [("\tAna María ", "López ", None), (" Luis", "", "Pérez"), ("Eva", "Ruiz", "")],
        "a string, b string, c string",
    )
    got = [r[0] for r in df.select(full_name("a", "b", "c")).collect()]
    assert got == ["Ana María López", "Luis  Pérez", "Eva Ruiz "]


def test_override_date_parses_day_month_year(spark):
    df = spark.createDataFrame(
        [("9/7/2025", dt.date(2020, 1, 1)), ("09/10/2022", dt.date(2020, 1, 1)), (None, dt.date(2019, 1, 15))],
        "note string, fallback date",
    )
    got = [r[0] for r in df.select(override_date("note", "fallback")).collect()]
    assert got == [dt.date(2025, 7, 9), dt.date(2022, 10, 9), dt.date(2019, 1, 15)]
    for bad in ["31/02/2020", "2020-01-01", "1/1/20"]:
        with pytest.raises(Exception, match="unparseable date note"):
            spark.createDataFrame([(bad, dt.date(2020, 1, 1))], "note string, fallback date").select(
                override_date("note", "fallback")
            ).collect()


def test_strict_note_amount(spark):
    df = spark.createDataFrame([(" 6026.1 ",), ("15926.72",), (None,)], "note string")
    assert [r[0] for r in df.select(strict_note_amount("note")).collect()] == [6026.1, 15926.72, 0.0]
    with pytest.raises(Exception, match="unparseable amount note"):
        spark.createDataFrame([("12,5",)], "note string").select(strict_note_amount("note")).collect()


def test_conform_booleans_and_timestamps(spark):
    target = T.StructType([T.StructField("ok", T.BooleanType()), T.StructField("at", T.TimestampType())])
    src = spark.createDataFrame(
        [("true", "2026-06-14 10:00:00.123456"), ("None", "not a time"), ("false", None)],
        "ok string, at string",
    )
    got = sorted(conform(src, target).collect(), key=lambda r: (r.ok is None, r.ok))
    assert got[0] == (False, None)
    assert got[1] == (True, dt.datetime(2026, 6, 14, 10, 0, 0, 123456))
    assert got[2] == (None, None)
    with pytest.raises(Exception, match="cannot read as boolean"):
        conform(spark.createDataFrame([("maybe", None)], "ok string, at string"), target).collect()
