"""Replicas that follow their source through changes and deletions, and the journal of it."""

import datetime as dt

import pytest

from ledgerline.plans.replication import TableSpec, check_specs, spec_labels
from ledgerline.plans.synchronise import differing_ranges, read_journal, row_differences, synchronise

SCHEMA = "k bigint, a int, b int"
MAY, JUNE = dt.date(2026, 5, 31), dt.date(2026, 6, 30)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_differences_see_moved_nulls_deletions_and_swapped_values(spark):
    source = spark.createDataFrame([(1, None, 5), (2, 1, 2), (3, 3, 3), (-9000, 0, 0), (None, 1, 1)], SCHEMA)
    replica = spark.createDataFrame([(1, 5, None), (2, 2, 1), (3, 3, 3), (90000, 0, 0), (None, 2, 2)], SCHEMA)
    found = row_differences(source, replica, "k")
    assert rows(found.select("key", "action")) == [(-9000, "insert"), (1, "update"), (2, "update"), (90000, "delete")]


def test_only_ranges_that_differ_are_opened(spark):
    source = spark.range(100_000).selectExpr("id AS k", "1 AS a", "2 AS b")
    replica = source.where("k != 50000").selectExpr("k", "IF(k = 70000, 9, a) AS a", "b")
    assert rows(differing_ranges(source, replica, "k", bits=10)) == [(50000 >> 10,), (70000 >> 10,)]
    assert rows(row_differences(source, replica, "k").select("key", "action")) == [(50000, "insert"), (70000, "update")]


def test_text_keys_are_compared_by_hash(spark):
    source = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    replica = spark.createDataFrame([("b", 3), ("c", 2)], "k string, v int")
    assert rows(row_differences(source, replica, "k").select("key", "action")) == [("a", "insert"), ("b", "update"), ("c", "delete")]


def test_the_replica_equals_its_source_after_every_run(spark, tmp_dir):
    replica, journal = f"{tmp_dir}/replica", f"{tmp_dir}/journal"

    def run(values, day):
        source = spark.createDataFrame(values, SCHEMA)
        changed = synchronise(spark, source, replica, journal, "k", day)
        assert rows(spark.read.parquet(replica)) == rows(source)
        return changed

    assert run([(1, 1, 1), (2, 2, None), (3, 3, 3)], MAY) == 3
    assert run([(2, None, 2), (3, 3, 3), (4, 4, 4)], JUNE) == 3
    told = [(MAY, 1, "insert"), (MAY, 2, "insert"), (MAY, 3, "insert"), (JUNE, 1, "delete"), (JUNE, 2, "update"), (JUNE, 4, "insert")]
    assert rows(read_journal(spark, journal, "k")) == sorted(told, key=str)
    assert run([(2, None, 2), (3, 3, 3), (4, 4, 4)], JUNE) == 0
    assert rows(read_journal(spark, journal, "k")) == sorted(told, key=str)
    # Later the same day: what was inserted goes, what was deleted comes back.
    assert run([(1, 1, 1), (2, 0, 0), (3, 3, 3)], JUNE) == 3
    told = told[:3] + [(JUNE, 1, "update"), (JUNE, 2, "update")]
    assert rows(read_journal(spark, journal, "k")) == sorted(told, key=str)


@pytest.mark.parametrize("other", ["/x/t/", "/x//t", "/x/./t", "/x/y/../t", "file:/x/t", "file:///x/t"])
def test_one_target_is_one_target_however_it_is_spelled(spark, other):
    table = spark.range(1)
    with pytest.raises(ValueError, match="share target"):
        check_specs([TableSpec(name="a", target="/x/t", table=table), TableSpec(name="b", target=other, table=table)])


def test_specs_of_one_table_name_are_told_apart():
    specs = [TableSpec(name="loans", target=f"/x/{c}", connection=c, source="credit") for c in ("north", "south")]
    assert spec_labels([*specs, TableSpec(name="staff", target="/x/staff")]) == [
        "north.credit.loans to /x/north", "south.credit.loans to /x/south", "staff"
    ]
