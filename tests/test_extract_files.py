"""Extracts bounded by bytes, and loads that set bad records aside.  All records are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from helpers import rows
from ledgerline.plans.replication import FULL, TableSpec, replicate_table
from ledgerline.sinks.tables import ensure_table, file_sizes, write_replacing
from ledgerline.sources import extracts
from ledgerline.sources.extracts import export_sized, extract_manifest, read_fitting, read_judged, read_ndjson

DAY = dt.date(2026, 6, 15)
SCHEMA = T.StructType()
for column in (("k", "long"), ("amount", "decimal(18,2)"), ("day", "date"), ("n", "integer"), ("t", "timestamp"), ("s", "string")):
    SCHEMA = SCHEMA.add(*column)


def lines(path):
    return [x for name in path for x in open(name.removeprefix("file:"), encoding="utf-8").read().splitlines()]


def test_files_exceed_their_bound_by_one_record_at_most(spark, tmp_dir):
    wide = spark.range(3000, numPartitions=3).selectExpr(
        "id AS k", "IF(id % 500 = 0, repeat('é', 40000), repeat('x', int(id % 300))) AS s", "timestamp'2026-01-02 03:04:05.678901' AS t",
        "IF(id % 2 = 0, CAST(id AS decimal(18,2)), NULL) AS amount",
    )
    path, count = export_sized(wide, tmp_dir, "warehouse", "wide", DAY, chunk_bytes=50_000)
    sizes = file_sizes(spark, path)
    assert count == 3000 and len(lines(sizes)) == 3000
    for name, size in sizes.items():
        last = lines([name])[-1]
        assert size - len(last.encode()) - 1 < 50_000
    assert len(sizes) < 2 * sum(sizes.values()) / 50_000 + 3
    assert rows(read_ndjson(spark, path, wide.schema)) == rows(wide)
    told = extract_manifest(spark, {"wide": (path, count)}).first()
    assert tuple(told) == ("wide", 3000, len(sizes), max(sizes.values()), sum(sizes.values()))
    # Written again, the extract has no file of the first attempt left.
    path, count = export_sized(wide.limit(1), tmp_dir, "warehouse", "wide", DAY)
    assert count == 1 and len(lines(file_sizes(spark, path))) == 1


def test_records_go_to_their_files_without_a_shuffle_or_sort(spark, tmp_dir, monkeypatch):
    plans = []

    def write(df, path, **how):
        plans.append((df._jdf.queryExecution().executedPlan().toString(), how.get("partition_by")))
        return write_replacing(df, path, **how)

    monkeypatch.setattr(extracts, "write_replacing", write)
    path, count = export_sized(spark.range(20_000, numPartitions=4), tmp_dir, "warehouse", "ids", DAY, chunk_bytes=10_000)
    assert count == 20_000 and len(file_sizes(spark, path)) > 20
    [(plan, partition_by)] = plans
    assert "Exchange" not in plan and "Sort" not in plan and partition_by is None  # which would sort as well


def test_an_empty_table_has_an_empty_extract(spark, tmp_dir):
    path, count = export_sized(spark.createDataFrame([], SCHEMA), tmp_dir, "warehouse", "none", DAY)
    assert extract_manifest(spark, {"none": (path, count)}).first()[1:] == (0, 0, 0, 0)


RECORDS = {
    '{"k":1,"amount":2.5,"day":"2026-02-28","n":3,"s":"ok","unknown":[1]}': (True, 1, []),
    '{"k":2}': (True, 2, []),
    '{"k":3,"amount":"n/d","day":"2026-02-30","n":2.5,"t":"noon","s":null}': (False, 3, ["amount", "day", "n", "t"]),
    '{"k":"x","amount":null}': (False, None, ["k"]),
    '{"k":5,"amount":1': (False, None, []),
    "no record": (False, None, []),
}


@pytest.fixture()
def extract(tmp_dir):
    with open(f"{tmp_dir}/part.json", "w", encoding="utf-8") as out:
        out.write("\n".join([*RECORDS, "", ""]))
    return tmp_dir


def test_every_record_is_judged(spark, extract):
    found = {r.record: (r.fits, r.row.k if r.row else None, r.bad_columns) for r in read_judged(spark, extract, SCHEMA).collect()}
    assert found == RECORDS


def test_good_records_load_and_bad_ones_are_kept(spark, extract, tmp_dir):
    good = read_fitting(spark, extract, SCHEMA, f"{tmp_dir}-rejects").collect()
    assert {tuple(r) for r in good} == {(1, Decimal("2.50"), dt.date(2026, 2, 28), 3, None, "ok"), (2, None, None, None, None, None)}
    rejected = spark.read.parquet(f"{tmp_dir}-rejects").collect()
    assert {r.record for r in rejected} == {k for k, v in RECORDS.items() if not v[0]}
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        read_ndjson(spark, extract, SCHEMA).collect()


def test_a_replication_spec_can_set_records_aside(spark, tmp_dir):
    source = spark.createDataFrame([(1, "2026-01-05"), (2, "five")], "k bigint, v string")
    spec = dict(name="t", mode=FULL, table=source, target=f"{tmp_dir}/t")
    ensure_table(spark, f"{tmp_dir}/t", T.StructType.fromDDL("k bigint, v date"))
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        replicate_table(spark, TableSpec(**spec), DAY, f"{tmp_dir}/extracts")
    told = replicate_table(spark, TableSpec(**spec, rejects=f"{tmp_dir}/rejects"), DAY, f"{tmp_dir}/extracts")
    assert (told["extracted_rows"], told["target_rows"]) == (2, 1)
    assert {tuple(r.bad_columns) for r in spark.read.parquet(f"{tmp_dir}/rejects").collect()} == {("v",)}
