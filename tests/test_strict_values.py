"""Values that look almost right, streams whose source was replaced, and first writes."""

import datetime as dt
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerline.functions.columns import note_amount
from ledgerline.operators.conform import conform
from ledgerline.plans.portfolio import portfolio_report
from ledgerline.plans.quality import unparseable_log_notes_job
from ledgerline.session import default_target
from ledgerline.sinks.tables import overwrite_table
from ledgerline.sinks.upsert import merge_frames
from ledgerline.sources.parquet import Tables
from ledgerline.streaming.figures import limit_increases_stream_job, maintain_limit_increases
from ledgerline.streaming.keyed import SourceChangedError

LOG = "log_id long, log_type_id int, account string, note string, created_at timestamp"


def log(spark, notes, first=0):
    at = dt.datetime(2026, 6, 1)
    return spark.createDataFrame([(first + i, 16, "a", n, at) for i, n in enumerate(notes)], LOG)


def test_only_decimal_numbers_are_amounts(spark, tmp_dir):
    # Invented notes that Spark's own cast would read as numbers.
    bad = ["12d", "3f", "0x1p3", "NaN", "Infinity", "-inf", "1 2", ""]
    good = {" 7 ": 7.0, "-1.5": -1.5, ".5": 0.5, "2.": 2.0, "1e3": 1000.0}
    found = log(spark, [*bad, *good]).select("note", note_amount("note").alias("x")).collect()
    assert {r.note: r.x for r in found} == {**dict.fromkeys(bad), **good}
    log(spark, [*bad, *good, None]).write.parquet(f"{tmp_dir}/audit_log.parquet")
    assert sorted(r.note for r in unparseable_log_notes_job(spark, tmp_dir).collect()) == sorted(bad)
    with pytest.raises(PySparkException, match="unparseable amount note"):
        limit_increases_stream_job(spark, tmp_dir).collect()


def test_conform_takes_full_dates_and_whole_numbers_only(spark):
    schema = spark.createDataFrame([], "d date, t timestamp, n int").schema
    rows = [("2026-06-15", "2026-06-15 10:00:00", "12.0"), ("2026-06-15 junk", "2026", "junk"), ("2026", "2026-06-15Tx", None)]
    found = conform(spark.createDataFrame(rows, "d string, t string, n string"), schema).collect()
    assert [tuple(r) for r in found] == [(dt.date(2026, 6, 15), dt.datetime(2026, 6, 15, 10), 12), (None, None, None), (None, None, None)]
    for text in ("12.0000000001", "0.5"):
        with pytest.raises(PySparkException, match="fraction in integer column"):
            conform(spark.createDataFrame([(text,)], "n string"), schema).collect()


def test_first_write_and_rerun_treat_texts_alike(spark, tmp_dir):
    df = spark.createDataFrame([("None", 1), ("nan", 2), ("", 3)], "note string, n int")
    seen = []
    for _ in range(2):
        overwrite_table(df, f"{tmp_dir}/report", sanitize=True)
        seen.append(sorted((r.n, r.note) for r in spark.read.parquet(f"{tmp_dir}/report").collect()))
    assert seen[0] == seen[1] == [(1, None), (2, None), (3, "")]


def test_folders_that_end_alike_have_targets_of_their_own(spark):
    assert default_target(spark, "/a/tables", "x") != default_target(spark, "/b/tables", "x")
    assert default_target(spark, "/a/tables/", "x") == default_target(spark, "/a/tables", "x")


def test_streams_notice_a_source_replaced_in_place(spark, tmp_dir):
    source = f"{tmp_dir}/audit_log.parquet"
    log(spark, ["1", "2"]).coalesce(1).write.parquet(source)
    assert maintain_limit_increases(spark, source, f"{tmp_dir}/kept").first().increases == 2
    log(spark, ["3"], 10).coalesce(1).write.mode("append").parquet(source)
    assert maintain_limit_increases(spark, source, f"{tmp_dir}/kept").first().increases == 3
    assert limit_increases_stream_job(spark, tmp_dir).first().increases == 3
    log(spark, ["1", "2", "3", "4", "5"]).write.mode("overwrite").parquet(source)
    with pytest.raises(SourceChangedError):
        maintain_limit_increases(spark, source, f"{tmp_dir}/kept")
    assert limit_increases_stream_job(spark, tmp_dir).first().increases == 5


def test_null_keys_pass_a_merge_untouched(spark):
    schema = "id int, x string"
    target = spark.createDataFrame([(1, "a"), (None, "b")], schema)
    changes = spark.createDataFrame([(1, "c"), (None, "d"), (2, None)], schema)
    found = merge_frames(target, changes, "id").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(1, "c"), (None, "b"), (None, "d"), (2, None)]))


def test_report_scans_the_audit_log_three_times(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    report = portfolio_report(
        t.loans, t.applications, t.positions, t.drawdowns, t.installments, t.installment_lines,
        t.audit_log, t.loan_attrs, t.catalog_codes, dt.date(2026, 6, 15),
    )
    plan = report.select(F.struct("*"))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Scan parquet.*audit_log\.parquet", plan)) == 3


@pytest.mark.parametrize(("text", "whole"), [
    ("12.0000000001e0", None), ("1.25e1", None), ("5e-1", None), ("120000000001e-10", None),
    ("1.2e1", 12), ("12000e-3", 12), ("0.0e5", 0), (" 12.50E2 ", 1250),
])
def test_exponents_hide_no_fraction(spark, text, whole):
    frame = spark.createDataFrame([(text,)], "n string")
    schema = spark.createDataFrame([], "n int").schema
    if whole is None:
        with pytest.raises(Exception, match="fraction in integer column"):
            conform(frame, schema).collect()
    else:
        assert conform(frame, schema).first().n == whole
