"""End-to-end rules of the jobs: report failures and fan-out, reruns, replication, streams."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import APPS, ATTRS, CAT, DD, INST, LINES, LOANS, LOG, POS, rows
from ledgerline.plans.allowance import monthly_rollover, weekly_allowance
from ledgerline.plans.portfolio import REPORT_COLUMNS, aging_balances, portfolio_report
from ledgerline.plans.replication import FULL, INCREMENTAL, ReplicationError, TableSpec, replicate_tables
from ledgerline.sinks.tables import write_replacing
from ledgerline.sources.change_sets import scan_incremental
from ledgerline.sources.parquet import Tables
from ledgerline.streaming.figures import factor_daily_updates, land_audit_log, maintain_factor_daily

UTC = dt.timezone.utc
AS_OF = dt.date(2026, 6, 15)

T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)


def _catalog(spark):
    return spark.createDataFrame([
        ("scheme", 1, "DOM", "DOMICILIACION", None, None),
        ("scheme", 3, "PROV", "PROVEEDOR", None, None),
        ("product", 1, "P01", "basico", None, None),
        ("concept", 11, "CRE_CLV_FRE_PAG", "", None, None),
        ("concept", 12, "CRE_FTE_FDO", "", None, None),
        ("concept", 31, "ETIQ_CRED", "", None, None),
        ("log_type", 1, "CRE_FECHA_NUEVA", "", None, None),
        ("log_type", 2, "CRE_FECHA_ANTERIOR", "", None, None),
        ("drawdown_status", 1, "ACT", "", None, None),
        ("frequency", 1, "S", "SEMANAL", None, None),
        ("client_type", 1, "T1", "NUEVO", None, None),
    ], CAT)


def _report_inputs(spark, loans, attrs, log):
    # A made-up portfolio: three accounts, one schedule, a few audit entries.
    apps = spark.createDataFrame([(10, 1, 100, 1, T0, None)], APPS)
    pos = spark.createDataFrame(
        [(acc, -1, -3, "A1", 1, 7, 8, Decimal("1.00"), AS_OF, AS_OF) for acc in ("A1", "A2", "A3")], POS
    )
    dd = spark.createDataFrame([(1, 1, 1, T0), (1, 2, 0, T0)], DD)
    inst = spark.createDataFrame([
        (100, 1, 1, dt.date(2026, 5, 1), "PEND", None),
        (101, 1, 1, dt.date(2026, 7, 1), "PAG", dt.date(2026, 6, 1)),
        (102, 1, 2, dt.date(2026, 5, 1), "PEND", None),
    ], INST)
    lines = spark.createDataFrame([
        (100, 47, Decimal("100.00"), Decimal("40.00")),
        (101, 47, Decimal("50.00"), Decimal("60.00")),
        (101, 48, None, Decimal("1.00")),
        (102, 47, Decimal("999.00"), Decimal("0.00")),
    ], LINES)
    return dict(loans=loans, applications=apps, positions=pos, drawdowns=dd, installments=inst, lines=lines,
                audit_log=log, attrs=attrs, catalog=_catalog(spark))


def _loans(spark, *ids_and_flags):
    return spark.createDataFrame(
        [(i, f"A{i}", 10, Decimal("1000.00"), dt.date(2020, 1, 1), 1, v, 3, T0, None) for i, v in ids_and_flags], LOANS
    )


def _run_report(spark, loans, attrs, log):
    return portfolio_report(**_report_inputs(spark, loans, attrs, log), as_of=AS_OF)


def test_report_fans_out_over_date_notes_and_sums_one_schedule(spark):
    loans = _loans(spark, (1, 3))
    attrs = spark.createDataFrame([(1, None, 11, "S"), (1, None, 12, "F1")], ATTRS)
    log = spark.createDataFrame(
        [(1, 1, "A1", "n1", T0), (2, 1, "A1", "n2", T0),
         (3, 2, "A1", "1/2/2021", T0), (4, 2, "A1", "01/02/2021", T0), (5, 2, "A1", None, T0),
         (6, 16, "A1", " 250.5 ", T0), (7, 16, "A1", None, T0)], LOG)
    out = _run_report(spark, loans, attrs, log)
    assert tuple(out.columns) == REPORT_COLUMNS
    got = out.collect()
    assert len(got) == 2 * 3
    r = got[0]
    assert r.principal_balance == Decimal("50.00")  # 60 owed, -10 overpaid; cancelled drawdown ignored
    assert r.principal_overdue == Decimal("60.00") and r.principal_current == Decimal("-10.00")
    assert r.overdue_installments == 1 and r.next_due_date == dt.date(2026, 7, 1)
    assert r.payments == 1 and r.drawdowns == 1 and r.days_overdue == 0
    assert r.payment_period == "SEMANAL" and r.funding_source == "F1" and r.client_type == "NUEVO"
    assert r.largest_increase == 250.5 and r.increases == 2
    assert sorted({x.contract_date for x in got}) == [dt.date(2020, 1, 1), dt.date(2021, 2, 1)]
    assert {x.revolving_note for x in got} == {"n1", "n2"}


def test_report_fails_only_for_returned_loans(spark):
    # Loan 3 is not approved: its conflicting attributes and bad note are ignored.
    loans = _loans(spark, (1, 3), (3, 2))
    attrs = spark.createDataFrame([(3, None, 11, "S"), (3, None, 11, "M")], ATTRS)
    log = spark.createDataFrame([(1, 2, "A3", "31/02/2020", T0), (2, 16, "A3", "abc", T0)], LOG)
    assert len(_run_report(spark, loans, attrs, log).collect()) == 1
    loans2 = _loans(spark, (1, 3), (2, 3))
    attrs2 = spark.createDataFrame([(2, None, 11, "S"), (2, None, 11, "S")], ATTRS)
    with pytest.raises(Exception, match="conflicting"):
        _run_report(spark, loans2, attrs2, log).collect()
    log2 = spark.createDataFrame([(1, 2, "A1", "31/02/2020", T0)], LOG)
    with pytest.raises(Exception, match="unparseable date note"):
        _run_report(spark, loans, attrs, log2).collect()
    log3 = spark.createDataFrame([(1, 16, "A1", "12,5", T0)], LOG)
    with pytest.raises(Exception, match="unparseable increase note"):
        _run_report(spark, loans, attrs, log3).collect()


def test_report_plan_has_no_python_or_cartesian_steps(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    out = portfolio_report(t.loans, t.applications, t.positions, t.drawdowns, t.installments, t.installment_lines,
                           t.audit_log, t.loan_attrs, t.catalog_codes, AS_OF)
    plan = out._jdf.queryExecution().executedPlan().toString()
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_current_plus_overdue_is_total_without_null_due_dates(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    inst = t.installments.where(F.col("due_date").isNotNull())
    out = aging_balances(t.drawdowns, inst, t.installment_lines, AS_OF)
    bad = out.where(
        (F.col("principal_current") + F.col("principal_overdue") != F.col("principal_balance"))
        | (F.col("interest_current") + F.col("interest_overdue") != F.col("interest_balance"))
    )
    assert bad.count() == 0 and out.count() > 0


def test_weekly_allowance_second_run_appends_nothing(spark, data_root, tmp_dir):
    t = Tables(spark, f"{data_root}/sf0.01")
    live = f"{tmp_dir}/allowance"
    write_replacing(t.allowance, live)
    day = dt.date(2026, 6, 22)
    first = weekly_allowance(spark, t.employees, t.factor_history, t.catalog_codes, live, day, [21, 22])
    n = first.count()
    assert n > 0
    assert spark.read.parquet(live).count() == t.allowance.count() + n
    second = weekly_allowance(spark, t.employees, t.factor_history, t.catalog_codes, live, day, [21, 22])
    assert second.count() == 0
    assert set(first.select("allowance").distinct().toPandas()["allowance"]) <= {1250}


def test_rollover_conserves_rows_and_reruns_move_nothing(spark, data_root, tmp_dir):
    # Only the largest tables hold allowance rows from before June.
    t = Tables(spark, f"{data_root}/sf0.1")
    live, hist = f"{tmp_dir}/live", f"{tmp_dir}/hist"
    write_replacing(t.allowance, live)
    before = spark.read.parquet(live).count()
    assert monthly_rollover(spark, live, hist, dt.date(2026, 6, 2)).count() == 0
    moved = monthly_rollover(spark, live, hist, dt.date(2026, 6, 1)).count()
    after = spark.read.parquet(live).count()
    assert moved > 0
    assert before == after + moved
    assert spark.read.parquet(hist).count() == moved
    assert monthly_rollover(spark, live, hist, dt.date(2026, 6, 1)).count() == 0


def test_replication_rejects_bad_specs_and_reports_failures_at_the_end(spark, data_root, tmp_dir):
    t = Tables(spark, f"{data_root}/sf0.001")
    with pytest.raises(ValueError, match="unknown replication mode"):
        replicate_tables(spark, [TableSpec("loans", f"{tmp_dir}/a", "borrar", table=t.loans)], AS_OF, tmp_dir)
    with pytest.raises(ValueError, match="share target"):
        replicate_tables(spark, [TableSpec("loans", f"{tmp_dir}/a", FULL, table=t.loans),
                                 TableSpec("apps", f"{tmp_dir}/a", FULL, table=t.applications)], AS_OF, tmp_dir)
    specs = [
        TableSpec("broken", f"{tmp_dir}/b", INCREMENTAL, table=t.loans, key="loan_id", created="no_such_column"),
        TableSpec("applications", f"{tmp_dir}/apps", FULL, table=t.applications),
    ]
    with pytest.raises(ReplicationError) as err:
        replicate_tables(spark, specs, AS_OF, f"{tmp_dir}/extracts")
    assert set(err.value.failures) == {"broken"}
    assert {x["source"]: x["failed_stage"] for x in err.value.report}["broken"] == "extract"
    assert err.value.results[0]["target_rows"] == t.applications.count()


def test_incremental_scan_is_pushed_to_parquet(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    plan = scan_incremental(t.loans, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(GreaterThanOrEqual(created_at" in plan


def _split_table(spark, src, dest, parts):
    df = spark.read.parquet(src)
    for i in range(parts):
        df.where(F.abs(F.hash(*df.columns)) % parts == i).coalesce(1).write.parquet(f"{dest}/staging/p{i}")
    os.makedirs(f"{dest}/feed")
    files = []
    for i in range(parts):
        for name in os.listdir(f"{dest}/staging/p{i}"):
            if name.endswith(".parquet"):
                files.append((f"{dest}/staging/p{i}/{name}", f"{dest}/feed/part-{i}.parquet"))
    return files


def test_factor_stream_resumes_without_loss_or_double_counting(spark, data_root, tmp_dir):
    src = f"{data_root}/sf0.001/factor_history.parquet"
    files = _split_table(spark, src, tmp_dir, 4)
    for a, b in files[:2]:
        shutil.copy(a, b)
    target = f"{tmp_dir}/factor_daily"
    maintain_factor_daily(spark, f"{tmp_dir}/feed", target, max_files_per_trigger=1)
    for a, b in files[2:]:
        shutil.copy(a, b)
    out = maintain_factor_daily(spark, f"{tmp_dir}/feed", target, max_files_per_trigger=1)
    expected = factor_daily_updates(spark.read.parquet(src))
    assert rows(out) == rows(expected.select(*out.columns))


def test_audit_landing_is_exactly_once_across_restarts(spark, data_root, tmp_dir):
    src = f"{data_root}/sf0.001/audit_log.parquet"
    files = _split_table(spark, src, tmp_dir, 3)
    shutil.copy(*files[0])
    target = f"{tmp_dir}/landed"
    land_audit_log(spark, f"{tmp_dir}/feed", target)
    land_audit_log(spark, f"{tmp_dir}/feed", target)
    for a, b in files[1:]:
        shutil.copy(a, b)
    out = land_audit_log(spark, f"{tmp_dir}/feed", target)
    assert out.count() == spark.read.parquet(src).count()
    assert out.select("log_id").distinct().count() == out.count()
    assert "log_date=" in "".join(os.listdir(target))


def test_catch_up_resumes_at_the_first_unfinished_day(spark, data_root, tmp_dir):
    from ledgerline.functions.columns import midnight_utc
    from ledgerline.plans.replication import catch_up

    t = Tables(spark, f"{data_root}/sf0.01")
    spec = TableSpec("loans", f"{tmp_dir}/replica", INCREMENTAL, table=t.loans, key="loan_id")
    days = [dt.date(2026, 6, 1) + dt.timedelta(days=i) for i in range(6)]
    catch_up(spark, spec, days[:2], f"{tmp_dir}/extracts")
    folder = f"{tmp_dir}/extracts/" + "/".join(spec.extract_place())
    marks = sorted(n for n in os.listdir(folder) if n.endswith(".done"))
    assert marks == ["2026-06-01.done", "2026-06-02.done"]
    out = catch_up(spark, spec, days, f"{tmp_dir}/extracts")
    cut = midnight_utc("2026-05-31")
    expected = t.loans.where((F.col("created_at") >= cut) | (F.col("modified_at") >= cut))
    assert rows(out) == rows(expected)
    assert len([n for n in os.listdir(folder) if n.endswith(".done")]) == 6


def test_specs_from_a_nested_configuration(spark, data_root, tmp_dir):
    from ledgerline.plans.replication import specs_from_config

    t = Tables(spark, f"{data_root}/sf0.001")
    t.loans.createOrReplaceTempView("loans_src")
    # A made-up configuration in the nested connection / schema / table shape.
    config = {
        "cero": {"esquemas": {
            "credito": {
                "loans": {"modo": "actualizar", "pk": "loan_id", "columna_creacion": "created_at",
                          "columna_modificacion": "modified_at"},
                "applications": {"subir": "false"},
                "approved": {"modo": "truncar_query",
                             "query": "SELECT loan_id, account FROM loans_src WHERE validated = 3"},
            },
        }},
    }
    specs = specs_from_config(spark, config, f"{tmp_dir}/wh", lambda schema, table: t[table])
    assert [(s.name, s.mode, s.enabled) for s in specs] == [
        ("loans", "actualizar", True), ("applications", "truncar", False), ("approved", "truncar_query", True)]
    out = {r.target: r for r in replicate_tables(spark, specs, AS_OF, f"{tmp_dir}/ex").collect()}
    assert set(out) == {"loans", "approved"}
    assert out["approved"].target_rows == t.loans.where("validated = 3").count()
    with pytest.raises(ValueError, match="unknown keys"):
        specs_from_config(spark, {"c": {"esquemas": {"s": {"x": {"mode": "truncar"}}}}}, tmp_dir, lambda s, n: None)


def test_keyed_streams_resume_without_losing_updates(spark, data_root, tmp_dir):
    from ledgerline.streaming.figures import (
        latest_position_updates,
        limit_increase_updates,
        maintain_latest_positions,
        maintain_limit_increases,
    )

    for table, maintain, batch in (
        ("audit_log", maintain_limit_increases, limit_increase_updates),
        ("positions", maintain_latest_positions, latest_position_updates),
    ):
        src = f"{data_root}/odd/{table}.parquet"
        work = f"{tmp_dir}/{table}"
        files = _split_table(spark, src, work, 3)
        shutil.copy(*files[0])
        target = f"{work}/figures"
        maintain(spark, f"{work}/feed", target, max_files_per_trigger=1)
        for a, b in files[1:]:
            shutil.copy(a, b)
        out = maintain(spark, f"{work}/feed", target, max_files_per_trigger=1)
        expected = batch(spark.read.parquet(src))
        assert rows(out) == rows(expected.select(*out.columns)), table


def test_weekly_allowance_appends_nothing_when_the_live_table_holds_a_null_id(spark, data_root, tmp_dir):
    t = Tables(spark, f"{data_root}/sf0.01")
    live = f"{tmp_dir}/allowance"
    # A made-up live row without an employee id.
    stray = spark.createDataFrame(
        [(None, None, "sin nombre", 1250, 9, dt.datetime(2026, 6, 1, tzinfo=UTC), None, None)],
        t.allowance.schema,
    )
    write_replacing(t.allowance.unionByName(stray), live)
    out = weekly_allowance(spark, t.employees, t.factor_history, t.catalog_codes, live, dt.date(2026, 6, 22), [21, 22])
    assert out.count() == 0
    assert spark.read.parquet(live).count() == t.allowance.count() + 1


def test_allowance_plan_has_no_nested_loop_or_python_steps(spark, data_root):
    from ledgerline.plans.allowance import allowance_rows

    t = Tables(spark, f"{data_root}/sf0.01")
    out = allowance_rows(t.employees, t.factor_history, t.catalog_codes, t.allowance, dt.date(2026, 6, 22), [21, 22])
    plan = out._jdf.queryExecution().executedPlan().toString()
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "LeftAnti" in plan


def test_partitioned_replication_merges_only_touched_days(spark, tmp_dir):
    schema = "log_id bigint, day date, note string, created_at timestamp"
    base = dt.datetime(2026, 6, 1, 8, tzinfo=UTC)
    src_rows = [(i, (base + dt.timedelta(days=i % 3)).date(), f"n{i}", base + dt.timedelta(days=i % 3))
                for i in range(1, 10)]
    src = spark.createDataFrame(src_rows, schema)
    spec = TableSpec("events", f"{tmp_dir}/events", INCREMENTAL, table=src, key="log_id",
                     created="created_at", modified="created_at", days=10, partition_by="day")
    first = replicate_tables(spark, [spec], dt.date(2026, 6, 5), f"{tmp_dir}/ex").collect()[0]
    assert first.extracted_rows == 9 and first.target_rows == 9
    assert sorted(n for n in os.listdir(spec.target) if n.startswith("day=")) == [
        "day=2026-06-01", "day=2026-06-02", "day=2026-06-03"]
    kept = sorted(os.listdir(f"{spec.target}/day=2026-06-01"))
    # Day 3 entries change; days 1 and 2 must not be rewritten.
    changed = src.withColumn("note", F.when(F.col("day") == dt.date(2026, 6, 3), F.lit("new")).otherwise(F.col("note")))
    spec2 = TableSpec("events", spec.target, INCREMENTAL, table=changed, key="log_id",
                      created="created_at", modified="created_at", days=1, partition_by="day")
    second = replicate_tables(spark, [spec2], dt.date(2026, 6, 4), f"{tmp_dir}/ex").collect()[0]
    assert second.extracted_rows == 3 and second.target_rows == 9
    assert sorted(os.listdir(f"{spec.target}/day=2026-06-01")) == kept
    out = spark.read.parquet(spec.target)
    assert rows(out.select("log_id", "note")) == rows(changed.select("log_id", "note"))
