"""Weekly staff allowance, its monthly archiving and the staff-bucket mirror.

The allowance pays active staff in chosen roles whose retention factor, read on
the day ``as_of - 10``, lies in an allowance band of their role.  Bands are a
fixed catalogue (broadcast); staff and factor history are joined by key.  The
"not yet paid" test has NOT IN semantics and is decided by a one-row aggregate
over the live table, then run as a shuffled anti-join.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import audit_stamp, full_name, midnight_utc, utc_date
from ledgerline.operators.relational import anti_join_not_in, filter_day, filter_in_list, join_band
from ledgerline.plans.codes import ALLOWANCE, AllowanceCodes
from ledgerline.session import default_target, pin_utc
from ledgerline.sinks.tables import (
    append_by_name,
    copy_by_position,
    ensure_table,
    overwrite_table,
    reset_table,
    write_replacing,
)
from ledgerline.sources.parquet import Tables

ALLOWANCE_COLUMNS = (
    "id",
    "employee_id",
    "employee_name",
    "allowance",
    "created_by",
    "created_at",
    "modified_by",
    "modified_at",
)


def active_employees(employees: DataFrame) -> DataFrame:
    """Staff still employed (no leaving date)."""
    return employees.where(F.col("left_on").isNull())


def active_employees_in_roles(employees: DataFrame, roles: Sequence[int]) -> DataFrame:
    """Active staff whose role is in ``roles``; NULL roles never match, [] keeps none."""
    return filter_in_list(active_employees(employees), "role_id", roles)


def employee_names(employees: DataFrame) -> DataFrame:
    """employee_id with the display name: trimmed parts joined by single spaces."""
    return employees.select(
        "employee_id", full_name("given_name", "first_surname", "second_surname").alias("employee_name")
    )


def factor_rows_on_lag_day(
    factor_history: DataFrame, as_of: dt.date, codes: AllowanceCodes = ALLOWANCE
) -> DataFrame:
    """Factor rows created on the UTC day ``as_of - lag`` (late loads count on their load day)."""
    return filter_day(factor_history, "created_at", as_of, lag=codes.lag_days)


def bucket_factor_column(codes: AllowanceCodes = ALLOWANCE):
    """Factor of the allowance bucket; rows of other buckets count as 0.0."""
    return F.when(F.col("bucket") == codes.bucket, F.col("factor")).otherwise(F.lit(0.0))


def employee_bucket_factor(
    factor_history: DataFrame, as_of: dt.date, codes: AllowanceCodes = ALLOWANCE
) -> DataFrame:
    """Per staff member with rows on the lag day: the highest bucket factor.

    Bucket names compare exactly.  A bucket row with a NULL factor is ignored.
    """
    rows = factor_rows_on_lag_day(factor_history, as_of, codes)
    return rows.groupBy("employee_id").agg(F.max(bucket_factor_column(codes)).alias("factor"))


def allowance_bands(catalog: DataFrame) -> DataFrame:
    """Allowance bands: role id, band code and inclusive range."""
    return catalog.where(F.col("catalog") == "allowance_band").select(
        F.col("id").alias("band_role_id"),
        F.col("code").alias("band_code"),
        "range_start",
        "range_end",
    )


def staff_factors(
    staff: DataFrame, factor_history: DataFrame, as_of: dt.date, codes: AllowanceCodes = ALLOWANCE
) -> DataFrame:
    """Staff with their lag-day factor; 0.0 when they have none."""
    factors = employee_bucket_factor(factor_history, as_of, codes)
    return staff.join(factors, "employee_id", "left").withColumn(
        "factor", F.coalesce(F.col("factor"), F.lit(0.0))
    )


def band_matches(
    staff: DataFrame, factor_history: DataFrame, catalog: DataFrame, as_of: dt.date,
    codes: AllowanceCodes = ALLOWANCE,
) -> DataFrame:
    """Staff paired with every band of their role that contains their factor."""
    with_factor = staff_factors(staff.where(F.col("role_id").isNotNull()), factor_history, as_of, codes)
    return join_band(with_factor, allowance_bands(catalog), "role_id", "band_role_id", "factor",
                     "range_start", "range_end")


def allowance_amount(second_factor: float, codes: AllowanceCodes = ALLOWANCE):
    """The higher amount when both factors reach the threshold, else the base amount."""
    both = (F.col("factor") >= codes.threshold) & (F.lit(float(second_factor)) >= codes.threshold)
    return F.when(both, F.lit(codes.high_amount)).otherwise(F.lit(codes.base_amount)).cast("bigint")


def allowance_rows(
    employees: DataFrame,
    factor_history: DataFrame,
    catalog: DataFrame,
    existing: DataFrame,
    as_of: dt.date,
    roles: Sequence[int],
    second_factor: float = 0.0,
    run_at: dt.datetime | None = None,
    codes: AllowanceCodes = ALLOWANCE,
) -> DataFrame:
    """The allowance rows a run would append (before the append).

    Candidates: active staff in ``roles`` whose role is a catalogued role.  One row
    per candidate and matching band (overlaps repeat, gaps drop), minus staff
    already in ``existing`` with NOT IN semantics.
    """
    stamp = run_at or dt.datetime.combine(as_of, dt.time(0), tzinfo=dt.timezone.utc)
    role_ids = (catalog.where(F.col("catalog") == "role").select(F.col("id").alias("role_id")).distinct())
    candidates = active_employees_in_roles(employees, roles).join(role_ids, "role_id", "left_semi")
    matched = band_matches(candidates, factor_history, catalog, as_of, codes)
    named = matched.join(employee_names(employees), "employee_id", "inner")
    rows = audit_stamp(
        named.select(
            F.lit(None).cast("bigint").alias("id"),
            "employee_id",
            "employee_name",
            allowance_amount(second_factor, codes).alias("allowance"),
        ),
        stamp,
        codes.batch_user,
    ).select(
        *ALLOWANCE_COLUMNS[:6],
        F.lit(None).cast("bigint").alias("modified_by"),
        F.lit(None).cast("timestamp").alias("modified_at"),
    )
    return anti_join_not_in(rows, existing, "employee_id")


def weekly_allowance(
    spark: SparkSession,
    employees: DataFrame,
    factor_history: DataFrame,
    catalog: DataFrame,
    allowance_table: str,
    as_of: dt.date,
    roles: Sequence[int],
    second_factor: float = 0.0,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Append this week's allowance rows to the live table; returns the appended rows.

    The rows are materialised once (checkpointed) before the append, so the
    returned frame is exactly what was appended and a second run on the same
    ``as_of`` appends nothing.
    """
    pin_utc(spark)
    existing = spark.read.parquet(allowance_table)
    rows = allowance_rows(employees, factor_history, catalog, existing, as_of, roles, second_factor, run_at)
    rows = rows.checkpoint(eager=True)
    append_by_name(rows, allowance_table)
    return rows


def monthly_rollover(spark: SparkSession, live_table: str, history_table: str, as_of: dt.date) -> DataFrame:
    """On the 1st of a month move older live rows into history; returns the moved rows.

    Rows created before ``as_of`` (or with no creation time) move, exact repeats
    included, except rows already present in history (all eight columns equal,
    NULLs equal), which makes a rerun after a stop harmless.  History is appended
    first, then the live table keeps only rows created on or after ``as_of``.
    On other days nothing changes and no rows are returned.
    """
    pin_utc(spark)
    live = spark.read.parquet(live_table)
    if as_of.day != 1:
        return live.where(F.lit(False))
    ensure_table(spark, history_table, live.schema)
    history = spark.read.parquet(history_table)
    cut = midnight_utc(as_of)
    old = live.where(F.col("created_at").isNull() | (F.col("created_at") < cut))
    cols = [c for c in ALLOWANCE_COLUMNS if c in live.columns]
    # Moved rows can only repeat archived rows of the same creation time.
    first, last = old.agg(F.min("created_at"), F.max("created_at")).first()
    history = history.where(F.col("created_at").isNull() | F.col("created_at").between(F.lit(first), F.lit(last)))
    archived = history.select(*[F.col(c).alias(f"h__{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        eq = old[c].eqNullSafe(archived[f"h__{c}"])
        cond = eq if cond is None else cond & eq
    moved = old.join(archived, cond, "left_anti").checkpoint(eager=True)
    append_by_name(moved, history_table)
    write_replacing(live.where(F.col("created_at") >= cut), live_table)
    return moved


def archived_by_month(before: DataFrame, archived: DataFrame, live: DataFrame, employees: DataFrame) -> DataFrame:
    """Allowances per creation month and role before archiving, and where they are afterwards.

    ``before`` is the live table before the rollovers, ``archived`` and ``live`` the history
    and the live table after them.  Staff without a role, or unknown, form a group of their
    own.  ``amount_before`` equals ``archived_amount`` plus ``live_amount`` if nothing was
    lost or doubled.
    """
    parts = [x.select("employee_id", "created_at", "allowance", F.lit(name).alias("part"))
             for name, x in (("before", before), ("archived", archived), ("live", live))]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])

    def amount(part: str):
        return F.coalesce(F.sum(F.when(F.col("part") == part, F.col("allowance"))), F.lit(0)).cast("bigint")

    return (
        rows.join(employees.select("employee_id", "role_id"), "employee_id", "left")
        .groupBy(F.trunc(utc_date("created_at"), "month").alias("month_start"), "role_id")
        .agg(
            F.count_distinct(F.when(F.col("part") == "before", F.col("employee_id"))).alias("staff"),
            amount("before").alias("amount_before"),
            F.count(F.when(F.col("part") == "archived", 1)).alias("archived_rows"),
            amount("archived").alias("archived_amount"),
            amount("live").alias("live_amount"),
        )
    )


def backtest(
    spark: SparkSession, employees: DataFrame, factor_history: DataFrame, catalog: DataFrame, folder: str,
    first: dt.date, last: dt.date, roles: Sequence[int], second_factor: float = 0.0, codes: AllowanceCodes = ALLOWANCE,
) -> DataFrame:
    """Replay every weekly run from ``first`` to ``last``, with the rollovers in between, from empty tables.

    The runs are a week apart.  The live table and its history are made in ``folder``.
    Returns who would have been paid: ``run_date``, ``employee_id``, the ``factor`` used
    and the ``allowance``, one row for each row appended.
    """
    live, history = f"{folder}/allowance", f"{folder}/allowance_history"
    nothing = spark.createDataFrame([], "employee_id bigint")
    empty = allowance_rows(employees, factor_history, catalog, nothing, first, roles, second_factor)
    for path in (live, history):
        ensure_table(spark, path, empty.schema)
    day = first
    while day <= last:
        if day.day == 1:
            monthly_rollover(spark, live, history, day)
        if (day - first).days % 7 == 0:
            weekly_allowance(spark, employees, factor_history, catalog, live, day, roles, second_factor)
        day += dt.timedelta(days=1)
    used = factor_history.groupBy("employee_id", F.date_add(utc_date("created_at"), codes.lag_days).alias("run_date")).agg(
        F.max(bucket_factor_column(codes)).alias("factor")
    )
    paid = spark.read.parquet(history).unionByName(spark.read.parquet(live)).withColumn("run_date", utc_date("created_at"))
    return paid.join(used, ["employee_id", "run_date"], "left").select(
        "run_date", "employee_id", F.coalesce("factor", F.lit(0.0)).alias("factor"), "allowance"
    )


def refresh_and_mirror(spark: SparkSession, rows: DataFrame, primary: str, mirror: str) -> DataFrame:
    """Empty both tables, fill the primary with ``rows`` and copy it to the mirror by position."""
    for path in (primary, mirror):
        if not ensure_table(spark, path, rows.schema):
            reset_table(spark, path)
    overwrite_table(rows, primary, skip_if_empty=False)
    copy_by_position(spark.read.parquet(primary), mirror)
    return spark.read.parquet(mirror)


# --------------------------------------------------------- jobs over a table root


def active_employees_in_roles_job(spark: SparkSession, root: str, roles: Sequence[int] = (21, 22)) -> DataFrame:
    """Active staff of the advisor and collector roles."""
    t = Tables(spark, root)
    return active_employees_in_roles(t.employees, list(roles)).select("employee_id", "role_id")


def factor_rows_on_lag_day_job(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 22)) -> DataFrame:
    """Factor rows of the lag day of ``as_of``."""
    pin_utc(spark)
    t = Tables(spark, root)
    return factor_rows_on_lag_day(t.factor_history, as_of)


def employee_bucket_factor_job(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 22)) -> DataFrame:
    """Highest bucket factor per staff member on the lag day."""
    pin_utc(spark)
    t = Tables(spark, root)
    return employee_bucket_factor(t.factor_history, as_of)


def employee_full_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Display names of all staff."""
    return employee_names(Tables(spark, root).employees)


def allowance_band_matches_job(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 22)) -> DataFrame:
    """Active staff and the bands that contain their factor."""
    pin_utc(spark)
    t = Tables(spark, root)
    staff = active_employees(t.employees).select("employee_id", "role_id")
    return band_matches(staff, t.factor_history, t.catalog_codes, as_of).select(
        "employee_id", "role_id", "factor", "band_code", "range_start", "range_end"
    )


def employees_without_allowance_job(spark: SparkSession, root: str) -> DataFrame:
    """Active staff not in the live allowance table (NOT IN semantics)."""
    t = Tables(spark, root)
    staff = active_employees(t.employees).select("employee_id")
    return anti_join_not_in(staff, t.allowance, "employee_id")


def allowance_backtest_job(
    spark: SparkSession, root: str, first: dt.date = dt.date(2026, 4, 13), last: dt.date = dt.date(2026, 6, 29),
    roles: Sequence[int] = (21, 22), folder: str | None = None,
) -> DataFrame:
    """Who would have been paid when, had the weekly allowance run every Monday since April 2026."""
    t = Tables(spark, root)
    folder = folder or f"{default_target(spark, root, 'allowance_backtest')}/{uuid.uuid4().hex}"
    return backtest(spark, t.employees, t.factor_history, t.catalog_codes, folder, first, last, roles)
