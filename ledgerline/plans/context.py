"""Calendar and catalogue context of a run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import calendar_columns, date_lit
from ledgerline.sources.parquet import Tables

CALENDAR_COLUMNS = ("week_start", "week_end", "iso_week", "month_start", "month_end", "month", "year")


def with_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Add week, ISO week, month bounds, month and calendar year of a date column."""
    cols = calendar_columns(date_col)
    return df.withColumns({name: cols[name] for name in CALENDAR_COLUMNS})


def run_context(catalog: DataFrame, as_of: dt.date, advisor_role: str = "ASESOR",
                collector_role: str = "GESTOR") -> DataFrame:
    """One row: the run date's calendar fields, region ids and bucket scales.

    ``regions`` are the region catalogue ids, ascending, NULLs dropped and repeats
    kept.  The scales are the bucket catalogue ids owned by the advisor and the
    collector roles, as text (sorted, so runs compare).  One global aggregate over the fixed catalogue; the
    calendar fields are expressions on the literal run date.
    """
    is_bucket = F.col("catalog") == "bucket"
    agg = catalog.agg(
        F.sort_array(F.collect_list(F.when(F.col("catalog") == "region", F.col("id")))).alias("regions"),
        F.sort_array(
            F.collect_list(F.when(is_bucket & (F.col("code") == advisor_role), F.col("id").cast("string")))
        ).alias("advisor_scales"),
        F.sort_array(
            F.collect_list(F.when(is_bucket & (F.col("code") == collector_role), F.col("id").cast("string")))
        ).alias("collector_scales"),
    )
    cal = calendar_columns(date_lit(as_of))
    return agg.select(
        date_lit(as_of).alias("run_date"),
        *[cal[name].alias(name) for name in CALENDAR_COLUMNS],
        "regions",
        "advisor_scales",
        "collector_scales",
    )


def calendar_fields_job(spark: SparkSession, root: str) -> DataFrame:
    """Calendar fields of every loan's contract date."""
    loans = Tables(spark, root).loans.select("loan_id", "contract_date")
    return with_calendar(loans, "contract_date")


def run_context_job(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 15)) -> DataFrame:
    """Context row of a run date."""
    return run_context(Tables(spark, root).catalog_codes, as_of)
