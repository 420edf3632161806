"""Relational building blocks: catalogue lookups, day filters, band and anti joins.

Everything is joined by key and left to adaptive execution, which turns a side into a
broadcast only after measuring it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import date_lit, fail_if, midnight_utc


class DuplicateCodeError(ValueError):
    """A business code that must name one catalogue row names several."""


def resolve_codes(
    catalog: DataFrame, pairs: Iterable[tuple[str, str]]
) -> dict[tuple[str, str], int | None]:
    """Map each (catalog, code) pair to the id of its one catalogue row.

    Codes compare exactly (case and blanks matter).  A missing code maps to None; a
    code listed twice raises :class:`DuplicateCodeError`, as a scalar subquery would.
    Only one row per requested pair reaches the driver.
    """
    wanted = list(dict.fromkeys(pairs))
    if not wanted:
        return {}
    match = None
    for cat, code in wanted:
        cond = (F.col("catalog") == cat) & (F.col("code") == code)
        match = cond if match is None else (match | cond)
    rows = (
        catalog.where(match)
        .groupBy("catalog", "code")
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
        .collect()
    )
    found = {(r["catalog"], r["code"]): (r["n"], r["id"]) for r in rows}
    out: dict[tuple[str, str], int | None] = {}
    for pair in wanted:
        n, ident = found.get(pair, (0, None))
        if n > 1:
            raise DuplicateCodeError(f"code {pair[1]!r} is listed {n} times in catalog {pair[0]!r}")
        out[pair] = ident
    return out


def resolve_codes_frame(catalog: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """The pairs with their ids as a DataFrame: (catalog, code, id); fails on duplicates."""
    ids = resolve_codes(catalog, pairs)
    spark = catalog.sparkSession
    return spark.createDataFrame(
        [(c, k, ids[(c, k)]) for c, k in pairs], "catalog string, code string, id bigint"
    )


def catalog_decoder(
    catalog: DataFrame, name: str, key: str = "id", value: str = "description", prefix: str = "dec"
) -> DataFrame:
    """One row per key of a catalogue: (``<prefix>_key``, ``<prefix>_value``, ``<prefix>_n``).

    ``_n`` counts the catalogue rows with that key so that a caller can fail a lookup
    that finds several, as a correlated scalar subquery does.
    """
    rows = (
        catalog.where(F.col("catalog") == name)
        .where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(f"{prefix}_key"))
        .agg(F.max(value).alias(f"{prefix}_value"), F.count(F.lit(1)).alias(f"{prefix}_n"))
    )
    return rows


def lookup_value(
    df: DataFrame,
    on: Column | str,
    dim: DataFrame,
    out: str,
    prefix: str = "dec",
) -> DataFrame:
    """Add ``out`` = the decoder's value for ``on``; never changes the row count.

    ``dim`` comes from :func:`catalog_decoder`.  No match gives NULL; several
    matching rows fail the query, only for rows that actually look one up.
    """
    key = F.col(on) if isinstance(on, str) else on
    joined = df.join(dim, key == F.col(f"{prefix}_key"), "left")
    value = fail_if(
        F.col(f"{prefix}_n") > 1,
        F.col(f"{prefix}_value"),
        F.concat(F.lit(f"lookup {out}: several rows for key "), F.col(f"{prefix}_key").cast("string")),
    )
    return joined.withColumn(out, value).drop(f"{prefix}_key", f"{prefix}_value", f"{prefix}_n")


def filter_in_list(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose column is in a bound list; NULL never matches, an empty list keeps none."""
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(list(values)))


def filter_day(df: DataFrame, column: str, as_of: dt.date | str, lag: int = 0) -> DataFrame:
    """Rows whose timestamp falls on the UTC day ``as_of - lag``.

    A half-open range on the raw column, so the predicate reaches the Parquet scan.
    """
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    day = day - dt.timedelta(days=lag)
    nxt = day + dt.timedelta(days=1)
    c = F.col(column)
    return df.where((c >= midnight_utc(day)) & (c < midnight_utc(nxt)))


def count_for_day(df: DataFrame, column: str, as_of: dt.date | str) -> int:
    """Number of rows whose date column equals ``as_of`` (a scalar gate)."""
    return df.where(F.col(column) == date_lit(as_of)).agg(F.count(F.lit(1))).first()[0]


def join_band(
    df: DataFrame,
    bands: DataFrame,
    key: str,
    band_key: str,
    value: str,
    lo: str,
    hi: str,
) -> DataFrame:
    """Equi-join on the key plus ``lo <= value <= hi``, bounds inclusive.

    A value in no band drops the row and overlapping bands repeat it.  A row meets all
    bands of its key, which suits code lists; for keys with many periods of time see
    ``operators.intervals.join_periods``.
    """
    cond = (df[key] == bands[band_key]) & df[value].between(bands[lo], bands[hi])
    return df.join(bands, cond, "inner")


def anti_join_not_in(df: DataFrame, existing: DataFrame, key: str, existing_key: str | None = None) -> DataFrame:
    """``df WHERE key NOT IN (SELECT existing_key FROM existing)``, NULL-aware.

    Empty ``existing``: every row stays, NULL keys included.  A NULL among the
    existing keys: no row stays.  Otherwise rows whose key is not NULL and is not
    among the existing keys.  A one-row aggregate decides which case holds, and the
    common case is a shuffled anti-join, so neither side has to fit in memory.
    """
    ek = existing_key or key
    stats = existing.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(ek).isNull(), 1)).alias("nulls"),
    ).first()
    if stats["n"] == 0:
        return df
    if stats["nulls"] > 0:
        return df.where(F.lit(False))
    keys = existing.select(F.col(ek).alias("__existing_key")).distinct()
    return df.where(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("__existing_key"), "left_anti")


def latest_per_group(
    df: DataFrame,
    key: Sequence[str] | str,
    order: Sequence[Column],
    keep: Sequence[str],
    nulls_first_desc: bool = True,
) -> DataFrame:
    """One row per key: the values of ``keep`` from the row with the greatest ``order``.

    ``max_by`` aggregates partially before the shuffle, so a hot key does not pile
    up in one task.  With ``nulls_first_desc`` a NULL order value ranks above all
    values (descending with NULLs first); ties pick any one row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ranks = []
    for o in order:
        if nulls_first_desc:
            ranks.append(o.isNull())
        ranks.append(o)
    rank = F.struct(*ranks)
    picked = F.max_by(F.struct(*[F.col(c) for c in keep]), rank).alias("__latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in keep])
