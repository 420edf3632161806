"""Joins whose larger side has a few very frequent keys.

A join sends all rows of a key to one task.  Here a sketch of frequent items finds the keys
that hold a large share of the rows, and only their rows are spread over several tasks; the
other side's few rows for them go to each.  Unlike the splitting that Spark does at run
time, this also holds when the join's result is shuffled on the same key again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_keys(df: DataFrame, key: str, share: float) -> list:
    """Keys that hold at least ``share`` of the rows, so at most ``1 / share`` of them.

    The sketch keeps a fixed number of counters a task and may name a key slightly below
    the share, never miss one well above it.  NULL is not a key.
    """
    if not 0.001 <= share <= 1:
        raise ValueError("share must lie between 0.001 and 1")
    most = int(1 / share)
    top = F.expr(f"approx_top_k(`{key}`, {most}, {max(100, 10 * most)})")
    found = df.where(F.col(f"`{key}`").isNotNull()).agg(F.count(F.lit(1)).alias("rows"), top.alias("top")).first()
    return [x["item"] for x in found["top"] or [] if x["count"] >= share * found["rows"]]


def join_spread(many: DataFrame, few: DataFrame, key: str, how: str = "left", share: float = 0.02, ways: int = 32) -> DataFrame:
    """``many`` joined with ``few`` on ``key``, the rows of frequent keys spread over ``ways`` tasks.

    ``how`` is ``left`` or ``inner``; both keep a row of ``many`` once for each match.  The
    place of a row follows from its values, so a task that runs again finds the same rows;
    rows that are equal in all columns stay together.  Without frequent keys this is a plain join.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a join cannot be spread as {how!r}")
    hot = frequent_keys(many, key, share)
    if not hot:
        return many.join(few, key, how)
    part = "part"
    while part in {c.lower() for c in many.columns + few.columns}:
        part = f"_{part}"
    is_hot = F.col(f"`{key}`").isin(hot)
    place = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in many.columns)), F.lit(ways)).cast("int")
    dealt = many.withColumn(part, F.when(is_hot, place).otherwise(0))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(ways - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(few.withColumn(part, F.explode(copies)), [key, part], how).drop(part)
