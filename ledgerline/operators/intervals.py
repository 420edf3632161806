"""Joins and running sums along time that stay spread over tasks when one key is busy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Widths of the time bins in microseconds: a day, and eight times as much at each further level.
WIDTHS = [86_400_000_000 * 8**level for level in range(5)]


def join_periods(points: DataFrame, periods: DataFrame, key: str, at: str, start: str, end: str) -> DataFrame:
    """Each row of ``points`` with the rows of ``periods`` of its key that its time falls in.

    A period holds its ``start`` and not its ``end``; a NULL bound is open.  Points without a
    period or with a NULL time drop out, and overlapping periods repeat them.  All columns of
    both sides are returned, the key once; other names must differ.

    Short periods are kept in narrow time bins and long ones in wide bins, so that a period is
    in two bins at most.  A point looks into one bin of each width.  A key with very many
    periods is thus spread over its bins, and a point meets only periods near it.
    """
    top = len(WIDTHS)
    first, last = F.unix_micros(F.col(start)), F.unix_micros(F.col(end))
    level = F.lit(top)
    for i in reversed(range(top)):
        level = F.when(last - first <= WIDTHS[i], i).otherwise(level)

    def place(time: Column, which: int) -> Column:
        return F.floor(time / F.lit(WIDTHS[which])).cast("bigint") if which < top else F.lit(0).cast("bigint")

    held = periods.where(F.col(start).isNull() | F.col(end).isNull() | (F.col(start) < F.col(end))).withColumn("__level", level)
    ends = F.array(F.lit(0).cast("bigint"))
    for i in range(top):
        ends = F.when(F.col("__level") == i, F.array_distinct(F.array(place(first, i), place(last - 1, i)))).otherwise(ends)
    held = held.withColumn("__bin", F.explode(ends))
    time = F.unix_micros(F.col(at))
    bins = F.array(*[F.struct(F.lit(i).alias("__level"), place(time, i).alias("__bin")) for i in range(top + 1)])
    asked = points.where(F.col(at).isNotNull()).select("*", F.inline(bins))
    inside = (F.col(start).isNull() | (F.col(start) <= F.col(at))) & (F.col(end).isNull() | (F.col(at) < F.col(end)))
    return asked.join(held, [key, "__level", "__bin"]).where(inside).drop("__level", "__bin")


def with_running_sum(df: DataFrame, key: str, at: str, value: str, total: str, then: str | None = None) -> DataFrame:
    """``df`` with the sum of ``value`` over its key's rows up to each row, in the order of ``at``.

    Rows of one time are ordered by ``then``.  Sums are taken within each month and moved up by
    the months before, so that a busy key's rows are spread over its months.
    """
    rows = df.withColumn("__month", F.trunc(at, "month"))
    earlier = Window.partitionBy(key).orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy(key, "__month").agg(F.sum(value).alias("__sum"))
    months = months.select(key, "__month", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy(key, "__month").orderBy(at, *([then] if then else [])).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("__within", F.sum(value).over(within)).join(months, [key, "__month"])
    return summed.withColumn(total, F.col("__before") + F.col("__within")).drop("__month", "__before", "__within")
