"""Coercing a DataFrame to a target table's schema.

The target schema wins: missing columns become NULL, extra columns are dropped and
columns take the target's order.  Each column is cast by its target type:

==============  ==============================================================
target          rule
==============  ==============================================================
date, times     text that isn't a full ISO date or time becomes NULL
integers        '12.0' reads as 12, junk becomes NULL, a fraction fails
float, double   unparseable text and NaN become NULL
decimal         the NULL sentinels and '' become NULL; other junk fails
boolean         the NULL sentinels become NULL; other non-boolean text fails
string          the NULL sentinels become NULL; '' is kept
other           plain cast
==============  ==============================================================

The NULL sentinels are the texts a NULL takes when data pass through text:
``None``, ``nan``, ``NaN`` and ``<NA>``.  Everything is one ``select`` of built-in
expressions, so conforming adds no stage to the plan.  Conforming twice equals
conforming once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import fail_if

#: Texts that stand for NULL after a trip through text.
NULL_SENTINELS: tuple[str, ...] = ("None", "nan", "NaN", "<NA>")

#: How the text of a full date or time begins, and of a number with a fraction.
ISO_START = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|\s*$)"
FRACTION = r"^\s*[+-]?[0-9]*\.[0-9]*[1-9][0-9]*\s*$"

#: A number written with an exponent.
EXPONENT = r"^\s*[+-]?[0-9.]+[eE][+-]?[0-9]+\s*$"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def nullable_schema(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable."""
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


def _is_sentinel(c: Column, sentinels: Sequence[str], with_empty: bool = False) -> Column:
    values = list(sentinels) + ([""] if with_empty else [])
    return c.isin(values)


def _strict(parsed: Column, raw: Column, name: str, kind: str) -> Column:
    bad = raw.isNotNull() & parsed.isNull()
    msg = F.concat(F.lit(f"column {name}: cannot read as {kind}: "), raw.cast("string"))
    return fail_if(bad, parsed, msg)


def _whole_with_exponent(c: Column) -> Column:
    """Whether a number text with an exponent is whole, by counting its decimal places."""
    digits = F.regexp_replace(F.regexp_extract(c, r"([0-9.]+)[eE]", 1), r"\.", "")
    zeros = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    places = F.length(F.regexp_extract(c, r"\.([0-9]*)", 1)) - zeros - F.regexp_extract(c, r"[eE]([+-]?[0-9]+)", 1).try_cast("int")
    return (places <= 0) | (zeros == F.length(digits))


def conform_column(c: Column, source: T.DataType, target: T.DataType, name: str,
                   sentinels: Sequence[str] = NULL_SENTINELS) -> Column:
    """One column coerced to ``target`` by the rules of this module."""
    if source == target:
        if isinstance(target, T.StringType):
            return F.when(~_is_sentinel(c, sentinels), c)
        return c
    text = isinstance(source, T.StringType)
    if isinstance(target, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        if not text:
            return c.try_cast(target)
        # A lone year or trailing junk would pass Spark's own cast.
        full = c.rlike(ISO_START) & c.try_cast("timestamp").isNotNull()
        return F.when(full, c.try_cast(target))
    if isinstance(target, _INTEGRAL):
        if not text and isinstance(source, _INTEGRAL):
            return c.cast(target)
        exact = c.try_cast(T.DecimalType(38, 9))
        # Digits beyond the ninth place are rounded off by the cast, so text is searched for them.
        whole = (exact == F.floor(exact)) & (~c.rlike(FRACTION) if text else c == F.floor(c))
        if text:
            whole = F.when(c.rlike(EXPONENT), _whole_with_exponent(c)).otherwise(whole)
        msg = F.concat(F.lit(f"column {name}: fraction in integer column: "), c.cast("string"))
        return fail_if(exact.isNotNull() & ~whole, exact.cast(target), msg)
    if isinstance(target, (T.FloatType, T.DoubleType)):
        v = c.try_cast(target)
        return F.when(~F.isnan(v), v)
    if isinstance(target, T.DecimalType):
        if not text:
            return c.cast(target)
        cleaned = F.when(~_is_sentinel(c, sentinels, with_empty=True), c)
        return _strict(cleaned.try_cast(target), cleaned, name, target.simpleString())
    if isinstance(target, T.BooleanType):
        if not text:
            return c.cast(target)
        cleaned = F.when(~_is_sentinel(c, sentinels), c)
        return _strict(cleaned.try_cast(target), cleaned, name, "boolean")
    if isinstance(target, T.StringType):
        s = c.cast("string")
        return F.when(~_is_sentinel(s, sentinels), s)
    return c.cast(target)


def conform(df: DataFrame, schema: T.StructType, sentinels: Sequence[str] = NULL_SENTINELS) -> DataFrame:
    """Coerce ``df`` to ``schema``: add, drop, reorder and cast columns."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in have:
            value = conform_column(F.col(f"`{f.name}`"), have[f.name], f.dataType, f.name, sentinels)
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match ``df`` to ``schema`` by column name: add missing columns as NULL, drop extra
    ones, reorder, and cast; values are otherwise unchanged (no sentinel handling)."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`") if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])
