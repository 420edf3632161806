"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint holds the smallest hashes of a text's shingles of five words.  It is written
as text, and those of a text's parts merge into that of the whole (but for shingles that
cross the cut).  Two fingerprints tell how alike their texts are and how much of one lies
in the other; one alone tells how many different shingles its text has.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.frames import texts_of, with_columns
from ledgerline.llm.words import shingles

#: Hashes in a fingerprint.
SIZE = 128


def write(hashes: np.ndarray) -> str:
    """Ascending 32-bit hashes as text."""
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def read(fingerprint: str | None) -> np.ndarray:
    """The ascending hashes of a fingerprint; none for a null or empty one."""
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u4")


def sketches(texts: list[str], size: int = SIZE) -> list[str]:
    """The fingerprint of each text.  One without words has an empty fingerprint."""
    found, at = shingles(texts)
    short = (found >> np.uint64(32)).astype(np.uint32)
    return [write(np.unique(short[a:b])[:size]) for a, b in zip(at, at[1:], strict=False)]


def merge(a: str | None, b: str | None, size: int = SIZE) -> str:
    """The fingerprint of both texts' shingles together."""
    return write(np.union1d(read(a), read(b))[:size])


def resemblance(a: str | None, b: str | None, size: int = SIZE) -> float:
    """Estimated Jaccard similarity of the shingles; 1 if neither text has any."""
    a, b = read(a), read(b)
    both = np.union1d(a, b)[:size]
    if not len(both):
        return 1.0
    return float(np.isin(both, np.intersect1d(a, b, True), True).mean())


def distinct_shingles(a: str | None, size: int = SIZE) -> float:
    """Estimated number of different shingles; exact below ``size``."""
    a = read(a)
    return float(len(a)) if len(a) < size else (size - 1) / (float(a[-1]) + 1) * 2.0**32


def containment(a: str | None, b: str | None, size: int = SIZE) -> float:
    """Estimated part of the first text's shingles that the second has too; 1 for none."""
    total = distinct_shingles(a, size)
    if not total:
        return 1.0
    return min(1.0, resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size) / total)


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with the fingerprint of each text column: ``{text column: new column}``.

    A null text counts as empty.  A text that several columns or neighbouring rows hold is
    worked out once.
    """
    def compute(*found: pa.Array) -> list[pa.Array]:
        texts = [texts_of(c) for c in found]
        each = list(dict.fromkeys(x for c in texts for x in c))
        known = dict(zip(each, sketches(each), strict=True))
        return [pa.array([known[x] for x in c], pa.string()) for c in texts]

    return with_columns(df, list(columns), ", ".join(f"`{c}` string" for c in columns.values()), compute)


def add_likeness(df: DataFrame, pairs: dict[str, tuple[str, str]], measure=resemblance) -> DataFrame:
    """``df`` with a ``measure`` of two fingerprint columns for each new column in ``pairs``."""
    inputs = list(dict.fromkeys(c for pair in pairs.values() for c in pair))

    def compute(*found: pa.Array) -> list[pa.Array]:
        values = dict(zip(inputs, (c.to_pylist() for c in found), strict=True))
        return [pa.array([measure(x, y) for x, y in zip(values[a], values[b], strict=True)], pa.float64()) for a, b in pairs.values()]

    return with_columns(df, inputs, ", ".join(f"`{c}` double" for c in pairs), compute)
