"""Choosing the rows that a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_remainder(key: str, parts: int) -> Column:
    """``crc32`` of a key column's text modulo ``parts``: a fixed split into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` texts of each value 0 and 1 of ``label``: columns ``text``, ``y``.

    Held-out documents are left out.  Rows whose text or label is null, and labels of
    unknown documents, teach nothing.
    """
    known = labels.filter(F.col(label).isin(0, 1) & (fold_remainder("doc_id", 4) != 2))
    sizes = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    wanted = F.when(F.col(label) == 1, min(1.0, per_class / sizes.get(1, 1))).otherwise(min(1.0, per_class / sizes.get(0, 1)))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) < wanted)
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", "text")
    # The chosen rows are bounded by ``per_class``, so they go to the texts and not the reverse.
    chosen = F.broadcast(chosen.select("doc_id", F.col(label).cast("int").alias("y")))
    return texts.join(chosen, "doc_id").select("text", "y")
