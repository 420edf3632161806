"""Exact nearest vectors by inner product, with MaxScore pruning.

Each dimension is a query term, and its postings are the vectors' components there.  A
component counts from the worst value that the shard has for the query's sign, so no term
lowers a score and each has an upper bound.  A few terms with the largest bounds give a
first score to beat.  It parts the terms: those with small bounds, which can't lift a vector
over that score even together, are non-essential.  The essential postings are read in full
for all vectors that can still win, the others only while a vector stays competitive.  Shards
of the vectors are searched apart and their best merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import reach_package
from ledgerline.sources.parquet import read_table

#: Vectors in a shard and queries in a block.  Each vector is sent once for every block.
SHARD, BLOCK = 8192, 16384
#: Terms that give the first score to beat, and non-essential terms probed between two looks at who is left.
FIRST_TERMS, PROBED_TERMS = 16, 8


class Shard:
    """Integer vectors, one column each, ready for search."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.postings = ids[order], np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.postings.min(1), self.postings.max(1)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own; small ids win ties."""
        worst = np.where(query > 0, self.low, self.high)
        bounds = np.abs(query) * (self.high - self.low)
        order = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # bound of the terms from each on
        at = np.flatnonzero(self.ids != own)
        base = query @ worst
        scores, done, least = np.full(len(at), base), 0, None
        while done < len(order):
            if least is None:
                until = FIRST_TERMS if len(at) > k else len(order)
            else:
                # Bounds of the terms from `essential` on don't add up to the score to beat.
                essential = int(np.argmax(base + rest < least)) if base + rest[-1] < least else len(order)
                until = max(essential, done + PROBED_TERMS)
            for d in order[done:until]:
                if query[d]:
                    values = self.postings[d] if len(at) == len(self.ids) else self.postings[d, at]
                    scores = scores + query[d] * (values - worst[d])
            done = min(until, len(order))
            if len(at) <= k:
                continue
            # The best so far, scored in full, set the score to beat.
            best = at[np.argpartition(-scores, k - 1)[:k]]
            full = np.sort(query @ self.postings[:, best])[0]
            least = full if least is None else max(least, full)
            kept = scores + rest[done] >= least
            at, scores = at[kept], scores[kept]
        chosen = np.lexsort((self.ids[at], -scores))[:k]
        return self.ids[at[chosen]], scores[chosen]


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The column's integer lists as rows; shorter ones are filled up with zeros."""
    found = np.zeros((len(column), width), np.int64)
    for i, row in enumerate(column):
        found[i, : len(row)] = row.values.to_numpy()
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long, without nulls);
    returned are ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.  A query doesn't
    find its own id.  Ties go to the smaller id, and with fewer than ``k`` vectors all are
    returned.  Rows with a null id or vector take no part; of rows with one id the smallest
    vector counts.  Missing trailing components are zeros.

    Queries meet vectors in blocks of bounded size, each in a task of its own.
    """
    def once(df: DataFrame) -> DataFrame:
        return df.filter("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return df.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    reach_package(vectors.sparkSession)
    shards = max(1, -(-vectors.count() // SHARD))
    blocks = max(1, -(-queries.count() // BLOCK))

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if found.num_rows and asked.num_rows:
            width = max(len(x) for t in (found, asked) for x in t.column("vector"))
            shard = Shard(found.column("vec_id").to_numpy(), matrix(found.column("vector"), width))
            for own, query in zip(asked.column("vec_id").to_pylist(), matrix(asked.column("vector"), width), strict=True):
                ids, scores = shard.search(own, query, k)
                out.append((np.full(len(ids), own), ids, scores))
        parts = [np.concatenate(x).astype(np.int64) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, parts), strict=True)))

    left = dealt(once(vectors), "shard", shards, "block", blocks).groupBy("shard", "block")
    right = dealt(once(queries), "block", blocks, "shard", shards).groupBy("shard", "block")
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth embedding by id, the five others with the highest inner product.

    Components are scaled by 256 and rounded down first.  Vectors that are null or hold a
    null or non-finite component take no part.
    """
    real = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("long"))
    vectors = read_table(spark, root, "embeddings").filter(real).select("vec_id", scaled.alias("vector"))
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))
