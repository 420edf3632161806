"""Approximate nearest vectors by cosine, with a vantage-point tree for each shard.

A tree halves its vectors again and again by their distance to a vantage point.  On the
unit sphere distance falls as the cosine rises and obeys the triangle inequality: a half
whose distances to the vantage point differ from the query's by more than the current k-th
distance holds nothing nearer.  Search also skips halves that come close to that: the
difference is multiplied by a factor first.  Factor 1 gives exact results.  Shards are
searched apart and their best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import partitions_of, reach_package
from ledgerline.sources.parquet import read_table

#: Vectors in a shard and queries in a block, at most; and vectors that are worth a task.
SHARD, BLOCK, WORTH = 1 << 16, 1 << 16, 1 << 12
#: Vectors in a leaf, and queries that go through a tree together.
LEAF, TOGETHER = 256, 2048
#: By how much a half is skipped too early.
FACTOR = 5.0


class Tree:
    """A vantage-point tree over unit vectors."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        draw = np.random.default_rng(0)
        self.order = np.arange(len(vectors))
        #: Nodes by number: first and last place; and for inner nodes the vantage point, and for
        #: each half its node and its least and greatest distance to that point.
        self.nodes: list[tuple] = [(0, len(vectors))]
        for at, (start, end) in enumerate(self.nodes):  # grows on the way
            if end - start <= leaf:
                continue
            rows = self.order[start:end]
            # Of a few points, the one that the others' distances differ most to.
            some = vectors[rows[draw.integers(len(rows), size=256)]]
            vantage = max(some[:8], key=lambda v: apart(some @ v).std())
            away = apart(vectors[rows] @ vantage)
            half = len(rows) // 2
            by = np.argpartition(away, half)
            self.order[start:end], away = rows[by], away[by]
            halves = []
            for a, b in ((0, half), (half, len(rows))):
                halves.append((len(self.nodes), away[a:b].min(), away[a:b].max()))
                self.nodes.append((start + a, start + b))
            self.nodes[at] = (start, end, vantage, halves)
        self.vectors = vectors[self.order]

    def search(self, queries: np.ndarray, k: int, factor: float) -> np.ndarray:
        """Rows of the ``k`` nearest vectors found for each query; -1 where there are fewer.

        Each query first looks into the leaf that it would stand in, which sets the distance
        to beat.  Then all queries pass over the tree together.
        """
        best = np.full((len(queries), k), -3.0)
        rows = np.full((len(queries), k), -1)
        home = np.full(len(queries), -1)

        def compare(start: int, end: int, asked: np.ndarray) -> None:
            here = queries[asked] @ self.vectors[start:end].T
            better = here.max(1) > best[asked].min(1)
            asked, here = asked[better], here[better]
            found = np.hstack([best[asked], here])
            at = np.hstack([rows[asked], np.broadcast_to(np.arange(start, end), here.shape)])
            top = np.argpartition(-found, k - 1, axis=1)[:, :k]
            best[asked], rows[asked] = np.take_along_axis(found, top, 1), np.take_along_axis(at, top, 1)

        def visit(number: int, asked: np.ndarray, first: bool) -> None:
            start, end, *inner = self.nodes[number]
            if not inner:
                if first:
                    home[asked] = number
                else:
                    asked = asked[home[asked] != number]
                compare(start, end, asked)
                return
            vantage, halves = inner
            away = apart(queries[asked] @ vantage)
            gaps = [np.maximum(0, np.maximum(low - away, away - high)) for _, low, high in halves]
            for i, (child, _, _) in enumerate(halves):
                if first:
                    go = (gaps[0] <= gaps[1]) == (i == 0)
                else:
                    go = factor * gaps[i] <= apart(best[asked].min(1)) + 1e-7
                if go.any():
                    visit(child, asked[go], first)

        for at in range(0, len(queries), TOGETHER):
            if len(self.vectors):
                asked = np.arange(at, min(at + TOGETHER, len(queries)))
                visit(0, asked, True)
                visit(0, asked, False)
        return np.where(rows < 0, -1, self.order[rows])


def apart(cosines: np.ndarray) -> np.ndarray:
    """Distances between unit vectors with these cosines."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows, added up in order, so that equal rows give equal results."""
    return (a * b).T.copy().sum(0) if a.size else np.zeros(len(a))


def rows_of(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The column's lists as rows of doubles; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    found = np.zeros((len(column), width))
    found[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return found


class Shard:
    """Vectors with their ids, ready for search."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        lengths = np.sqrt(dots(vectors, vectors))
        units, point = np.unique(vectors / lengths[:, None], axis=0, return_inverse=True)
        # Of equal directions only the k + 1 smallest ids can be among a query's k nearest.
        order = np.lexsort((ids, point))
        firsts = np.searchsorted(point[order], np.arange(len(units)))
        order = order[np.arange(len(order)) - firsts[point[order]] <= k]
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.firsts = np.searchsorted(point[order], np.arange(len(units) + 1))
        self.tree, self.k = Tree(units), k

    def search(self, own: np.ndarray, queries: np.ndarray, factor: float) -> list[np.ndarray]:
        """Query ids, found ids and cosines, at most ``k`` for each query."""
        lengths = np.sqrt(dots(queries, queries))
        # One more for the query itself, and one for what rounding may swap.
        points = self.tree.search(queries / lengths[:, None], self.k + 2, factor)
        asked, place = np.nonzero(points >= 0)
        points = points[asked, place]
        counts = self.firsts[points + 1] - self.firsts[points]
        asked = np.repeat(asked, counts)
        at = np.repeat(self.firsts[points] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        other = self.ids[at] != own[asked]
        asked, at = asked[other], at[other]
        score = dots(queries[asked], self.vectors[at]) / (lengths[asked] * self.lengths[at])
        order = np.lexsort((self.ids[at], -score, asked))
        asked, at, score = asked[order], at[order], score[order]
        kept = np.arange(len(asked)) - np.searchsorted(asked, asked) < self.k
        return [own[asked[kept]], self.ids[at[kept]], score[kept]]


def nearest_found(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = FACTOR) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` (long) and ``vector`` (array of a number type).  The score is
    the cosine in double precision, and ties go to the smaller id.  A query doesn't find
    its own id; with fewer than ``k`` others all are returned.  ``factor`` trades recall for
    speed; 1 is exact.

    Rows with a null id, and vectors that are null, all zeros, or hold a null or non-finite
    component, take no part.  Of rows with one id the smallest vector counts.  Missing
    trailing components are zeros.

    Every query meets every shard.  Both come in parts of bounded size, a pair in a task, so
    each vector is sent once for 65,536 queries, and each query once for 65,536 vectors.
    """
    real = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(vector, x -> x != 0)"

    def once(df: DataFrame) -> DataFrame:
        return df.filter(f"vec_id IS NOT NULL AND {real}").groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return df.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    spark = vectors.sparkSession
    reach_package(spark)
    count = vectors.count()
    shards = max(1, -(-count // SHARD), min(partitions_of(spark), -(-count // WORTH)))
    blocks = max(1, -(-queries.count() // BLOCK))

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if found.num_rows and asked.num_rows:
            width = max(int(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max()) for t in (found, asked))
            shard = Shard(found.column("vec_id").to_numpy(), rows_of(found.column("vector"), width), k)
            out = shard.search(asked.column("vec_id").to_numpy(), rows_of(asked.column("vector"), width), factor)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, out), strict=True)))

    left = dealt(once(vectors), "shard", shards, "block", blocks).groupBy("shard", "block")
    right = dealt(once(queries), "block", blocks, "shard", shards).groupBy("shard", "block")
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def similar_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth embedding by id, the five nearest others found, by cosine."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_found(vectors, vectors.filter("vec_id % 50 = 0"))
