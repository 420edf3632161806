"""Groups of near-duplicate texts: a Jaccard self-join on word shingles.

Two texts are linked if their sets of five-word shingles overlap by at least the
threshold.  Texts with the same set are one node from the start, so exact copies cost
nothing.  Nodes that agree in a band of MinHash values may be linked; such candidates form
groups, and a group is compared in blocks of bounded size.  Within a pair of blocks,
MinHash values are compared a few at a time, and a pair is dropped as soon as the chance
that it reaches the threshold, given the matches so far, falls below a tolerance.  The
pairs left are checked exactly.  No pair ever becomes a row: a block gives each node its
number of links and one tie to the group it belongs to.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.frames import reach_package, saved, shuffled_anew, texts_of, with_columns
from ledgerline.llm.words import mixed, shingles
from ledgerline.sources.parquet import read_table

#: Two texts with similarity 0.8 share none of the bands with a chance of 5 in a million.
BANDS, BAND_SIZE = 40, 6
#: Values compared at a time, and at most, before a pair is checked exactly.
STEP, COMPARED = 32, 128
#: Characters of text in a block.
BLOCK_CHARS = 4_000_000


def minhashes(hashes: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values of each set of hashes: a row per set that isn't empty."""
    starts = at[:-1][np.diff(at) > 0]
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    seeds = mixed(np.arange(1, 2 * count + 1, dtype=np.uint64)).astype(np.uint32)
    found = np.empty((len(starts), count), np.uint32)
    if len(starts):
        for k in range(count):
            found[:, k] = np.minimum.reduceat((short ^ seeds[k]) * (seeds[count + k] | np.uint32(1)), starts)
    return found


def sets_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The different shingle hashes of each text, ascending, and where each text's start."""
    found, at = shingles(texts)
    each = [np.unique(found[a:b]) for a, b in zip(at, at[1:], strict=False)]
    return np.concatenate(each) if each else found, np.cumsum([0, *map(len, each)])


def names(hashes: np.ndarray, at: np.ndarray) -> list[bytes]:
    """A 128-bit name for each set; equal sets, and only they, have equal names."""
    filled = np.diff(at) > 0
    sums = np.zeros((len(filled), 2), np.uint64)
    if filled.any():
        for i, salt in enumerate((0x51, 0xA3)):
            sums[filled, i] = np.add.reduceat(mixed(hashes + np.uint64(salt)), at[:-1][filled])
    return [x.tobytes() for x in sums]


@lru_cache(maxsize=8)
def fewest_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """After so many compared values: the matches below which a pair is dropped.

    With all similarities equally likely beforehand, ``m`` matches of ``n`` leave a chance
    of ``P(Binomial(n + 1, threshold) <= m)`` that the similarity reaches the threshold.
    """
    found = {}
    for n in range(STEP, COMPARED + 1, STEP):
        chance, m = (1 - threshold) ** (n + 1), 0
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        found[n] = m
    return found


def linked(hashes: np.ndarray, at: np.ndarray, side: np.ndarray, threshold: float, tolerance: float):
    """Yields each set's number and the later sets that it is linked to.

    Sets of the same ``side`` are compared if there is one side only; else those of
    different sides.
    """
    sizes, n = np.diff(at), len(at) - 1
    values = minhashes(hashes, at, COMPARED)
    least = fewest_matches(threshold, tolerance)
    ids = np.unique(hashes, return_inverse=True)[1]
    seen = np.zeros(len(hashes) + 1, bool)
    alone = (side == side[0]).all()
    for i in range(n - 1):
        others = np.arange(i + 1, n)
        near = (sizes[others] >= threshold * sizes[i]) & (threshold * sizes[others] <= sizes[i])
        others = others[near & (alone | (side[others] != side[i]))]
        matches = np.zeros(len(others), np.int64)
        for k in range(0, COMPARED, STEP):
            if not len(others):
                break
            matches += (values[others, k : k + STEP] == values[i, k : k + STEP]).sum(1)
            kept = matches >= least[k + STEP]
            others, matches = others[kept], matches[kept]
        if not len(others):
            continue
        own = ids[at[i] : at[i + 1]]
        seen[own] = True
        lengths = sizes[others]
        firsts = np.cumsum(lengths) - lengths
        members = np.repeat(at[others] - firsts, lengths) + np.arange(lengths.sum())
        shared = np.add.reduceat(seen[ids[members]], firsts, dtype=np.int64)
        seen[own] = False
        found = others[shared >= threshold * (lengths + sizes[i] - shared) - 1e-9]
        if len(found):
            yield i, found


def top(of: np.ndarray, i: int) -> int:
    """The first set of the group that set ``i`` is in, with shorter ways for later calls."""
    while of[i] != i:
        of[i] = of[of[i]]
        i = of[i]
    return i


def similar_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, tolerance: float = 1e-6
) -> DataFrame:
    """Each row's ``key`` with the ``class_id`` of its group and its number of ``links``.

    ``links`` counts the other rows whose shingle sets overlap the row's by ``threshold``
    or more; a group holds all rows that such links join, and is named after its smallest
    key.  Null texts and texts without words are alike among themselves and linked to no
    others.  Rows are never merged, whatever their keys; rows with a null key are compared
    like all others, but null names a group only if all of its keys are null.
    """
    def describe(column: pa.Array) -> list[pa.Array]:
        hashes, at = sets_of(texts_of(column))
        values = minhashes(hashes, at, BANDS * BAND_SIZE).astype(np.uint64).reshape(-1, BANDS, BAND_SIZE)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(values), 1))
        for k in range(BAND_SIZE):
            bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
        ends = np.cumsum([0, *(BANDS * (np.diff(at) > 0))], dtype=np.int32)
        return [
            pa.array(names(hashes, at), pa.binary()),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.view(np.int64).ravel())),
        ]

    reach_package(docs.sparkSession)
    # Rows are found again by their key, or by their text where that is null.
    by_text = F.when(F.col(key).isNull(), F.xxhash64(text)).alias("_by_text")
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), by_text)
    found = saved(with_columns(rows, ["_text"], "node binary, bands array<long>", describe, drop=("_text",)), "sets")
    nodes = found.groupBy("node").agg(
        F.min("_key").alias("_key"), F.min("_by_text").alias("_by_text"), F.count("*").alias("copies"), F.first("bands").alias("bands")
    )
    nodes = saved(nodes, "nodes")

    # Nodes that share a band hang on the smallest of them.
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high").drop("high")
    groups = components(bands.join(shuffled_anew(shared, "band"), "band").filter("node != low").select("node", "low"))

    # Texts of the candidates, dealt into blocks; each pair of a group's blocks meets once.
    candidates = groups.join(nodes.drop("bands"), "node")
    keyed = rows.drop("_by_text").join(candidates.drop("_by_text"), "_key").drop("_key")
    unkeyed = rows.filter("_key IS NULL").groupBy("_by_text").agg(F.first("_text").alias("_text"))
    unkeyed = unkeyed.join(candidates.filter("_key IS NULL").drop("_key"), "_by_text").drop("_by_text")
    texts = saved(keyed.unionByName(unkeyed).withColumn("size", F.char_length("_text")), "candidates")
    parts = texts.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_CHARS).cast("int").alias("parts"))
    dealt = texts.join(parts, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(0))))).select(
        "component", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "node", "copies", "_text"
    )

    def compare(table: pa.Table) -> pa.Table:
        hashes, at = sets_of(texts_of(table.column("_text")))
        told = table.column("node").to_pylist()
        # A key that several texts share brings texts of other nodes along.
        right = {node: i for i, (node, name) in enumerate(zip(told, names(hashes, at), strict=True)) if node == name}
        kept = sorted(right.values(), key=told.__getitem__)
        sets = [hashes[at[i] : at[i + 1]] for i in kept]
        side = table.column("block").to_numpy()[kept]
        copies, links, of = table.column("copies").to_numpy()[kept], np.zeros(len(kept), np.int64), np.arange(len(kept))
        mixed_blocks = table.column("a")[0] != table.column("b")[0]
        if len(kept) > 1 and (not mixed_blocks or len(set(side.tolist())) > 1):
            for i, others in linked(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), side, threshold, tolerance):
                links[i] += copies[others].sum()
                links[others] += copies[i]
                for j in others.tolist():
                    x, y = sorted((top(of, i), top(of, j)))
                    of[y] = x
        tied = np.flatnonzero(links)
        nodes = [told[i] for i in kept]
        return pa.table({
            "node": pa.array([nodes[i] for i in tied], pa.binary()),
            "tie": pa.array([nodes[top(of, i)] for i in tied], pa.binary()),
            "links": pa.array(links[tied]),
        })

    tied = saved(paired.groupBy("component", "a", "b").applyInArrow(compare, "node binary, tie binary, links long"), "ties")
    links = tied.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.drop("bands").join(links, "node", "left").join(components(tied.select("node", "tie")), "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("_key").alias("class_id"))
    told = named.join(smallest, "component").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return found.select("_key", "node").join(told, "node").select(F.col("_key").alias(key), "class_id", "links")


def document_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: ``doc_id``, ``class_id``, ``links``."""
    return similar_groups(read_table(spark, root, "documents"))
