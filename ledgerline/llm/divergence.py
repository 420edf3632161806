"""How far the sources of a language differ in the terms they use.

Terms are counted with Arrow's compute functions, a slice of texts at a time: lower case,
split, dictionary codes, and hash aggregation.  Tasks add up what they count before it is
shuffled.  The counts of a language then form a table with a row for each source and a
column for each term.  Shards of its columns are compared apart, and their figures add up.
All arithmetic is on whole numbers, so the order of the work can't change a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import map_batches, reach_package, saved, slices
from ledgerline.sources.parquet import read_table

#: What stands between terms: all of ASCII but its letters.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of counts that a task adds up before it passes them on.
HELD_BYTES = 48 << 20
#: Counts in a shard, and pairs of sources that it compares.
CELLS, PAIRS = 1 << 18, 1 << 20


def counted(part: pa.RecordBatch) -> pa.Table:
    """Occurrences ``n`` and texts ``docs`` of each term by ``lang`` and ``source``."""
    lists = pc.split_pattern_regex(pc.ascii_lower(part.column(2)), pattern=BETWEEN)
    terms = pc.list_flatten(lists).dictionary_encode()
    found = pa.table({"row": pc.list_parent_indices(lists), "code": terms.indices})
    found = found.group_by(["row", "code"], use_threads=False).aggregate([([], "count_all")])
    rows = found.column("row")
    table = pa.table({
        "lang": pc.take(part.column(0), rows), "source": pc.take(part.column(1), rows),
        "code": found.column("code"), "n": found.column("count_all"), "docs": pa.repeat(pa.scalar(1, pa.int64()), len(rows)),
    })
    table = added_up(table, "code")
    table = table.set_column(2, "term", pc.take(terms.dictionary, table.column("code")))
    # What surrounds the first and last separator may be empty.
    return table.filter(pc.greater(pc.binary_length(table.column("term")), 0))


def added_up(table: pa.Table, term: str = "term") -> pa.Table:
    """One row for each ``lang``, ``source`` and term, with its sums."""
    made = table.group_by(["lang", "source", term], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return made.select(["lang", "source", term, "n_sum", "docs_sum"]).rename_columns(["lang", "source", term, "n", "docs"])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's counts, passed on whenever they outgrow ``HELD_BYTES``."""
    held: list[pa.Table] = []
    size = 0
    for batch in batches:
        for part in slices(batch, 2):
            held.append(counted(part))
            size += held[-1].nbytes
            if size > HELD_BYTES:
                held = [added_up(pa.concat_tables(held))]
                size = held[0].nbytes
                if size > HELD_BYTES // 2:
                    yield from held[0].to_batches()
                    held, size = [], 0
    if held:
        yield from added_up(pa.concat_tables(held)).to_batches()


def share(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``floor(10**9 * counts / totals)``, exact for counts up to their totals below 9e15."""
    found, rest = np.zeros_like(counts), counts
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // totals
        rest = rest % totals
    return found


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Divergence of two shares: their squared difference over their sum, rounded down."""
    return (p - q) ** 2 // (p + q)


def compare(counts: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """The figures that one shard of terms adds for one block of its language's sources."""
    sources = groups.column("source").to_pylist()
    total, terms = groups.column("total").to_numpy(), groups.column("terms")[0].as_py()
    names = pc.unique(counts.column("term")).cast(pa.binary())
    names = names.take(pc.sort_indices(names)).cast(pa.string())
    table = np.zeros((len(sources), len(names)), np.int64)
    row = pc.index_in(counts.column("source"), groups.column("source").combine_chunks()).to_numpy()
    table[row, pc.index_in(counts.column("term"), names).to_numpy()] = counts.column("n").to_numpy()
    p = 1 + share(table + 2, (total + 2 * terms)[:, None])
    q = 1 + share(table.sum(0) + 2, total.sum() + 2 * terms)
    lang = groups.column("lang")[0].as_py()
    own, part, item, value = [], [], [], []
    for i in np.flatnonzero(groups.column("here").to_numpy(zero_copy_only=False)):
        sums = distance(p, p[i]).sum(1).tolist()
        others = [j for j in range(len(sources)) if j != i]
        f = distance(p[i], q)
        more = np.flatnonzero((table[i] > 0) & (p[i] > q))
        more = more[np.lexsort((more, -f[more]))[:top]]
        own += [sources[i]] * (len(others) + len(more))
        part += ["pair"] * len(others) + ["term"] * len(more)
        item += [sources[j] for j in others] + names.take(pa.array(more)).to_pylist()
        value += [sums[j] for j in others] + f[more].tolist()
    return pa.table({
        "lang": pa.array([lang] * len(own), pa.string()), "source": pa.array(own, pa.string()),
        "part": pa.array(part, pa.string()), "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64()),
    })


def source_divergences(
    df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = 10, top: int = 10
) -> DataFrame:
    """Divergence between the sources of each language, and the terms that set each source apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part
    ``pair`` the item is another source of the language, farthest first.  In part ``term``
    it is one of the ``top`` terms that the source uses more than its language does.

    A term is a run of ASCII letters and characters beyond ASCII; case counts only beyond
    ASCII.  A language keeps the terms that ``least_docs`` of its texts hold.  Each share of
    a term is smoothed by two occurrences and counted in billionths.  Null texts, languages
    and sources are read as empty, and a source without terms is compared like any other.
    Repeated rows count each time.  Ties go to the smaller item by its bytes.
    """
    columns = [(lang, "lang"), (source, "source"), (text, "text")]
    docs = df.select(*(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for c, name in columns))
    partial = map_batches(docs, count_terms, "lang string, source string, term string, n long, docs long")
    counts = partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    held_by = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = saved(counts.withColumn("held_by", held_by).filter(F.col("held_by") >= least_docs).drop("held_by", "docs"), "term-counts")

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.countDistinct("term").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source"))
    groups = groups.fillna(0, ["total", "terms"]).withColumn("place", place)
    groups = groups.withColumn("sources", F.count("*").over(Window.partitionBy("lang")))
    shards = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / CELLS))
    blocks = F.ceil(F.col("sources") * F.col("sources") / PAIRS)
    groups = saved(groups.withColumn("shards", shards).withColumn("blocks", blocks), "source-groups")

    cut = groups.select("lang", "shards", "blocks").distinct()
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    shard = F.pmod(F.xxhash64("term"), F.col("shards")).alias("shard")
    left = kept.join(cut, "lang").select("lang", "source", "term", "n", shard, block)
    right = groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"))
    right = right.select("*", block).select(
        "lang", "source", "total", "terms", "shard", "block", (F.col("place") % F.col("blocks") == F.col("block")).alias("here")
    )
    reach_package(df.sparkSession)
    keys = ["lang", "shard", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda a, b: compare(a, b, top), "lang string, source string, part string, item string, value long"
    )
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence_job(spark: SparkSession, root: str) -> DataFrame:
    """Divergence between the sources of each language of the documents, and their telling terms."""
    return source_divergences(read_table(spark, root, "documents"))
