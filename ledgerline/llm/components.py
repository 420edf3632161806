"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import saved, shuffled_anew


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: ``node``, ``component``.

    ``links`` has two columns of one orderable type; a component is named after its
    smallest node.  Links with a null end, and from a node to itself, don't count.

    In turns, each node's larger neighbours and then its smaller ones are linked to its
    smallest neighbour, until every node hangs on its component's smallest.  A turn costs a
    few shuffles of at most two rows a link, and its result is saved, so that a lost
    executor costs one turn.  A node with very many neighbours is spread over several tasks.
    """
    a, b = links.columns
    ends = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (F.col(a) != F.col(b)).alias("_two"))
    links, mark = saved(ends.filter("_two").select("u", "v").distinct(), "links"), None
    while True:
        both = links.union(links.select("v", "u"))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(shuffled_anew(nearest, "u"), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(shuffled_anew(smallest, "u"), "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("x"))
        links = saved(small.select("x.u", F.col("x.m").alias("v")).filter("u != v").distinct(), "links")
        last, mark = mark, links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == last:
            break
    tops = links.select("v").distinct()
    return links.union(tops.select("v", F.col("v").alias("top"))).toDF("node", "component")
