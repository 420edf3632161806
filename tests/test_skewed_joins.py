"""Joins with very frequent keys: the same rows as a plain join, in tasks of similar size."""

import pytest
from pyspark.sql import functions as F

from helpers import rows
from ledgerline.operators.skew import frequent_keys, join_spread


@pytest.fixture()
def entries(spark):
    """20,000 made-up entries, half of them of key 7 and some without a key."""
    key = F.when(F.col("n") % 2 == 0, 7).when(F.col("n") % 101 != 0, F.col("n") % 5000)
    return spark.range(20_000).withColumnRenamed("id", "n").withColumn("k", key.cast("int"))


def test_only_frequent_keys_are_named(entries):
    assert frequent_keys(entries, "k", 0.05) == [7]
    assert frequent_keys(entries.where("k <> 7"), "k", 0.05) == []
    assert frequent_keys(entries.where("false"), "k", 0.05) == []
    with pytest.raises(ValueError):
        frequent_keys(entries, "k", 0)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_spread_join_equals_a_plain_join(spark, entries, how):
    # Key 7 has two partners, key 9 none; the name of the helper column is taken.
    few = spark.range(5000).where("id <> 9").select(F.col("id").cast("int").alias("k"), F.col("id").alias("part"))
    few = few.union(spark.createDataFrame([(7, -1), (None, -2)], "k int, part long"))
    found = join_spread(entries, few, "k", how)
    assert found.columns == ["k", "n", "part"]
    assert rows(found) == rows(entries.join(few, "k", how))
    with pytest.raises(ValueError):
        join_spread(entries, few, "k", "full")


def test_no_task_gets_most_of_a_frequent_key(spark, entries):
    few = spark.range(5000).select(F.col("id").cast("int").alias("k"), F.lit(1).alias("v"))
    names = ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {x: spark.conf.get(x) for x in names}

    def largest(df):
        return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    try:
        for name, value in zip(names, ("16", "-1", "false"), strict=True):
            spark.conf.set(name, value)
        assert largest(entries.join(few, "k")) > 10_000
        assert largest(join_spread(entries, few, "k")) < 4_000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
