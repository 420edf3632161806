"""Texts without spaces, columns with the names that operators use inside, and keys that half the rows share.

All texts are made up.
"""

import random

from corpus_pipeline import known_language, not_toxic, one_of_each_group, without_repeats
from ledgerline.llm.fingerprints import resemblance, sketches
from ledgerline.llm.frames import shuffled_anew, unused
from ledgerline.llm.packing import pack
from ledgerline.llm.passages import remove_repeats
from ledgerline.llm.similarity import similar_groups
from ledgerline.llm.words import words
from pyspark.sql import functions as F


def characters(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return "".join(chr(draw.randrange(0x4E00, 0x5E00)) + ("。" if draw.random() < 0.05 else "") for _ in range(n))


def test_each_character_of_an_unspaced_script_is_a_word():
    assert words(["漢字かな ab12漢cd", "ไทย", "plain text"])[1].tolist() == [0, 7, 10, 12]
    a, b = words(["漢字"])[0], words(["字漢"])[0]
    assert a.tolist() == b.tolist()[::-1]


def test_copied_passages_without_spaces_go(spark):
    passage = characters(1, 80)
    texts = [characters(2, 60) + passage + characters(3, 60), characters(4, 200), characters(5, 50) + passage + characters(6, 70), characters(4, 200)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in remove_repeats(frame).collect()}
    assert [found[i].text for i in (0, 1, 3)] == [texts[0], texts[1], ""]
    (start, end), text = found[2].removed, found[2].text
    assert texts[2][start:end] in passage and end - start >= 60 and text == texts[2][:start] + texts[2][end:]


def test_likeness_of_texts_without_spaces(spark):
    text = characters(7, 3000)
    changed = text[:2700] + characters(8, 300)
    assert abs(resemblance(*sketches([text, changed])) - 0.82) < 0.1
    frame = spark.createDataFrame([(1, text), (2, text[:2850] + characters(9, 150)), (3, characters(10, 3000))], "doc_id long, text string")
    assert sorted(tuple(r) for r in similar_groups(frame).collect()) == [(1, 1, 1), (2, 1, 1), (3, 3, 0)]


def test_columns_keep_their_values_whatever_their_names(spark):
    names = ["_key", "_marks", "_salt", "_length", "_rank", "_of", "_before", "_lang", "_score", "_row", "Removed_"]
    texts = [" ".join(random.Random(i).choices("ka lomi ren tasvu pel dor shi nam vu".split(), k=40)) for i in range(6)]
    rows = [(i, x, "xx", "s", len(x), *[f"{n}{i}" for n in names]) for i, x in enumerate(texts)]
    frame = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *names])

    def kept(df):
        return sorted(tuple(r) for r in df.select("doc_id", *names).collect())

    expected = kept(frame)
    assert unused(frame, "_KEY", "free") == ["__KEY", "free"]
    assert kept(remove_repeats(frame)) == expected
    assert kept(pack(frame.withColumn("length", F.lit(5).cast("long")), 10, ["doc_id"])) == expected
    labels = spark.createDataFrame([(i, 0) for i in range(6)], "doc_id long, toxic int")
    labels.write.parquet(root := spark.conf.get("spark.sql.warehouse.dir") + "/clash/labels.parquet")
    for stage in (known_language, not_toxic, one_of_each_group, without_repeats):
        made = stage(spark, frame, root.rsplit("/", 1)[0])
        assert made.columns == frame.columns and kept(made) == expected, stage.__name__


def test_partitions_of_hot_keys_are_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(400_000, numPartitions=8).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("k"), "id")
        sums = rows.groupBy("k").agg(F.count("*").alias("n"))
        joined = rows.join(shuffled_anew(sums, "k"), "k")
        assert len(joined.collect()) == 400_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
