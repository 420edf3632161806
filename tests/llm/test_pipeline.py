"""The corpus pipeline on a small table made up for the test."""

import random

import corpus_pipeline
from ledgerline.llm.frames import saved

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("ka lo mi ren tas vu pel dor".split(), k=draw.randint(1, 4))) for _ in range(words))


def test_each_stage_drops_what_it_should(spark, tmp_dir):
    passage = prose(77, 70)
    texts = [prose(i, 60) for i in range(60)]
    texts += [None, "", "123 456", texts[0], texts[1] + " end", "you stupid idiot " * 5]
    texts += [f"{prose(81, 50)} {passage}", f"{prose(82, 50)} {passage}"]
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else "s", len(t) if t else None) for i, t in enumerate(texts)]
    root = f"{tmp_dir}/tables"
    spark.createDataFrame([*rows, rows[5]], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i == 65)) for i in range(66)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, root), "stage")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        if name == "repeated passages":
            assert docs.filter("doc_id = 67").first().n_chars < rows[67][4]
            assert docs.filter("doc_id = 66").first().text == texts[66]
    everything = set(range(68))
    clean = everything - {60, 61, 62}
    assert kept == [clean, clean - {65}, clean - {63, 64, 65}, clean - {63, 64, 65}, clean - {63, 64, 65}]


def test_near_duplicates_go_whatever_their_ids(spark, tmp_dir):
    a, b, c, d = (prose(i, 60) for i in range(200, 204))
    rows = [(1, a), (1, b), (1, b), (None, c), (None, c), (None, f"{c} end"), (None, a), (3, f"{d} end"), (2, d), (None, d)]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in rows], SCHEMA)
    kept = [(r.doc_id, r.text.removesuffix(" end")) for r in corpus_pipeline.one_of_each_group(spark, docs, tmp_dir).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (1, b), (None, c), (2, d)], key=str)


def test_an_empty_table_passes_every_stage(spark, tmp_dir):
    docs = spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, tmp_dir), "stage")
        assert docs.count() == 0
