"""From raw documents to packed training sequences, a stage at a time.

Each stage takes (spark, docs, folder of the source tables) and returns documents with the
columns of the ``documents`` table, but for the last, which returns their token pieces.
The result of a stage is written and read again before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import saved, unused
from ledgerline.llm.language import UNKNOWN, identify, learn, learning_rows
from ledgerline.llm.packing import packed_documents
from ledgerline.llm.passages import remove_repeats
from ledgerline.llm.similarity import similar_groups
from ledgerline.llm.toxicity import learned_lexicon, score_toxicity
from ledgerline.sources.parquet import read_table

#: Least part of a text's n-grams that its language must know.
LEAST_LANGUAGE = 0.2
#: Chance of being abusive from which on a document goes.
MOST_TOXIC = 0.3


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without text in a known language: null, without letters, or gibberish."""
    lang, score = unused(docs, "_lang", "_score")
    found = identify(docs, learn(learning_rows(docs)), predicted=lang, score=score)
    return found.filter((F.col(lang) != UNKNOWN) & (F.col(score) >= LEAST_LANGUAGE)).select(docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops abusive documents.  The lexicon is learned from the labels of those given."""
    (score,) = unused(docs, "_score")
    scored = score_toxicity(docs, learned_lexicon(docs, read_table(spark, root, "labels")), score=score)
    return scored.filter(F.col(score) < MOST_TOXIC).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the smallest id.

    Documents are told apart by id and text, so different texts with the same id are
    compared like any others, and so are those with a null id, which comes last.
    """
    (own,) = unused(docs, "_row")
    row = F.struct(F.isnull("doc_id").alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    named = docs.withColumn(own, row)
    kept = similar_groups(named, own).filter(F.col(own) == F.col("class_id")).select(own).distinct()
    return named.join(kept, own).dropDuplicates([own]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts out passages that earlier documents hold; documents left without text go."""
    cut = remove_repeats(docs).filter(F.trim("text") != "")
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of the documents with their places in sequences of 2,048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
