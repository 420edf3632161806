"""Language identification with bit-sliced n-gram filters.

For each language, the n-grams of letters that make up at least a given share of its
texts go into a Bloom filter.  The filters lie side by side: bit ``i`` of a row belongs to
language ``i``, so a few rows joined by AND tell every language that has an n-gram.  A
text goes to the language with the largest part of its n-grams, after taking off the hits
that the filter would give by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import map_batches, slices, texts_of, with_columns
from ledgerline.llm.learning import fold_remainder
from ledgerline.llm.words import folding, mixed, points
from ledgerline.sources.parquet import read_table

#: Lengths of the n-grams; the space around words counts as a letter.
SIZES = (2, 3, 4)
#: Rows of a filter as a power of two, and rows that an n-gram marks.
ROWS_LOG, PROBES = 20, 3
#: What stands for a text without letters.
UNKNOWN = "und"


@dataclass
class Filters:
    """One Bloom filter a language: ``rows[r, i // 64]`` holds row ``r`` of language ``i``."""

    languages: list[str]
    rows: np.ndarray

    def by_chance(self) -> np.ndarray:
        """For each language, the chance that an n-gram it lacks seems to be there."""
        return np.array([((self.rows[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() ** PROBES for i in range(len(self.languages))])


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' n-grams of letters, and which text each is from."""
    codes, at = points(texts)
    letters = folding("L")[codes]
    # Everything between two words counts as one space.
    kept = np.ones(len(letters), bool)
    kept[1:] = (letters[1:] > 0) | (letters[:-1] > 0)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))[kept]
    letters = letters[kept].astype(np.uint64) + np.uint64(1)
    found, owners, total = [], [], letters * np.uint64(0)
    for size in range(1, max(SIZES) + 1):
        n = len(letters) - size + 1
        if n <= 0:
            break
        total = total[:n] * np.uint64(0x100000001B3) + letters[size - 1 :]
        if size in SIZES:
            same = owner[:n] == owner[size - 1 :]
            found.append(mixed(total[same] + np.uint64(size << 56)))
            owners.append(owner[:n][same])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)


def rows_of(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """The filter rows that each n-gram marks."""
    for k in range(PROBES):
        yield (hashes >> np.uint64(k * ROWS_LOG)) & np.uint64((1 << ROWS_LOG) - 1)


def learn(
    df: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 4000, share: float = 2e-5
) -> Filters:
    """Filters of the languages named in ``lang``, from about ``per_language`` texts of each.

    An n-gram belongs to a language if it makes up at least ``share`` of the language's
    n-grams, so a language has at most ``1 / share`` of them.  Rows with a null ``lang`` or
    ``text`` teach nothing.
    """
    known = df.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    spread = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)
    wanted = F.lit(1.0)
    for name, n in sizes.items():
        wanted = F.when(F.col(lang) == name, min(1.0, per_language / n)).otherwise(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                names = np.array(part.column(0).to_pylist(), object)
                hashes, owner = grams(texts_of(part.column(1)))
                for name in set(names):
                    found, times = np.unique(hashes[(names == name)[owner]], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(times.astype(np.int64))],
                        names=["lang", "gram", "n"],
                    )

    sample = known.filter(spread < wanted).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counted = map_batches(sample, count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counted.join(totals, "lang").filter(F.col("n") >= F.col("total") * share)
    found = common.select("lang", "gram").toArrow()
    languages = sorted(sizes)
    rows = np.zeros((1 << ROWS_LOG, max(1, -(-len(languages) // 64))), np.uint64)
    names, hashes = np.array(found.column(0).to_pylist(), object), found.column(1).to_numpy().view(np.uint64)
    for i, name in enumerate(languages):
        for at in rows_of(hashes[names == name]):
            rows[at, i // 64] |= np.uint64(1 << i % 64)
    return Filters(languages, rows)


def identify(
    df: DataFrame, filters: Filters, text: str = "text", predicted: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """``df`` with the language of each text and a score from 0 to 1.

    The score is the part of the text's n-grams that the language has.  A null text, one
    without letters, and every text if no language was learned, gets ``und`` and 0.  Of
    equally likely languages the first by name wins.
    """
    shared = df.sparkSession.sparkContext.broadcast(filters)

    def compute(column: pa.Array) -> list[pa.Array]:
        known = shared.value
        texts = texts_of(column)
        hashes, owner = grams(texts)
        total = np.bincount(owner, minlength=len(texts))
        hits = np.zeros((len(known.languages), len(texts)))
        for word in range(known.rows.shape[1]):
            held = np.full(len(hashes), 2**64 - 1, np.uint64)
            for at in rows_of(hashes):
                held &= known.rows[at, word]
            for i in range(64 * word, min(64 * word + 64, len(known.languages))):
                hits[i] = np.bincount(owner[(held >> np.uint64(i % 64)) & np.uint64(1) > 0], minlength=len(texts))
        chance = known.by_chance()[:, None] if len(hits) else hits
        part = np.clip((hits / np.maximum(total, 1) - chance) / (1 - chance), 0, 1)
        if not len(hits):
            return [pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
        best = part.argmax(0)
        names = [known.languages[i] if n else UNKNOWN for i, n in zip(best, total, strict=True)]
        return [pa.array(names, pa.string()), pa.array(np.where(total > 0, part.max(0), 0.0))]

    return with_columns(df, [text], f"`{predicted}` string, `{score}` double", compute)


def learning_rows(docs: DataFrame) -> DataFrame:
    """The rows that may teach: two of three folds by ``doc_id``; the third is held out."""
    return docs.filter(fold_remainder("doc_id", 3) != 1)


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.

    Languages are learned from the documents that aren't held out.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    filters = learn(learning_rows(docs))
    held = F.coalesce(fold_remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    return identify(docs.select("doc_id", held, "text"), filters).drop("text")
