"""Text quality from supervised subword embeddings.

Every word and every short run of characters has a learned vector, kept in a table by its
hash.  A text is the average of its vectors, and a softmax layer turns that into the
chance of each label.  Training is stochastic gradient descent in numpy over a bounded
sample.  As the layer is linear, each table row comes down to one figure for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import map_batches, slices, texts_of, with_columns
from ledgerline.llm.learning import fold_remainder, labelled_sample
from ledgerline.llm.words import mixed, points, run_hashes, runs
from ledgerline.sources.parquet import read_table

#: Rows of the vector table as a power of two, and lengths of the character runs.
ROWS_LOG, SIZES = 17, (2, 3, 4)


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the texts' words and character runs, and which text each is from.

    Case and signs are kept.  A word that repeats the one before it counts as one special
    word, whatever it is.
    """
    codes, at = points(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    spaces = np.isin(codes, np.array([9, 10, 13, 32, 160], np.uint32))
    starts, ends = runs(~spaces)
    found = run_hashes(codes, starts, ends)
    again = np.zeros(len(found), bool)
    again[1:] = (found[1:] == found[:-1]) & (owner[starts[1:]] == owner[starts[:-1]])
    all_rows, owners = [np.where(again, np.uint64(1), found)], [owner[starts]]
    total = np.zeros(len(codes), np.uint64)
    wide = codes.astype(np.uint64) + np.uint64(1)
    for size in range(1, max(SIZES) + 1):
        n = len(codes) - size + 1
        if n <= 0:
            break
        total = total[:n] * np.uint64(0x100000001B3) + wide[size - 1 :]
        if size in SIZES:
            same = owner[:n] == owner[size - 1 :]
            all_rows.append(mixed(total[same] + np.uint64(size << 56)))
            owners.append(owner[:n][same])
    rows = np.concatenate(all_rows) >> np.uint64(64 - ROWS_LOG)
    return rows.astype(np.int32), np.concatenate(owners)


@dataclass
class Quality:
    """For each table row its part of the log-odds of label 1, and what all texts share."""

    rows: np.ndarray
    level: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """The chance of label 1 for each text.  An empty one has only the shared level."""
        found, owner = features(texts)
        total = np.bincount(owner, self.rows[found], len(texts))
        return 1 / (1 + np.exp(-total / np.maximum(np.bincount(owner, minlength=len(texts)), 1) - self.level))


def train(
    examples: list[tuple[np.ndarray, np.ndarray, int]], ones: float, size: int = 8, epochs: int = 8, rate: float = 1.0, seed: int = 7
) -> Quality:
    """Vectors and softmax layer from examples: table rows, their weights, and the label.

    ``ones`` is the part of label 1 among all labelled texts, which the sample may not
    keep.  With one label only, every text gets that part as its score.
    """
    level = float(np.log((ones + 1e-3) / (1 - ones + 1e-3)))
    counts = np.bincount([y for *_, y in examples], minlength=2)
    if not counts.all():
        return Quality(np.zeros(1 << ROWS_LOG), level)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (1 << ROWS_LOG, size)).astype(np.float32)
    layer, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    steps = epochs * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = random.permutation(len(examples))
        rows, weights, y = examples[order[step % len(examples)]]
        mean = weights @ vectors[rows]
        logits = layer @ mean + bias
        wrong = np.exp(logits - logits.max())
        wrong /= wrong.sum()
        wrong[y] -= 1
        wrong *= rate * (1 - step / steps)
        back = wrong @ layer
        layer -= wrong[:, None] * mean
        bias -= wrong
        # Weights are small as they sum to 1; the factor lets vectors learn as fast as the layer.
        vectors[rows] -= np.minimum(weights * len(rows), 5)[:, None] * back * 0.1
    found = vectors @ (layer[1] - layer[0])
    return Quality(found, float(bias[1] - bias[0] + level - np.log(counts[1] / counts[0])))


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1200) -> Quality:
    """A model from about ``per_class`` labelled texts of each value of ``label``.

    Workers turn the texts into table rows, so the driver gets bounded figures only.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                texts = texts_of(part.column(0))
                found, owner = features(texts)
                each = [np.unique(x, return_counts=True) for x in np.split(found[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([x for x, _ in each], pa.list_(pa.int32())),
                        pa.array([(n / max(n.sum(), 1)).astype(np.float32) for _, n in each], pa.list_(pa.float32())),
                        part.column(1),
                    ],
                    names=["rows", "weights", "y"],
                )

    sample = labelled_sample(docs, labels, label, per_class)
    found = map_batches(sample, count, "rows array<int>, weights array<float>, y int").toArrow()
    examples = [
        (r.values.to_numpy(), w.values.to_numpy(), y.as_py())
        for r, w, y in zip(found.column(0), found.column(1), found.column(2), strict=True)
        if len(r.values)
    ]
    examples.sort(key=lambda e: (e[2], len(e[0]), e[0].sum(), e[1].max()))  # whatever order the rows came in
    share = labels.filter(F.col(label).isin(0, 1) & (fold_remainder("doc_id", 4) != 2)).agg(F.avg(label)).first()[0]
    return train(examples, 0.5 if share is None else float(share))


def score_quality(df: DataFrame, model: Quality, text: str = "text", score: str = "score") -> DataFrame:
    """``df`` with each text's chance of label 1, from 0 to 1; null counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    return with_columns(df, [text], f"`{score}` double", lambda column: [pa.array(shared.value.scores(texts_of(column)))])


def document_quality_job(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    ``predicted`` is 1 from ``threshold`` on.  One of four folds by ``doc_id`` is held out
    from learning.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, root, "labels"))
    held = F.coalesce(fold_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    scored = score_quality(docs.select("doc_id", held, "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
