"""Abusive texts, found by a weighted lexicon.

Texts are folded first: letters lose case and accents, look-alike letters of other
scripts and digits or signs inside words become the Latin letters they imitate.  An
Aho-Corasick automaton then finds all terms of the lexicon at once.  A term is a whole
word or the first letters of one; its weight tells how much more often it occurs in
labelled abusive texts than in others.  Hits inside exception phrases don't count, nor do
words with everyday uses unless another term stands in the text: a door is shut, a clown
performs.  The sum of the weights, normalised by the text's length, gives the score.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import map_batches, slices, texts_of, with_columns
from ledgerline.llm.learning import fold_remainder, labelled_sample
from ledgerline.llm.words import LAST_LETTER, points
from ledgerline.sources.parquet import read_table

#: Insults that count even where no labelled text holds them, unless clean ones do.
INSULTS = (
    "asshole bastard bitch clown cretin crap cunt degenerate despicable disgusting dumb dumbass "
    "filth freak fuck garbage halfwit hateful idiot imbecile jackass jerk loser lowlife moron nitwit "
    "pathetic pervert pig prick scum scumbag shit shut slut stupid trash useless vermin whore worthless"
).split()

#: Insults that have everyday uses as well, and count only beside another term.
EVERYDAY = "clown crap dumb filth freak garbage jerk pathetic pig prick shut useless vermin worthless".split()

#: Harmless phrases that hold a term of the lexicon.
EXCEPTIONS = (
    "clown fish", "guinea pig", "pig iron", "trash can", "trash bin", "garbage collection",
    "garbage collector", "garbage truck", "shut down", "shut off", "shut up shop", "useless use of cat",
)

#: Letters of other scripts and the Latin letters they look like.
LOOKALIKES = dict(zip(
    "авеікмнорстухѕјԁԛԝɑɡαβεικνορτυχ",
    "abeikmhopctyxsjdqwagabeiknoptux",
    strict=True,
))

#: Digits and signs that stand for letters inside words.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}

#: Accents written apart, and characters that don't show; both are left out.
UNSEEN = [*range(0x300, 0x370), 0xAD, *range(0x200B, 0x2010), *range(0x2060, 0x2065), 0xFEFF]

#: Letters of a word's start that may form a term.
PREFIXES = (4, 5, 6)


@lru_cache(maxsize=1)
def folded_letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its folded letter or 0, and the letter it may stand for or 0."""
    letters, stand_ins = np.zeros(0x110000, np.uint32), np.zeros(0x110000, np.uint32)
    for i in range(LAST_LETTER):
        c = unicodedata.normalize("NFKD", chr(i))[0].lower()[0]
        if c.isalpha():
            letters[i] = ord(LOOKALIKES.get(c, c))
    for i in range(0x1D400, 0x1D7CC):  # letters of mathematical alphabets
        c = unicodedata.normalize("NFKD", chr(i))[0].lower()
        letters[i] = ord(LOOKALIKES.get(c, c)) if c.isalpha() else 0
    for sign, letter in SUBSTITUTES.items():
        stand_ins[ord(sign)] = ord(letter)
    return letters, stand_ins


def folded(texts: list[str]) -> tuple[str, np.ndarray]:
    """One string of all texts' folded words, and where each text starts in it.

    A space precedes and follows each word.  A text has its own opening space.
    """
    codes, at = points([f" {x}" for x in texts])
    letters, stand_ins = folded_letters()
    found, other = letters[codes], stand_ins[codes]
    marks = np.isin(codes, UNSEEN)
    for _ in range(3):  # up to three signs in a row before a letter
        found[:-1] = np.where((found[:-1] == 0) & (found[1:] > 0), other[:-1], found[:-1])
    kept = ~marks
    kept[1:] &= (found[1:] > 0) | (found[:-1] > 0)
    kept[at[:-1]] = True
    starts = np.concatenate([[0], np.cumsum(kept)])[at]
    return np.where(found > 0, found, 32)[kept].astype("<u4").tobytes().decode("utf-32-le"), starts


@dataclass
class Lexicon:
    """Terms with their weights, exception phrases, and the score's slope and level.

    A term is written as the automaton meets it: a space, the letters, and a final space
    if it must be the whole word.
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    everyday: tuple[str, ...] = tuple(EVERYDAY)
    slope: float = 4.0
    level: float = -3.0
    automaton: object = field(default=None, repr=False)

    def matcher(self):
        """The automaton over all terms and exception phrases, built once a process."""
        if self.automaton is None:
            found = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                found.add_word(term, (len(term), weight))
            for phrase in self.exceptions:
                found.add_word(f" {phrase} ", (len(phrase) + 2, None))
            if len(found):
                found.make_automaton()
            self.automaton = found
        return self.automaton

    def __getstate__(self):
        return self.__dict__ | {"automaton": None}

    def strengths(self, texts: list[str]) -> np.ndarray:
        """Each text's sum of weights over the square root of its number of words."""
        joined, at = folded(texts)
        total, matcher = np.zeros(len(texts)), self.matcher()
        if not len(matcher):
            return total
        words: dict[int, float] = {}
        everyday = set(self.everyday)
        excused: list[tuple[int, int]] = []
        for end, (length, weight) in matcher.iter(joined):
            start = end - length + 1
            if weight is None:
                excused.append((start, end))
            else:  # of the terms that begin a word only the weightiest counts
                words[start] = max(words.get(start, 0.0), weight)
        for start, end in excused:
            for i in range(start, end):
                words.pop(i, None)
        if words:
            kinds = [joined[i + 1 : joined.find(" ", i + 1)] for i in words]
            owner = np.searchsorted(at, list(words), "right") - 1
            np.add.at(total, owner, list(words.values()))
            # What a text has of one everyday word, however often, counts only beside another term.
            found = [set() for _ in texts]
            for i, kind in zip(owner, kinds, strict=True):
                found[i].add(kind)
            total[[len(x) == 1 and x <= everyday for x in found]] = 0
        spaces = np.frombuffer(joined.encode("utf-32-le"), "<u4") == 32
        counts = np.add.reduceat(np.append(spaces, False), at[:-1]) if len(texts) else total
        return total / np.sqrt(np.maximum(counts, 1))

    def scores(self, texts: list[str]) -> np.ndarray:
        """Each text's chance of being abusive."""
        return 1 / (1 + np.exp(-self.slope * self.strengths(texts) - self.level))


def terms(text: str) -> set[str]:
    """All words of a folded text, and their first letters, as lexicon terms."""
    found = set(text.split())
    return {f" {w} " for w in found if len(w) > 2} | {f" {w[:n]}" for w in found for n in PREFIXES if len(w) >= n}


def learn_lexicon(sample: DataFrame, least: int = 3) -> Lexicon:
    """A lexicon from texts (``text``) labelled 1 for abusive and 0 for others (``y``).

    A term must occur in ``least`` abusive texts and be at least eight times as common in
    them, with the doubt of small counts against it.  General insults that clean texts hold
    must pass that test as well.  The size of the sample bounds the number of terms.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                joined, at = folded(texts_of(part.column(0)))
                counts = Counter(), Counter()
                for y, a, b in zip(part.column(1).to_pylist(), at, at[1:], strict=False):
                    counts[y].update(terms(joined[a:b]))
                found = list(counts[0] | counts[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.string()), *(pa.array([c[t] for t in found], pa.int64()) for c in counts)],
                    names=["term", "clean", "toxic"],
                )

    clean, toxic = (sample.filter(F.col("y") == y).count() for y in (0, 1))
    weights = {f" {w} ": 4.0 for w in INSULTS}
    if toxic:
        counted = map_batches(sample, count, "term string, clean long, toxic long").groupBy("term").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
        low = (F.col("toxic") - F.sqrt("toxic")) / toxic
        high = (F.col("clean") + F.sqrt("clean") + 1) / (clean + 1)
        proven = (F.col("toxic") >= least) & (low / high >= 8)
        found = counted.select("term", "clean", F.when(proven, F.log(low / high)).alias("weight"))
        for r in found.filter(F.col("weight").isNotNull() | F.col("term").isin(list(weights))).collect():
            if r.weight is not None:
                weights[r.term] = max(weights.get(r.term, 0.0), r.weight)
            elif r.clean:
                del weights[r.term]
    return Lexicon(weights)


def fit(lexicon: Lexicon, sample: DataFrame, steps: int = 50) -> Lexicon:
    """``lexicon`` with the slope and level that fit the sample's labels best.

    Only one figure per sampled text reaches the driver.
    """
    def strength(column: pa.Array) -> list[pa.Array]:
        return [pa.array(lexicon.strengths(texts_of(column)))]

    found = with_columns(sample, ["text"], "strength double", strength, drop=("text",)).toArrow()
    x, y = found.column("strength").to_numpy(), found.column("y").to_numpy()
    if not 0 < y.sum() < len(y):
        return lexicon
    # Logistic regression by Newton's method; the small penalty keeps the slope finite.
    rows, beta = np.stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-beta @ rows))
        change = np.linalg.solve((rows * p * (1 - p)) @ rows.T + 0.1 * np.eye(2), rows @ (y - p) - 0.1 * beta)
        beta += np.clip(change, -2, 2)
    return replace(lexicon, slope=float(max(beta[0], 0.1)), level=float(beta[1]), automaton=None)


def score_toxicity(df: DataFrame, lexicon: Lexicon, text: str = "text", score: str = "score") -> DataFrame:
    """``df`` with each text's chance of being abusive, from 0 to 1.

    Null and empty texts get the score of a text without any term.
    """
    shared = df.sparkSession.sparkContext.broadcast(lexicon)
    return with_columns(df, [text], f"`{score}` double", lambda column: [pa.array(shared.value.scores(texts_of(column)))])


def learned_lexicon(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> Lexicon:
    """The lexicon and its scale, from at most about ``per_class`` labelled texts a class."""
    sample = labelled_sample(docs, labels, "toxic", per_class).persist()
    lexicon = fit(learn_lexicon(sample), sample)
    sample.unpersist()
    return lexicon


def document_toxicity_job(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    ``predicted`` is 1 from ``threshold`` on.  One of four folds by ``doc_id`` is held out
    from learning.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    lexicon = learned_lexicon(docs, read_table(spark, root, "labels"))
    held = F.coalesce(fold_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    scored = score_toxicity(docs.select("doc_id", held, "text"), lexicon).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
