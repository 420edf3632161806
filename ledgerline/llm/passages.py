"""Removing passages that repeat across texts.

Texts are cut into chunks where their own content says so: a gear hash rolls over the last
characters, and a word ends a chunk if the hash there has its lowest bits clear.  An
insertion moves only the cuts next to it, so a shared passage has the same chunks wherever
it stands.  A chunk alone is often just a common phrase, so it is known by a digest of a
longer passage: the words in a row that begin with it.  A passage's first occurrence, in
order of document and position, is the one that stays, and later ones go.  So every word
that is removed stands in a row of enough words that an earlier place holds as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import map_batches, shuffled_anew, slices, texts_of, unused, with_columns
from ledgerline.llm.words import mixed, points, run_hashes, word_runs
from ledgerline.sources.parquet import read_table

#: One word in so many ends a chunk: a power of two.
WORDS_A_CHUNK = 4
#: Fewest words in a row that are removed.  A passage of 50 words keeps at most a chunk and
#: the hash's window at its start and a chunk at its end, so more than this many are found.
LEAST_WORDS = 20
#: Factor between the places of a passage's words in its digest, and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def gear(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The gear hash at each character: ``2 * hash + value`` over the last 16 of them.

    It begins anew at each of the texts' ``starts``.
    """
    total = mixed(codes.astype(np.uint64) + np.uint64(0x5851F42D))
    for width in (1, 2, 4, 8):
        before = np.concatenate([np.zeros(width, np.uint64), total[:-width] << np.uint64(width)])[: len(total)]
        firsts = (starts[:, None] + np.arange(width)).ravel()
        before[firsts[firsts < len(total)]] = 0
        total = total + before
    return total & np.uint64(0xFFFF)


def passages(texts: list[str], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A passage for each chunk of the texts: digest, owner, first word, start and end.

    It has the chunk's words and those after it, ``least`` at least; a chunk too close to
    the text's end has none.  The last passage of a text comes a second time, drawn out to
    the text's end, so that the passages of a copy cover all of it.  Starts and ends count
    characters from the owner's start.  White space between words doesn't matter.
    """
    codes, at = points(texts)
    spaces = np.isin(codes, np.array([9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x2028, 0x2029], np.uint32))
    begins, ends = word_runs(codes, ~spaces)
    if not len(begins):
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none, none, none
    cut = gear(np.where(spaces, np.uint32(32), codes), at[:-1])[ends] >> np.uint64(8) & np.uint64(WORDS_A_CHUNK - 1) == 0
    words_at = np.searchsorted(begins, at)
    firsts = np.union1d(np.flatnonzero(cut[:-1]) + 1, words_at[:-1][np.diff(words_at) > 0])
    owner = np.searchsorted(words_at, firsts, "right") - 1
    last = words_at[owner + 1]
    stops = np.maximum(firsts + least, np.append(firsts[1:], len(begins)))
    whole = stops <= last
    firsts, stops, owner, last = firsts[whole], stops[whole], owner[whole], last[whole]
    drawn = np.flatnonzero((np.diff(owner, append=-1) != 0) & (stops < last))
    firsts, owner, last = (np.insert(x, drawn + 1, x[drawn]) for x in (firsts, owner, last))
    stops = np.insert(stops, drawn + 1, last[drawn + np.arange(len(drawn))])

    powers = np.cumprod(np.full(len(begins), FACTOR, np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(run_hashes(codes, begins, ends) * powers)])
    digests = mixed((total[stops] - total[firsts]) * np.cumprod(np.full(len(begins), INVERSE, np.uint64))[firsts])
    place = firsts - words_at[owner]
    # A word takes one white space after it along, if there is any.
    after = np.minimum(ends + 1, np.append(begins[1:], len(codes)))
    starts = np.where(place > 0, after[firsts - 1] - at[owner], 0)
    return digests, owner, place, starts, np.where(stops < last, after[stops - 1], at[owner + 1] - 1) - at[owner]


def marks(digests: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One integer for a digest at a place of a text."""
    return mixed(digests + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def later_passages(docs: DataFrame, key: str, text: str, least: int) -> DataFrame:
    """Marks of all passages but first occurrences, gathered by document: ``_key``, ``_marks``."""
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                digests, owner, place, _, _ = passages(texts_of(part.column(1)), least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests.view(np.int64)), part.column(0).take(pa.array(owner)), pa.array(place.astype(np.int32))],
                    names=["digest", "_key", "place"],
                )

    found = map_batches(docs.select(key, text), cut, f"digest long, _key {kind}, place int")
    first = found.groupBy("digest").agg(F.min(F.struct("_key", "place")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    again = found.join(shuffled_anew(first, "digest"), "digest").filter(~F.struct("_key", "place").eqNullSafe(F.col("first")))

    def mark(digest: pa.Array, place: pa.Array) -> list[pa.Array]:
        return [pa.array(marks(digest.to_numpy().view(np.uint64), place.to_numpy()))]

    marked = with_columns(again.select("_key", "digest", "place"), ["digest", "place"], "mark long", mark, drop=("digest", "place"))
    return marked.groupBy("_key").agg(F.collect_list("mark").alias("_marks"))


def repeated_spans(digests: np.ndarray, starts: np.ndarray, ends: np.ndarray, again: np.ndarray) -> list[int]:
    """Starts and ends of what a text's repeated passages cover.

    Where a text repeats itself at once, a passage may overlap its own first occurrence;
    such a passage doesn't count, so that the first one stays whole.
    """
    _, first, same = np.unique(digests, return_index=True, return_inverse=True)
    first = first[same]
    again = again & (again[first] | (starts >= ends[first]))
    if not again.any():
        return []
    starts, reached = starts[again], np.maximum.accumulate(ends[again])
    apart = starts[1:] > reached[:-1]
    return np.stack([starts[np.append(True, apart)], reached[np.append(apart, True)]], axis=1).ravel().tolist()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and where they were.

    A passage is ``least`` or more words in a row that an earlier place holds, too.
    ``removed`` lists the start and end of each removed span in the former text.  The first
    occurrence stays: that in the smallest ``key``, then the earliest.  A full copy of an
    earlier text is left empty if it is that long.  Rows with equal key and text count as one document and
    fare alike; a null key comes first; a null text stays null.
    """
    own, gathered = unused(docs, "_key", "_marks")
    found = later_passages(docs, key, text, least).toDF(own, gathered)
    joined = docs.join(found, docs[key].eqNullSafe(found[own]), "left").drop(own)

    def compute(column: pa.Array, gathered: pa.Array) -> list[pa.Array]:
        texts, left, spans = column.to_pylist(), [], []
        digests, owner, place, starts, ends = passages([x or "" for x in texts], least)
        own = marks(digests, place)
        at = np.searchsorted(owner, np.arange(len(texts) + 1))
        for i, (x, seen) in enumerate(zip(texts, gathered, strict=True)):
            cut: list[int] = []
            if x and seen.is_valid:
                a, b = at[i], at[i + 1]
                cut = repeated_spans(digests[a:b], starts[a:b], ends[a:b], np.isin(own[a:b], seen.values.to_numpy()))
                x = "".join(x[a:b] for a, b in zip([0, *cut[1::2]], [*cut[::2], len(x)], strict=True))
            left.append(x)
            spans.append(cut)
        return [pa.array(left, pa.string()), pa.array(spans, pa.list_(pa.int32()))]

    order = [c for c in docs.columns if c.lower() != "removed"]
    made = with_columns(joined, [text, gathered], f"`{text}` string, removed array<int>", compute, drop=(gathered,))
    return made.select(*order, "removed")


def document_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier documents hold.

    ``doc_id``, the remaining ``text``, its former and present length in characters, and
    the ``removed`` spans.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.char_length("text").alias("chars_before"))
    return remove_repeats(docs).withColumn("chars_after", F.char_length("text"))
