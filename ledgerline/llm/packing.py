"""Packing token sequences of a fixed length with little slack.

Minimum bin slack: the fullest sequence that the remaining pieces allow is found by a
subset-sum over their lengths, kept as the bits of one integer; its pieces are taken out
and the search goes on.  Only the number of pieces of each length matters to the search,
at most one figure per possible length whatever the size of the corpus, and a combination
is used as often as its lengths last.  Spark then deals the pieces out to their places.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.bpe import tokenizer_file
from ledgerline.llm.frames import map_batches, partitions_of, saved, slices, unused, with_columns
from ledgerline.sources.parquet import read_table

#: Words, and as many tokens, whose ids a worker keeps, and the most characters that such a string has.
KEPT_WORDS, KEPT_LENGTH = 500_000, 64
#: Bytes of text whose words are looked up together.
SLICE_BYTES = 4 << 20

#: The split pattern that cuts words into tokens here.  It leaves out white space only.
TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Characters but for Latin, Cyrillic, kana, Han and Hangul letters, digits and common signs, which neither
#: compose with their neighbours nor depend on them when they are lower-cased.
RARE = (
    r"[^\x{00}-\x{12f}\x{131}-\x{233}\x{400}-\x{482}\x{48a}-\x{527}\x{2010}-\x{2027}\x{3001}-\x{3020}"
    r"\x{3041}-\x{3096}\x{30a1}-\x{30fe}\x{4e00}-\x{9fa5}\x{ac00}-\x{d7a3}]"
)

#: Token ids of some strings in a row, and how many each string has.
Ids = tuple[np.ndarray, np.ndarray]


def starts_of(sizes: np.ndarray) -> np.ndarray:
    """Where each of some runs of these ``sizes`` starts, and the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class KeptIds:
    """Token ids of strings; ``make`` gives those of strings that are not kept."""

    def __init__(self, make: Callable[[pa.Array], Ids]):
        self.make, self.strings = make, pa.array([], pa.string())
        self.ids, self.sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def of(self, strings: pa.Array) -> Ids:
        """Ids of the ``strings``."""
        coded = strings.dictionary_encode()
        at = pc.index_in(coded.dictionary, self.strings)
        new, known = coded.dictionary.filter(at.is_null()), len(self.strings)
        at = pc.fill_null(at, -1).to_numpy().astype(np.int64)
        at[at < 0] = known + np.arange(len(new))
        ids, sizes = self.ids, self.sizes
        if len(new):
            made, made_sizes = self.make(new)
            ids, sizes = np.concatenate([ids, made]), np.concatenate([sizes, made_sizes])
            kept = pc.utf8_length(new).to_numpy() <= KEPT_LENGTH
            kept &= np.cumsum(kept) <= KEPT_WORDS - known
            if kept.any():
                self.strings = pa.concat_arrays([self.strings, new.filter(pa.array(kept))])
                self.ids = np.concatenate([self.ids, made[np.repeat(kept, made_sizes)]])
                self.sizes = np.concatenate([self.sizes, made_sizes[kept]])
        at = at[coded.indices.to_numpy()]
        starts, sizes = starts_of(sizes)[at], sizes[at]
        ends = starts_of(sizes)
        return ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], sizes


class WordIds:
    """Ids of texts by the tokenizers library, for a tokenizer that treats words between white space apart.

    Most words that are new to a worker differ from known ones in capitals or punctuation
    alone.  So new words are lower-cased and split into tokens first, and the library gets
    the new tokens of a slice in one call.  Words with rare characters or special tokens, and
    all words if the tokenizer has other steps, go through the library as they are.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a worker a core
        self.tokenizer, self.merger = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        for x in (self.tokenizer, self.merger):
            x.no_truncation()
            x.no_padding()
        self.merger.normalizer = None
        self.merger.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])

        told = json.loads(definition)
        splits = (told["pre_tokenizer"] or {}).get("pretokenizers", [])
        steps = [x["type"] for x in (told["normalizer"] or {}).get("normalizers", []) + splits]
        suffix, self.apart = told["model"].get("end_of_word_suffix"), ""
        if suffix and steps == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] and splits[0]["pattern"] == {"Regex": TOKENS}:
            self.apart = "|".join([RARE, *(re.escape(x["content"]) for x in told["added_tokens"])])
            self.closing = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.closing[[i for x, i in told["model"]["vocab"].items() if x.endswith(suffix)]] = True
        self.words, self.tokens = KeptIds(self.of_words), KeptIds(self.of_tokens)

    def whole(self, texts: pa.Array) -> Ids:
        """Ids of each text as the library finds them."""
        found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        ids = [np.array(x.ids, "<u4") for x in found]
        return np.concatenate([np.zeros(0, "<u4"), *ids]), np.array([len(x) for x in ids], np.int64)

    def of_tokens(self, tokens: pa.Array) -> Ids:
        """Ids of lower-cased tokens; none for an empty one."""
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(tokens)], tokens), " ")[0].as_py()
        ids = np.array(self.merger.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        sizes = np.minimum(pc.binary_length(tokens).to_numpy(), 1).astype(np.int64)
        # The last id of each token closes a word, and no other does.
        sizes[sizes > 0] = np.diff(np.flatnonzero(self.closing[ids]), prepend=-1)
        return ids, sizes

    def of_words(self, words: pa.Array) -> Ids:
        """Ids of strings without white space."""
        return self.either(words, pc.match_substring_regex(words, self.apart), self.of_common)

    def of_common(self, words: pa.Array) -> Ids:
        """Ids of words that can be lower-cased and split here."""
        spaced = pc.replace_substring_regex(pc.utf8_lower(words), TOKENS, r"\0 ")
        return self.summed(self.tokens, pc.utf8_split_whitespace(pc.ascii_rtrim(spaced, " ")))

    def encode(self, texts: pa.Array) -> Ids:
        """Ids of texts; none for a null one."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        # \x1c to \x1f are white space here but not to the library, so such texts are encoded whole.
        separated = pc.match_substring_regex(texts, r"[\x1c-\x1f]")
        return self.either(texts, separated, lambda x: self.summed(self.words, pc.utf8_split_whitespace(x)))

    def either(self, texts: pa.Array, apart: pa.BooleanArray, others: Callable[[pa.Array], Ids]) -> Ids:
        """Ids of texts, of those marked ``apart`` by the library alone."""
        if not apart.true_count:
            return others(texts)
        mark, sizes = apart.to_numpy(zero_copy_only=False), np.zeros(len(texts), np.int64)
        made, sizes[mark] = self.whole(texts.filter(apart))
        rest, sizes[~mark] = others(texts.filter(pc.invert(apart)))
        ids, mark = np.zeros(sizes.sum(), "<u4"), np.repeat(mark, sizes)
        ids[mark], ids[~mark] = made, rest
        return ids, sizes

    @staticmethod
    def summed(kept: KeptIds, lists: pa.ListArray) -> Ids:
        """Ids of lists of strings, and how many each list has."""
        ids, sizes = kept.of(lists.flatten())
        return ids, np.diff(starts_of(sizes)[starts_of(pc.list_value_length(lists).to_numpy())])


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """One set of kept words a worker process."""
    return WordIds(definition)


def token_pieces(
    df: DataFrame, definition: str, capacity: int, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token ids of each text, closed by ``end_id`` and cut into pieces of ``capacity``.

    One row per piece: the ``key``, ``piece`` (from 0), ``start`` (ids of the text before
    it), ``length`` and ``ids`` (binary, little-endian unsigned 32-bit).  Only texts longer
    than ``capacity`` are cut.  A null or empty text is one piece with the end id alone.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)
    step, end = 4 * capacity, np.array([end_id], "<u4").tobytes()
    kind = df.schema[key].dataType.simpleString()
    names = [key, "piece", "start", "length", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(shared.value)
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                rows, pieces, ids = [], [], []
                all_ids, sizes = words.encode(part.column(1))
                for row, own in enumerate(np.split(all_ids, np.cumsum(sizes)[:-1])):
                    found = own.tobytes() + end
                    for k, at in enumerate(range(0, len(found), step)):
                        rows.append(row)
                        pieces.append(k)
                        ids.append(found[at : at + step])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(pieces, pa.int32()),
                        pa.array(np.array(pieces, np.int64) * capacity),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=names,
                )

    schema = f"`{key}` {kind}, piece int, start long, length long, ids binary"
    return map_batches(df.select(key, text), run, schema)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, each with its number of pieces, whose sum comes closest to ``room``.

    Bit ``s`` of a step's integer is set if the lengths so far can add up to ``s``.  Long
    pieces come first, so short ones are left for later gaps.
    """
    all_sums = (1 << (room + 1)) - 1
    steps, sums = [], 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        steps.append((length, sums))
        left, copies = min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            sums |= sums << length * copies & all_sums
            left, copies = left - copies, 2 * copies
        if sums >> room:
            break
    rest, used = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> rest & 1:
            used[length] = used.get(length, 0) + 1
            rest -= length
    return used


def combinations(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Combinations of lengths that use up ``counts``, with how many sequences get each.

    Every combination holds the longest piece that is left.
    """
    left = {k: v for k, v in counts.items() if v}
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        used = fullest({k: v for k, v in others.items() if v}, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        times = min(left[k] // n for k, n in used.items())
        yield used, times
        for k, n in used.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]


def pack(pieces: DataFrame, capacity: int, keys: list[str], length: str = "length") -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the ``offset`` of their place in it.

    Each sequence holds at most ``capacity`` tokens, its pieces follow each other without
    gaps from offset 0.  ``keys`` order pieces of equal length; rows with equal keys and
    length may swap places.  ``length`` must lie between 1 and ``capacity``, else the job
    fails.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    salt, size, rank, of, before_it = unused(pieces, "_salt", "_length", "_rank", "_of", "_before")
    salts = partitions_of(spark)
    salted = saved(pieces.withColumn(salt, F.pmod(F.xxhash64(*keys), F.lit(salts)).cast("int")), "pieces")
    by_salt = salted.groupBy(F.col(length).alias(size), salt).agg(F.count("*").alias("_n"))
    counts = {r[0]: r[1] for r in by_salt.groupBy(size).agg(F.sum("_n")).collect()}
    if any(k is None or not 1 <= k <= capacity for k in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")

    # A run of places: the pieces of one length from a rank on, one in each of some sequences.
    runs, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for used, times in combinations(counts, capacity):
        offset = 0
        for long, copies in sorted(used.items(), reverse=True):
            for _ in range(copies):
                runs.append((long, taken[long], sequence, offset))
                taken[long] += times
                offset += long
        sequence += times
    runs.sort()
    table = np.array(runs, np.int64).reshape(-1, 4).T
    firsts = {x: int(np.searchsorted(table[0], x)) for x in counts}

    def place(sizes: pa.Array, ranks: pa.Array) -> list[pa.Array]:
        sizes, ranks = sizes.to_numpy(), ranks.to_numpy()
        at = np.zeros(len(sizes), np.int64)
        for x in np.unique(sizes):
            rows, first = sizes == x, firsts[int(x)]
            last = int(np.searchsorted(table[0], x, "right"))
            at[rows] = first + np.searchsorted(table[1, first:last], ranks[rows], "right") - 1
        return [pa.array(table[2, at] + ranks - table[1, at]), pa.array(table[3, at])]

    # Ranks within a length: counted within each salt, after the pieces of the salts before.
    before = Window.partitionBy(size).orderBy(salt).rowsBetween(Window.unboundedPreceding, -1)
    starts = by_salt.withColumn(before_it, F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(F.col(length), salt).orderBy(*keys)
    ranked = (
        salted.withColumn(rank, F.row_number().over(within).cast("long") - 1)
        .join(starts.withColumnRenamed(salt, of), (F.col(length) == F.col(size)) & (F.col(salt) == F.col(of)))
        .withColumn(rank, F.col(rank) + F.col(before_it))
        .withColumn(size, F.col(size).cast("long"))
        .drop(salt, of, before_it)
    )
    return with_columns(ranked, [size, rank], "sequence_id long, offset long", place, drop=(size, rank))


def packed_documents(
    docs: DataFrame, capacity: int = 2048, tokenizer: str = "word_bpe_49k.json", folder: str | None = None
) -> DataFrame:
    """Every document's pieces with their place in the packed sequences.

    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit integers), ``sequence_id`` and ``offset``.
    """
    pieces = token_pieces(docs, tokenizer_file(tokenizer, folder), capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity, ["doc_id", "piece"])


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack all ``documents`` into sequences of at most 2,048 tokens."""
    return packed_documents(read_table(spark, root, "documents"))
