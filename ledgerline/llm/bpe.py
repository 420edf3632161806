"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

Works for tokenizer files with a lower-casing normaliser, a split pattern, byte-level
symbols and a mark at the end of each word.  Merges come from a priority queue of ranks
over a doubly linked list of symbols; entries whose symbols have changed since are
skipped.  Texts share most words, so each worker keeps the ids of the words it met first.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.frames import texts_of, with_columns
from ledgerline.sources.parquet import read_table

#: Words, and as many tokens, whose ids a worker keeps; others are encoded anew each time.
KEPT_WORDS = 300_000

#: Control characters that Python's ``str.split`` takes for white space and Unicode doesn't.
SEPARATORS = regex.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\s+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Kept(dict):
    """Results of ``make`` for the strings met first; others are made anew each time."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, text: str) -> bytes:
        ids = self.make(text)
        if len(self) < KEPT_WORDS:
            self[text] = ids
        return ids


class Bpe:
    """Encoder and decoder for one tokenizer definition (the text of its JSON file)."""

    def __init__(self, definition: str):
        told = json.loads(definition)
        model, (split, _) = told["model"], told["pre_tokenizer"]["pretokenizers"]
        steps = [x["type"] for x in told["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or told["decoder"]:
            raise ValueError("this tokenizer definition is of another kind")
        v = model["vocab"]
        self.special = {x["content"]: x["id"] for x in told["added_tokens"]}
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        self.ranks = {(v[a], v[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.made = [v[a + b] for a, b in pairs]
        end = model["end_of_word_suffix"] or ""
        self.inner = [v[x] for x in byte_symbols()]
        self.final = [v[x + end] for x in byte_symbols()]
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.outside = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words, self.tokens = Kept(self.encode_word), Kept(self.encode_token)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers."""
        parts = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.words.__getitem__, parts))

    def encode_word(self, word: str) -> bytes:
        """Ids of a string without white space."""
        ids: list[bytes] = []
        for part in self.outside.split(word) if "<|" in word else (word,):
            if part in self.special:
                ids.append(self.special[part].to_bytes(4, "little"))
                continue
            if not part.isascii():
                # A capital sigma becomes the same small letter everywhere in a word.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            ids += map(self.tokens.__getitem__, self.pattern.findall(part))
        return ids[0] if len(ids) == 1 else b"".join(ids)

    def encode_token(self, token: str) -> bytes:
        """Ids of one token of the split pattern."""
        return np.array(self.merged(token), "<u4").tobytes()

    def merged(self, token: str) -> list[int]:
        """Ids of one token after all merges, lowest rank first, then leftmost.

        ``ranks`` holds the rank of the merge open to each symbol and its next one; a queue
        entry with another rank is stale.
        """
        octets = token.encode()
        ids = [*map(self.inner.__getitem__, octets[:-1]), self.final[octets[-1]]]
        size, rank_of = len(ids), self.ranks.get
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        ranks = [rank_of(pair, -1) for pair in zip(ids, ids[1:], strict=False)] + [-1]
        queue = [(rank, i) for i, rank in enumerate(ranks) if rank >= 0]
        heapify(queue)
        while queue:
            rank, i = heappop(queue)
            if ranks[i] != rank:
                continue
            j, made = after[i], self.made[rank]
            ids[i], ids[j], ranks[i], ranks[j] = made, -1, -1, -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (found := rank_of((made, ids[k]), -1)) >= 0:
                    ranks[i] = found
                    heappush(queue, (found, i))
            if (h := before[i]) >= 0:
                ranks[h] = found = rank_of((ids[h], made), -1)
                if found >= 0:
                    heappush(queue, (found, h))
        return [x for x in ids if x >= 0]


@lru_cache(maxsize=1)
def bpe(definition: str) -> Bpe:
    """One encoder a worker process, so that its words are kept from task to task."""
    return Bpe(definition)


@lru_cache(maxsize=1)
def vocabulary_strings(definition: str) -> pa.Array:
    """The vocabulary string of each id, special tokens included."""
    told = json.loads(definition)
    strings = {i: s for s, i in told["model"]["vocab"].items()} | {x["id"]: x["content"] for x in told["added_tokens"]}
    return pa.array([strings.get(i, "") for i in range(max(strings) + 1)], pa.string())


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the one in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def ids_of(definition: str, texts: pa.Array) -> pa.ListArray:
    """Token ids of each text; none for a null or blank one."""
    found = [bpe(definition).encode(x) for x in texts_of(texts)]
    ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))


def joined(strings: pa.Array, lists: pa.ListArray) -> pa.Array:
    """One text per list: the ``strings`` of its values, joined by single spaces."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), strings), " ")


def strings_of(definition: str, ids: pa.ListArray) -> pa.Array:
    """The text that each list of ids stands for; empty for a null or empty list."""
    return joined(vocabulary_strings(definition).take(ids.flatten()), ids)


def encode_texts(df: DataFrame, definition: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the token ids of its texts as ``array<int>`` in column ``ids``.

    Special tokens written out in a text become their own ids; none are added.  A null
    or blank text has no ids.  A column already named ``ids`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)
    return with_columns(df, [text], f"`{ids}` array<int>", lambda x: [ids_of(shared.value, x)])


def decode_ids(df: DataFrame, definition: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text that its ``ids`` stand for in column ``text``.

    Vocabulary strings are joined with single spaces, special tokens included.  Null or
    empty ids give an empty text; a column already named ``text`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)
    return with_columns(df, [ids], f"`{text}` string", lambda x: [strings_of(shared.value, x)])


def digests(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text in UTF-8, as lower-case hexadecimal digits."""
    return pa.array([sha256(x.as_buffer()).hexdigest() for x in texts.cast(pa.binary())], pa.string())


def token_round_trip(df: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``df`` with the size and digests of what encoding and decoding make of each text.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by single spaces) and
    ``decoded_sha256`` in place of ``text``.  Ids and decoded texts never leave the worker
    that made them.  A null or blank text has no tokens and the digests of an empty text.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids = ids_of(shared.value, texts)
        numbers = joined(ids.flatten().cast(pa.string()), ids)
        return [pc.list_value_length(ids).cast(pa.int64()), digests(numbers), digests(strings_of(shared.value, ids))]

    return with_columns(df, [text], "n_tokens long, ids_sha256 string, decoded_sha256 string", compute, drop=(text,))


def token_round_trip_job(
    spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json", folder: str | None = None
) -> DataFrame:
    """Encode and decode every row of ``documents``: its ``doc_id``, token count and digests."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return token_round_trip(docs, tokenizer_file(tokenizer, folder))
