"""Characters, words and word shingles of many texts at once, as numpy arrays."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

#: Above this code point there are no letters.
LAST_LETTER = 0x33480
#: Scripts that put no spaces between words: Thai and Lao, Burmese, Khmer, kana, and Chinese characters.
UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x33480))


def points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, each closed by a line feed, and where each text starts.

    The second array has one entry more than there are texts: the total length.
    """
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), "<u4") if texts else np.zeros(0, "<u4")
    return codes, np.cumsum([0, *(len(x) + 1 for x in texts)])


@lru_cache(maxsize=2)
def folding(kinds: str = "LMN") -> np.ndarray:
    """The lower-case code of each code point of the Unicode categories, 0 for all others."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(LAST_LETTER):
        c = chr(i)
        if unicodedata.category(c)[0] in kinds:
            table[i] = ord(c.lower()[0])
    return table


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; the last value must be false."""
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    return edges[::2], edges[1::2]


def word_runs(codes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words among the true values; the last value must be false.

    Scripts without spaces between words have a word in each character.
    """
    if not len(codes) or codes.max() < UNSPACED[0][0]:
        return runs(inside)
    alone = np.zeros(len(codes), bool)
    for first, last in UNSPACED:
        alone |= (codes >= first) & (codes <= last)
    before, own = inside & alone, inside.copy()
    starts = own & ~np.append(False, own[:-1]) | before | np.append(False, before[:-1]) & own
    ends = own & ~np.append(own[1:], False) | before | np.append(before[1:], False) & own
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of codes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
    return mixed(np.add.reduceat(codes[np.repeat(starts, lengths) + within] * powers[within], firsts))


def words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words start (one entry more than texts).

    A word is a run of letters, marks and digits; case doesn't matter.  In scripts without
    spaces each character is a word.
    """
    codes, at = points(texts)
    folded = folding()[codes]
    starts, ends = word_runs(codes, folded > 0)
    return run_hashes(folded, starts, ends), np.searchsorted(starts, at)


def shingles(texts: list[str], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words, and where each text's shingles start.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    found, at = words(texts)
    counts = np.diff(at)
    padded = np.concatenate([found, np.zeros(size, np.uint64)])
    total = np.zeros(len(found), np.uint64)
    for j in range(size):
        total += padded[j : len(found) + j] * np.uint64(2 * 0x632BE59BD9B4E019 * j + 1 & 2**64 - 1)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        alone = found[at[i] : at[i + 1]]
        total[at[i]] = np.add.reduce(alone * np.arange(3, 2 * len(alone) + 3, 2, dtype=np.uint64)) + np.uint64(len(alone))
    made = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    kept = np.arange(len(found)) - np.repeat(at[:-1], counts) < np.repeat(made, counts)
    return mixed(total[kept]), np.concatenate([[0], np.cumsum(made)])
