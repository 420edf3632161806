"""The article of a web page, without the parts that surround it.

The page's markup tells what can be the article: article elements, else any text that isn't
in a menu, footer, form or the like.  Wherever that leaves a choice, as on pages with several
article elements, with text beside them or with none, the host's other pages decide: a run of
tokens that several of them share is boilerplate.
Such runs stand next to each other in a suffix array, the sorted suffixes of all token
streams of a host.  The array is built in shards, so that a host of any size is spread over
many tasks, and the shards' page counts are added up by a digest of the run.  A long shared
run is made up of shared runs of the least length, so suffixes are sorted by no more tokens.
Blocks that shared runs cover are taken out of the unmarked text, as are article elements that
they cover whole, such as cards of other stories; what only this page has stays.  Nothing is
taken out of the middle of an article element: an article may hold passages that others have.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import map_batches, saved, slices, texts_of, with_columns
from ledgerline.llm.words import mixed, points, run_hashes, runs
from ledgerline.sources.parquet import read_table

#: Tokens that pages must share in a row (a power of two), and pages that must share them.
LEAST_TOKENS, LEAST_PAGES = 8, 3

MAIN = {"article", "main"}
#: Elements that never belong to an article's text.
OUTSIDE = set(
    "nav header footer aside form script style noscript template button select textarea input iframe "
    "object svg canvas audio video head title menu dialog".split()
)
#: Words in a class, id or role that tell the same of any element.
OUTSIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert newsletter subscribe subscription signup login popup modal overlay sidebar menu nav "
    "navbar navigation breadcrumb breadcrumbs footer header masthead comment comments disqus replies related "
    "recommended share sharing social widget toolbar pagination pager copyright complementary contentinfo search".split()
)
#: Words that name a part of a page only together with one of the above: related-posts, comment-list.
PART_WORDS = set("area bar block box button buttons container form icons items link links list posts section slot thread unit wrapper".split())
#: Words of names that tell what an element has, not what it is: has-sidebar.
HAVING_WORDS = {"has", "with", "without", "no"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Levels that an element of ``OUTSIDE`` adds; a name or a form, which may span the whole page, adds one.
FAR = 1000
#: Elements that don't end a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind ends, and those that keep it from reaching further out.
ENDED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = set("html body div section article main ul ol dl table td th blockquote nav header footer aside form figure".split())

WORDS = regex.compile(r"\p{Lu}?\p{Ll}+|\p{Lu}+")
SPACES = regex.compile(r"\s+")


def named_outside(tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> bool:
    """Whether an element's names tell that it isn't part of the article.

    Within an article only whole class names and roles of blocks count: ids are places to
    link to, and listings mark their words with classes.
    """
    if tag in MAIN | HEADINGS | {"html", "body"} or (inside and tag in INLINE):
        return False
    for name in " ".join(v or "" for k, v in attrs if k in ("class", "role") or (k == "id" and not inside)).split():
        words = {w.lower() for w in WORDS.findall(name)}
        if words & OUTSIDE_WORDS and not words & HAVING_WORDS and (not inside or words <= OUTSIDE_WORDS | PART_WORDS):
            return True
    return False


class Page(HTMLParser):
    """Reads a page into blocks of text, each from the article or from elsewhere.

    What markup rules out has a level above 0.  An article element begins anew at 0, as a
    name further out may speak of the whole page; of several, those count that the fewest
    such names surround.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        #: Each block's text, the level around its article element (-1: in none), its own, and the element's number.
        self.blocks: list[tuple[str, int, int, int]] = []
        #: Open elements: the tag, the same two levels, whether it is in a listing, in the article's own header, and the number.
        self.open: list[tuple[str, int, int, bool, bool, int]] = []
        self.elements = 0  # article elements so far
        self.tags: Counter[str] = Counter()  # of open elements
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()
        #: Blocks inside article elements, and others as (text, whether markup rules them out).
        self.article, self.others = self.parted()

    def parted(self) -> tuple[list[str], list[tuple[str, bool]]]:
        around = min((a for _, a, out, _ in self.blocks if a >= 0 and not out), default=FAR)
        inside = [(t, n) for t, a, out, n in self.blocks if a == around and not out] if around < FAR else []
        article = [t for t, _ in inside]
        #: The number of the article element of each of ``article``'s blocks.
        self.element_of = [n for _, n in inside]
        free = [t for t, a, out, _ in self.blocks if a < 0 and not out]
        if around > 0 and sum(map(len, free)) >= sum(map(len, article)):
            article = []  # none, or a teaser beside the page's own text
        if article:
            return article, [(t, out > 0 or a > around) for t, a, out, _ in self.blocks if a != around or out]
        level = min((out for _, a, out, _ in self.blocks if a < 0), default=0)
        return [], [(t, a >= 0 or out > level or out >= FAR) for t, a, out, _ in self.blocks]

    def state(self) -> tuple[int, int]:
        return self.open[-1][1:3] if self.open else (-1, 0)

    def close_from(self, i: int) -> None:
        self.tags.subtract(x[0] for x in self.open[i:])
        del self.open[i:]

    def end_block(self) -> None:
        text = SPACES.sub(" ", "".join(self.text)).strip()
        self.text.clear()
        if text:
            self.blocks.append((text, *self.state(), self.open[-1][5] if self.open else 0))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        named = named_outside(tag, attrs, bool(self.open and self.open[-1][3]) or self.state()[0] >= 0)
        if tag not in INLINE or named:
            self.end_block()
        if tag in EMPTY:
            return
        if any(self.tags[x] for x in ENDED_BY_NEXT.get(tag, ())):
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ENDED_BY_NEXT[tag]:
                    self.close_from(i)
                    break
                if self.open[i][0] in HOLDS:
                    break
        around, out = self.state()
        if tag in MAIN and (around < 0 or out):
            around, out = max(around, 0) + out, 0
        listing, header, element = self.open[-1][3:] if self.open else (False, False, 0)
        if tag in MAIN:
            self.elements = element = self.elements + 1
        more = FAR if tag in OUTSIDE - {"form"} else int(named or tag == "form")
        if header and tag in HEADINGS:
            out, header = 0, False  # the article's title
        elif tag == "header":
            header = around >= 0 and not out
        else:
            header = header and not more
        self.open.append((tag, around, out + more, listing or tag in ("pre", "code"), header, element))
        self.tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.tags[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if tag not in INLINE or self.open[i][2] != (i > 0 and self.open[i - 1][2]):
                    self.end_block()
                self.close_from(i)
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def token_streams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pages' tokens as one stream of hashes, where each suffix starts, and its page.

    Line feeds are tokens too.  A page's tokens are closed on both sides by as many page
    edges as a run of the least length has further tokens, so that short runs at an edge
    count as long ones.
    """
    edge = LEAST_TOKENS - 1
    codes, at = points([x.replace("\n", " \x01 ") for x in texts])
    starts, ends = runs((codes != 32) & (codes != 10))
    tokens = run_hashes(codes, starts, ends)
    counts = np.diff(np.searchsorted(starts, at))
    owner = np.repeat(np.arange(len(texts)), counts)
    stream = np.zeros(len(tokens) + 2 * edge * len(texts), np.uint64)
    stream[np.arange(len(tokens)) + edge * (2 * owner + 1)] = tokens
    pages = np.repeat(np.arange(len(texts)), counts + edge)
    return stream, np.arange(len(pages)) + edge * pages, pages


def heads(stream: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A digest of the first ``LEAST_TOKENS`` tokens of the suffixes that start at ``first``."""
    total = np.zeros(len(first), np.uint64)
    for j in range(LEAST_TOKENS):
        total = total * np.uint64(0x9E3779B97F4A7C15) + mixed(stream[first + j] + np.uint64(j))
    return mixed(total).view(np.int64)


def suffix_ranks(stream: np.ndarray) -> np.ndarray:
    """Each suffix's place in the order of suffixes; those that share ``LEAST_TOKENS`` tokens have one place.

    Prefix doubling: the places by the first tokens, here and as many tokens later, give the
    places by twice as many.
    """
    ranks, size = np.unique(stream, return_inverse=True)[1], 1
    while size < LEAST_TOKENS:
        later = np.concatenate([ranks[size:] + 1, np.zeros(min(size, len(ranks)), ranks.dtype)])
        ranks, size = np.unique(ranks * (len(ranks) + 1) + later, return_inverse=True)[1], 2 * size
    return ranks


def repeated_runs(hosts: pa.Array, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One shard of the hosts' suffix arrays: a page of each run's host, its digest and its number of pages."""
    stream, first, page = token_streams(texts)
    host = hosts.dictionary_encode().indices.to_numpy()[page].astype(np.int64)
    places = host * (len(stream) + 1) + suffix_ranks(stream)[first]
    array = np.lexsort((page, places))
    # Neighbours in the array that share a head are one run; each page counts once.
    places, pages = places[array], page[array]
    new = np.append(True, places[1:] != places[:-1])[: len(places)]
    runs_at = np.flatnonzero(new)
    counted = (new | np.append(True, pages[1:] != pages[:-1])[: len(pages)]).astype(np.int64)
    return pages[runs_at], heads(stream, first[array[runs_at]]), np.add.reduceat(counted, runs_at) if len(runs_at) else counted


def unique_blocks(text: str, elements: list[int], own: np.ndarray, shared: np.ndarray) -> str:
    """What is the page's own among the lines that may be its article.

    ``elements`` has the number of each line's article element, 0 for none.  An article
    element goes if shared heads cover it from end to end, any other line if they cover that
    line.  Lines outside of article elements only count if all of these are shared.  A page
    that would lose more than it keeps of its article elements, or everything, is a copy of
    others and keeps its text.
    """
    hit, first, lines, alone = np.concatenate([[0], np.cumsum(np.isin(own, shared))]), 0, text.split("\n"), []
    for line in lines:
        last = first + line.count(" ") + 1
        i = np.arange(first, last)
        alone.append(not (hit[i + LEAST_TOKENS] > hit[i]).all())  # no shared head holds one of the tokens
        first = last + 1  # the line feed is a token
    own_elements = {e for e, x in zip(elements, alone, strict=True) if x and e}
    article = [x for x, e in zip(lines, elements, strict=True) if e]
    kept = [x for x, e in zip(lines, elements, strict=True) if e in own_elements]
    if not own_elements:
        kept = [x for x, e, y in zip(lines, elements, alone, strict=True) if y and not e]
    size = sum(map(len, kept))
    enough = size >= sum(map(len, article)) - (size if own_elements else 0)
    return "\n".join(kept if kept and enough else article or lines)


def extract_articles(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The article of every page: ``key``, ``url`` and ``text``, a line for each block.

    A page with one article element gives that element's text.  Of several elements, those
    count that the host's other pages don't have; if at least three pages have all of them, the
    page's other text counts, unless it is shorter.  A page without such an element gives its
    text without what markup names as something else and without runs that at least three
    pages of its host share.  White space within a block becomes one space.  Null, empty and
    textless pages give an empty text.  Pages with a null URL count as one host.
    """
    source = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), F.col(html).alias("_html"))
    host = F.coalesce(F.lower(F.regexp_extract("_url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1)), F.lit(""))

    def parsed(column: pa.Array) -> list[pa.Array]:
        article, around, free, elements = [], [], [], []
        for page in map(Page, texts_of(column)):
            beside = [t for t, out in page.others if not out]
            settled = bool(page.article) and not beside and len(set(page.element_of)) == 1
            article.append("\n".join(page.article) if settled else None)
            around.append("\n".join(t for t, out in page.others if out) or None if page.article else None)
            free.append(None if settled else "\n".join(page.article + beside))
            elements.append(None if settled else (page.element_of if page.article else []) + [0] * len(beside))
        return [*(pa.array(x, pa.string()) for x in (article, around, free)), pa.array(elements, pa.list_(pa.int32()))]

    # Each page's article if it has no other text to choose from, else all text that may be the article; and the text around it.
    columns = "article string, around string, open string, elements array<int>"
    found = saved(with_columns(source.withColumn("host", host), ["_html"], columns, parsed, drop=("_html",)), "articles")

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                page, head, n = repeated_runs(part.column(0), texts_of(part.column(1)))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(page)), pa.array(head), pa.array(n)], names=["of", "head", "n"])

    streams = found.select("host", F.concat_ws("\n", "open", "around").alias("stream"))
    shared = map_batches(streams, sort_suffixes, "of string, head long, n long").groupBy("of", "head").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_PAGES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                stream, first, page = token_streams(texts_of(part.column(1)))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(page)), pa.array(heads(stream, first))], names=["_row", "head"])

    loose = found.filter("open IS NOT NULL").withColumn("_row", F.concat_ws(" ", "host", F.xxhash64("open", "elements")))
    own = map_batches(loose.select("_row", "open"), cut, "_row string, head long").distinct()
    own = own.withColumn("of", F.substring_index("_row", " ", 1))
    met = own.join(shared, ["of", "head"]).groupBy("_row").agg(F.collect_list("head").alias("_heads"))

    def clean(column: pa.Array, elements: pa.Array, gathered: pa.Array) -> list[pa.Array]:
        texts = texts_of(column)
        stream, first, page = token_streams(texts)
        own, at = heads(stream, first), np.searchsorted(page, np.arange(len(texts) + 1))
        made = [
            unique_blocks(x, of, own[a:b], seen.values.to_numpy() if seen.is_valid else np.zeros(0, np.int64)) if x else x
            for x, of, a, b, seen in zip(texts, elements.to_pylist(), at, at[1:], gathered, strict=False)
        ]
        return [pa.array(made, pa.string())]

    unmarked = with_columns(loose.join(met, "_row", "left").select("_key", "_url", "open", "elements", "_heads"), ["open", "elements", "_heads"], "text string", clean, drop=("open", "elements", "_heads"))
    marked = found.filter("open IS NULL").select("_key", "_url", "article")
    return marked.union(unmarked).toDF(key, url, "text")


def page_articles_job(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page: ``page_id``, ``url``, ``text`` and ``n_chars``."""
    found = extract_articles(read_table(spark, root, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
