"""Operators over texts against plain Python on small tables made up for the tests.

All texts, pages and labels here are invented.
"""

import random
import time
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.bpe import Bpe, decode_ids, encode_texts, tokenizer_file
from ledgerline.llm.components import components
from ledgerline.llm.fingerprints import (
    add_fingerprints,
    add_likeness,
    containment,
    distinct_shingles,
    merge,
    resemblance,
    sketches,
)
from ledgerline.llm.language import UNKNOWN, identify, learn
from ledgerline.llm.packing import WordIds, combinations, pack, token_pieces
from ledgerline.llm.passages import remove_repeats
from ledgerline.llm.quality import learn_quality, score_quality
from ledgerline.llm.similarity import similar_groups
from ledgerline.llm.toxicity import Lexicon, fit, learn_lexicon, learned_lexicon, score_toxicity
from ledgerline.llm.vectors import nearest
from ledgerline.llm.webpages import Page, extract_articles

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "!!! ...", "7", "a", "é" * 3000, "word " * 3000, "\x1c\x1f ​", "漢字かな 😀"]


def prose(seed: int, words: int, stems: str = "ka lo mi ren tas vu pel dor shi nam") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(stems.split(), k=draw.randint(1, 4))) for _ in range(words))


def docs(spark, texts, langs=None):
    rows = [(i, t, (langs or {}).get(i, "xx"), "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def definition():
    return tokenizer_file("word_bpe_49k.json")


def test_encoding_and_decoding_equal_the_tokenizers_library(spark, definition):
    library = Tokenizer.from_str(definition)
    draw = random.Random(1)
    parts = ["a", "Bc", "é", "é", "ΣΑΣ", "İ", "ß", "'s", "'LL", "<|endoftext|>", "<|", "12", "½", " ", "\n", "漢", "😀", "\x1c", "\x85", "ǅ", "!?"]
    texts = [None, *("".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(400)), "x" * 5000, "ab" * 5000]
    made = decode_ids(encode_texts(docs(spark, texts), definition), definition).collect()
    assert len(made) == len(texts)
    for row in made:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, texts[row.doc_id]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_encoder_refuses_tokenizers_of_another_kind():
    with pytest.raises((ValueError, KeyError)):
        Bpe(tokenizer_file("byte_bpe_50k.json"))


def test_packing_keeps_every_token_and_leaves_little_room(spark, definition):
    texts = [None, "", prose(1, 900), *(prose(i, 5 + i % 60) for i in range(300)), prose(2, 40), prose(2, 40)]
    library = Tokenizer.from_str(definition)
    capacity = 128
    rows = pack(token_pieces(docs(spark, texts), definition, capacity), capacity, ["doc_id", "piece"]).collect()
    places, ids = defaultdict(list), defaultdict(dict)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        ids[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == r.piece * capacity and len(r.ids) == 4 * r.length
    for held in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(held))])
        assert [o for o, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= capacity
    for i, text in enumerate(texts):
        whole = [x for _, part in sorted(ids[i].items()) for x in part]
        assert whole == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    total = sum(r.length for r in rows)
    assert len(places) <= -(-total // capacity) + 1
    assert pack(token_pieces(docs(spark, []), definition, capacity), capacity, ["doc_id"]).count() == 0


def same_as_library(words: WordIds, texts: list[str | None]) -> bool:
    ids, sizes = words.encode(pa.array(texts, pa.string()))
    found = words.tokenizer.encode_batch_fast([x or "" for x in texts], add_special_tokens=False)
    return sizes.tolist() == [len(x.ids) for x in found] and ids.tolist() == [i for x in found for i in x.ids]


def test_words_get_the_ids_of_the_tokenizers_library(definition):
    words, draw = WordIds(definition), random.Random(4)
    characters = [chr(c) for c in [*range(0x3100), *range(0x3100, 0x20000, 61)] if not 0xD800 <= c < 0xE000]
    assert same_as_library(words, [f"a{c}B1{c}.{c} {c}{c}" for c in characters])
    parts = ["a", "Bc", "e\u0301", "\u0301", "ΣΑΣ", "İ", "'s", "'LL", "<|endoftext|>", "<|", "1", " ", "\x1c", "\x85", "\x00", "가", "\u11a8", "’", "_", "x" * 70]
    texts = [None, *("".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000))]
    assert same_as_library(words, texts)
    assert same_as_library(words, texts)  # now with kept words
    assert same_as_library(words, []) and same_as_library(words, [None])


def test_words_get_the_same_ids_when_there_is_no_room_to_keep_them(definition, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.packing.KEPT_WORDS", 20)
    words = WordIds(definition)
    for i in range(3):
        assert same_as_library(words, [prose(i, 100), prose(5, 100).upper()])
    assert len(words.words.strings) == len(words.tokens.strings) == 20


def test_words_that_differ_in_capitals_and_punctuation_share_their_tokens(definition):
    words = WordIds(definition)
    assert same_as_library(words, ["Harbour harbour, HARBOUR!", "(harbour) Harbour."])
    assert sorted(words.tokens.strings.to_pylist()) == ["!", "(", ")", ",", ".", "harbour"]


def test_packing_refuses_lengths_out_of_range(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack(spark.createDataFrame([(1, 9)], "doc_id long, length long"), 8, ["doc_id"])


def test_combinations_use_every_piece_once():
    counts = {5: 7, 3: 4, 2: 9, 8: 1}
    used = Counter()
    for lengths, times in combinations(counts, 8):
        assert sum(k * n for k, n in lengths.items()) <= 8
        used.update({k: n * times for k, n in lengths.items()})
    assert used == counts


def shingle_set(text: str, size: int = 5) -> frozenset:
    plain = "".join(c.lower()[0] if unicodedata.category(c)[0] in "LMN" else " " for c in text or "")
    words = plain.split()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def edited(text: str, seed: int, changes: int) -> str:
    words, draw = text.split(), random.Random(seed)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(1000)}"
    return " ".join(words)


def test_near_duplicate_groups_and_links_equal_brute_force(spark):
    base = prose(3, 150)
    texts = [*ODD_TEXTS, base, base, base.upper(), *(edited(base, i, i % 6) for i in range(40))]
    texts += [prose(i, 80) for i in range(50, 80)] + ["one two three", "One, two. Three", "four five"]
    sets = [shingle_set(t) for t in texts]
    group, links = list(range(len(texts))), Counter()
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if (not a and not b) or (a and b and len(a & b) >= 0.8 * len(a | b) - 1e-9):
                links[i] += 1
                links[j] += 1
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r.doc_id: (r.class_id, r.links) for r in similar_groups(docs(spark, texts)).collect()}
    assert found == {i: (group[i], links[i]) for i in range(len(texts))}


def test_near_duplicates_keep_repeated_and_null_keys(spark):
    text = prose(5, 60)
    rows = [(1, text), (1, text), (None, text), (1, prose(6, 60)), (None, "")]
    found = Counter((r.doc_id, r.class_id, r.links) for r in similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == {(1, 1, 2): 2, (None, 1, 2): 1, (1, 1, 0): 1, (None, None, 0): 1}
    rows = [(4, text), (None, f"{text} more"), (None, f"{text} more"), (None, f"even {text}"), (None, prose(6, 60)), (None, prose(6, 60))]
    found = Counter((r.doc_id, r.class_id, r.links) for r in similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == {(4, 4, 3): 1, (None, 4, 3): 3, (None, None, 1): 2}
    assert similar_groups(docs(spark, [])).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, j) for j in range(101, 130)] + [(200, 200), (None, 3), (301, 300), (300, 301)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 130), 100), 300: 300, 301: 300}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_passages_go_and_clean_texts_stay(spark):
    passage = prose(9, 60)
    texts = [*ODD_TEXTS, f"{prose(10, 30)} {passage} {prose(11, 30)}", prose(12, 200), f"{prose(13, 25)} {passage}\n{prose(14, 44)}"]
    texts += [prose(15, 90), prose(15, 90)]
    n = len(ODD_TEXTS)
    found = {r.doc_id: r for r in remove_repeats(docs(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i in [*range(n - 3), n - 2, n - 1, n, n + 1, n + 3]:
        assert found[i].text == texts[i] and found[i].removed == []
    assert found[n + 4].text == "" and found[n + 4].removed == [0, len(texts[n + 4])]
    cut = found[n + 2]
    (start, end), text = cut.removed, texts[n + 2]
    assert cut.text == text[:start] + text[end:]
    assert len(set(passage.split()) & set(text[start:end].split())) > 0 and end - start > len(passage) / 2
    assert prose(13, 25) in cut.text and text[start:end].strip() in passage.replace("\n", " ")
    assert remove_repeats(docs(spark, [])).count() == 0


def test_text_made_of_phrases_from_several_texts_stays(spark):
    words = prose(30, 120).split()
    texts = [f"{prose(100 + i, 9)} {' '.join(words[i : i + 18])} {prose(300 + i, 9)}" for i in range(0, 103, 2)]
    texts += [" ".join(words), f"{prose(31, 9)} {' '.join(words[20:80])} {prose(32, 9)}"]
    found = [r.removed for r in remove_repeats(docs(spark, texts)).orderBy("doc_id").collect()]
    assert found[:-1] == [[]] * (len(texts) - 1) and len(found[-1]) == 2


def test_copies_go_whole_and_text_in_a_loop_keeps_a_passage(spark):
    texts = [prose(i, 20 + i) for i in range(40)]
    loop = "ka lomi ren tasvu pel " * 200
    found = [r.text for r in remove_repeats(docs(spark, [*texts, *(f"{x}\n " for x in texts), loop, loop])).orderBy("doc_id").collect()]
    assert found[:80] == texts + [""] * 40
    assert len(found[80].split()) >= 20 and loop.startswith(found[80][:100]) and found[81] == ""


def test_rows_that_repeat_keep_their_first_passage(spark):
    rows = [(1, prose(1, 80), 1), (1, prose(1, 80), 2), (None, prose(2, 80), 3), (2, prose(2, 80), 4)]
    found = {r.removed_: r.text for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, removed_ int")).collect()}
    assert found == {1: rows[0][1], 2: rows[0][1], 3: rows[2][1], 4: ""}


def test_fingerprints_estimate_shared_shingles(spark):
    a, b = prose(20, 2000), prose(21, 2000)
    half = a[: len(a) // 2] + b[: len(b) // 2]
    x, y = sketches([a, half])
    sets = shingle_set(a), shingle_set(half)
    assert abs(resemblance(x, y) - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.15
    assert abs(containment(x, y) - len(sets[0] & sets[1]) / len(sets[0])) < 0.2
    assert abs(distinct_shingles(x) / len(sets[0]) - 1) < 0.3
    assert merge(*sketches([a, b])) == merge(*reversed(sketches([a, b])))
    short = prose(22, 30)
    assert distinct_shingles(sketches([short])[0]) == len(shingle_set(short))
    made = add_likeness(add_fingerprints(docs(spark, ODD_TEXTS), {"text": "lang", "source": "other"}), {"near": ("lang", "lang")})
    assert made.columns == ["doc_id", "text", "source", "n_chars", "lang", "other", "near"]
    assert {r.near for r in made.collect()} == {1.0}


LANGUAGES = {"aa": "ka lo mi ren tas", "bb": "vu pel dor shi nam", "cc": "zor ix ub wef jyg"}


def test_languages_are_told_apart(spark):
    texts = [prose(i, 40, LANGUAGES[x]) for i in range(30) for x in LANGUAGES]
    langs = {i: list(LANGUAGES)[i % 3] for i in range(90)}
    filters = learn(docs(spark, texts, langs | {5: None}))
    fresh = [prose(1000 + i, 12, LANGUAGES[x]) for i, x in enumerate(LANGUAGES)]
    found = identify(docs(spark, [*fresh, *ODD_TEXTS]), filters, score="SOURCE").collect()
    assert [r.lang_pred for r in found[:3]] == list(LANGUAGES)
    assert all(0 <= r.SOURCE <= 1 for r in found)
    told = [r.lang_pred == UNKNOWN for r in found[3:]]
    assert told == [not any(c.isalpha() for c in t or "") for t in ODD_TEXTS]
    nothing = learn(docs(spark, []))
    assert {r.lang_pred for r in identify(docs(spark, ODD_TEXTS), nothing).collect()} == {UNKNOWN}


def labelled(spark, texts, marks, name):
    return docs(spark, texts), spark.createDataFrame([(i, m) for i, m in enumerate(marks)], f"doc_id long, {name} int")


def test_toxic_words_are_learned_folded_and_excused(spark):
    marks = [i % 5 == 0 for i in range(400)]
    texts = [prose(i, 30) + (" glorpish zentar" if m else "") for i, m in enumerate(marks)]
    lexicon = learned_lexicon(*labelled(spark, texts, map(int, marks), "toxic"))
    told = [prose(900, 30), prose(901, 30) + " Glоrpіsh!", prose(902, 30) + " gl0rpi5h z3ntar", prose(903, 20) + " you 1d10t", *ODD_TEXTS]
    found = [r.score for r in score_toxicity(docs(spark, told), lexicon).orderBy("doc_id").collect()]
    assert found[0] < 0.3 and min(found[1:4]) >= 0.3 and max(found[4:]) < 0.3
    plain = Lexicon({" trash ": 4.0})
    assert plain.strengths(["the trash can is full", "trash talk", ""]).tolist() == [0.0, pytest.approx(4 / np.sqrt(3), rel=0.3), 0.0]
    empty = spark.createDataFrame([], "text string, y int")
    assert fit(learn_lexicon(empty), empty).scores(["", "you idiot"])[1] > 0.3


def test_everyday_words_alone_are_not_abuse(spark):
    marks = [i % 4 == 0 for i in range(400)]
    insults = ["clown idiot", "worthless moron", "clown scum", "pig idiot useless"]
    texts = [prose(i, 40) + (" " + insults[i // 4 % 4] if m else " the barn was useless" if i % 4 == 1 else "") for i, m in enumerate(marks)]
    texts += ["What a jackass, said the farmer of his donkey."] * 40
    lexicon = learned_lexicon(*labelled(spark, texts, [*map(int, marks), *[0] * 40], "toxic"))
    harmless = ["He shut the door behind him and went home.", "The clown made the children laugh.", "The pig slept; a pig needs rest.",
                "This map is useless without a compass.", "A jackass is a male donkey."]
    assert max(lexicon.scores(harmless)) < 0.3
    assert min(lexicon.scores(["You are a clown and an idiot.", "shut up, you worthless scum"])) > 0.3


def test_quality_tells_junk_from_prose(spark):
    marks = [i % 3 > 0 for i in range(300)]
    junk = lambda i: " ".join(w + "%%&" for w in prose(i, 30).upper().split())
    texts = [prose(i, 30) if m else junk(i) for i, m in enumerate(marks)]
    frame, labels = labelled(spark, texts, map(int, marks), "quality")
    model = learn_quality(frame, labels)
    fresh = [prose(1000, 50), junk(1001), *ODD_TEXTS]
    found = [r.score for r in score_quality(docs(spark, fresh), model).orderBy("doc_id").collect()]
    assert found[0] >= 0.7 > found[1] and all(0 <= x <= 1 for x in found)
    one = learn_quality(frame, labels.filter("quality = 1"))
    assert (one.scores(["a", ""]) > 0.9).all()
    assert np.allclose(learn_quality(docs(spark, []), labels.filter("false")).scores(["a"]), 0.5)


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.integers(-5, 6, (300, 12))
    vectors[7] = vectors[9] = vectors[8]
    vectors[20] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, rows[3], (None, rows[0][1]), (999, None)], "vec_id long, vector array<long>")
    found = defaultdict(list)
    for r in nearest(frame, frame.filter("vec_id % 10 = 0"), 5).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert set(found) == set(range(0, 300, 10))
    for i, hits in found.items():
        scores = vectors @ vectors[i]
        best = sorted((j for j in range(300) if j != i), key=lambda j: (-scores[j], j))[:5]
        assert sorted(hits) == [(n + 1, j, scores[j]) for n, j in enumerate(best)]
    few = spark.createDataFrame(rows[:3], "vec_id long, vector array<long>")
    assert nearest(few, few, 5).count() == 6
    assert nearest(few.filter("false"), few, 5).count() == 0


def test_articles_are_taken_out_of_pages(spark):
    around = "<div>Home News Sport Weather Travel Contact us and more</div>"
    pages = [(i, f"http://h.example/{i}", f"{around}<p>Story {i} has its own {prose(i, 9)}.<div>(c) Example</div>") for i in range(5)]
    pages += [
        (10, None, None), (11, "http://h.example/x", ""), (12, "::", "just text &amp; more"),
        (13, "http://h.example/c", "<nav>a</nav><article class='post sidebar-left'><h1>A &lt;b&gt;</h1><p>one<br>two <b>three"
         "<div class='comments'><p>nice!</div><aside>x</aside><script>'</p>'</script><p>fo<i>ur</i></article>after"),
        (14, "http://g.example/", "<main><p>a <!-- no --> b<form>name</form></main><footer>f</footer>"),
        (14, "http://g.example/", "<main><p>a <!-- no --> b<form>name</form></main><footer>f</footer>"),
    ]
    found = Counter((r.page_id, r.text) for r in extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect())
    expected = Counter({(i, f"Story {i} has its own {prose(i, 9)}."): 1 for i in range(5)})
    expected.update({(10, ""): 1, (11, ""): 1, (12, "just text & more"): 1, (13, "A <b>\none two three\nfour"): 1, (14, "a b"): 2})
    assert found == expected
    assert extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div>Skip</div><div class='page has-sidebar'><article>The story</article><div class='comments'><article>nice</article></div></div>", "The story"),
        ("<form id='search-page'><main><p>The story</main></form>", "The story"),
        ("<div class='page has-sidebar'><p>The story</p><div class='site-footer'>(c)</div></div>", "The story"),
        ("<div class='sidebar-left'><p>The story</p><div class='site-footer'>(c)</div></div>", "The story"),
        ("<p>The whole story</p><div class='related'><article>Another</article></div><aside><article>An advert of some length</article></aside>", "The whole story"),
        ("<article><h2 id='related-work'>Related</h2><h2 id='search'>Search</h2><pre>x <span class='comment'># why</span></pre></article>", "Related\nSearch\nx # why"),
        ("<article>One<div class='related-posts'>Two</div><div class='share'>Three</div><div class='search-results'>Four</div></article>", "One\nFour"),
        ("<header><h1>Site</h1></header><article><header><nav>a</nav><div><h1>The <b>title</b></h1></div><p>By me</p></header>Text</article>", "The title\nText"),
        ("<nav>a</nav><footer>b</footer>", ""),
    ],
)
def test_names_rule_out_parts_of_a_page_but_not_its_article(html, text):
    page = Page(html)
    assert "\n".join(page.article or [t for t, out in page.others if not out]) == text


def test_deeply_nested_pages_take_time_in_proportion():
    began = time.process_time()
    assert Page("<div>" * 100_000 + "deep" + "</b></div>" * 100_000).others == [("deep", False)]
    assert time.process_time() - began < 20


def test_other_pages_tell_a_pages_own_article_element(spark):
    """Made-up pages with cards of other stories, which are article elements too."""
    card = "<article><h3>Another story</h3><p>Read here why all of the pages show this very card</p></article>"
    passage = "This passage of ten words or so stands in every article"
    copied = f"The same report stands on three pages of this host. {prose(1, 20)}"
    pages, expected = [], {}
    for i in range(4):
        own = f"Story {i} {prose(i, 30)}"
        pages += [(i, f"<article><p>{own}</p><p>{passage}</p></article><div>{card}</div>"), (10 + i, f"{card}<div><p>{own} too</p></div>")]
        expected |= {i: f"{own}\n{passage}", 10 + i: f"{own} too"}
    for i in range(20, 23):
        pages.append((i, f"<article><p>{copied}</p></article><div>Copy {i}</div>"))
        expected[i] = copied
    rows = [(i, f"http://h.example/{i}", html) for i, html in pages]
    found = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == expected


@pytest.mark.parametrize("shards", [1, 5])
def test_shared_runs_of_a_host_equal_brute_force(spark, shards):
    """Pages without markup, made up of lines that one, two, three or all pages of a host share."""
    draw = random.Random(4)
    lines = [" ".join(draw.choices("abcdefgh", k=draw.choice([2, 5, 9, 20]))) for _ in range(25)]
    pages = [(i, f"http://{'xy'[i % 2]}.example/{i}", [*draw.sample(lines, 6), f"only page {i} has this line"]) for i in range(24)]
    pages.append((24, "http://z.example/", lines[:5]))

    def runs_of(page):
        tokens = [None] * 7 + " \n ".join(page).split(" ") + [None] * 7
        return [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]

    expected = {}
    for i, url, page in pages:
        counts = Counter(x for _, u, p in pages if u[:9] == url[:9] for x in set(runs_of(p)))
        own, at, kept = [counts[x] >= 3 for x in runs_of(page)], 0, []
        for line in page:
            size = line.count(" ") + 1
            if not all(any(own[j : j + 8]) for j in range(at, at + size)):
                kept.append(line)
            at += size + 1
        expected[i] = "\n".join(kept or page)
    assert any(len(expected[i]) < len("\n".join(p)) for i, _, p in pages)
    rows = [(i, url, "".join(f"<p>{x}</p>" for x in page)) for i, url, page in pages]
    found = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(shards))
    assert {r.page_id: r.text for r in found.collect()} == expected
