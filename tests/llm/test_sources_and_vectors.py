"""Source divergence, approximate neighbours and clusters against plain Python.

All texts and vectors here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm.clusters import assign, cluster_vectors, embedding_clusters_job, loosening, reassign, squared
from ledgerline.llm.divergence import share, source_divergence_job, source_divergences
from ledgerline.llm.neighbours import Tree, nearest_found, similar_embeddings_job

TEXTS = "doc_id long, text string, lang string, source string, rank int, term string"


def plain_divergences(rows, least_docs=10, top=10):
    """The same figures by the definition, with Python's unbounded whole numbers."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))

        def f(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(found, 1)}
    return out


def returned(df):
    found = [(r.lang, r.source, r.part, r["item"], r.value, r["rank"]) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def made_up_texts():
    draw = random.Random(5)
    vocabulary = ["Casa", "casa", "ÉTÉ", "été", "漢字", "don't", "x1y", "a_b", "Zoë", "the", "of", "\x00nul", "😀"]
    rows = [(" ".join(draw.choices(vocabulary, k=draw.randint(0, 12))), draw.choice(["es", "fr", None]), draw.choice(["a", "B", "é", None]))
            for _ in range(300)]
    return rows + [(None, "es", "only nulls"), ("", "xx", "alone"), ("rare words", "yy", "s"), ("rare words", "yy", "t"), ("of " * 40000, "fr", "a")]


def test_divergences_equal_the_definition(spark):
    rows = made_up_texts()
    df = spark.createDataFrame([(i, *r, 7, "clash") for i, r in enumerate(rows)], TEXTS)
    assert returned(source_divergences(df)) == plain_divergences(rows)


def test_divergences_do_not_depend_on_shards_and_blocks(spark, monkeypatch):
    rows = made_up_texts()
    monkeypatch.setattr("ledgerline.llm.divergence.CELLS", 9)
    monkeypatch.setattr("ledgerline.llm.divergence.PAIRS", 5)
    df = spark.createDataFrame([(i, *r, 7, "clash") for i, r in enumerate(rows)], TEXTS)
    assert returned(source_divergences(df)) == plain_divergences(rows)


def test_divergences_of_no_texts(spark):
    assert source_divergences(spark.createDataFrame([], TEXTS)).collect() == []


def test_divergences_of_the_documents(spark, data_root):
    root = f"{data_root}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("text", "lang", "source").collect()
    assert returned(source_divergence_job(spark, root)) == plain_divergences([tuple(r) for r in docs])


def test_shares_are_exact():
    counts, totals = np.array([2, 10**15 - 7, 123456789012345]), np.array([3, 10**15, 987654321098765])
    assert share(counts, totals).tolist() == [10**9 * a // b for a, b in zip(counts.tolist(), totals.tolist(), strict=True)]


def plain_neighbours(ids, vectors, queries, k):
    vectors = np.asarray(vectors, np.float64)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    out = {}
    for q in queries:
        score = np.round(units @ units[ids.index(q)], 12)
        out[q] = [ids[i] for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
    return out


def neighbours(df):
    out = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out[r.query_id].append(r.vec_id)
        assert r["rank"] == len(out[r.query_id])
    return dict(out)


def test_factor_one_finds_the_exact_neighbours(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 6)).astype(np.float32)
    vectors[100:160] = vectors[100]  # copies tie
    vectors[200] = 2 * vectors[100]
    df = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(vectors)], "vec_id long, vector array<float>, rank string")
    asked = list(range(0, 3000, 50))
    found = neighbours(nearest_found(df, df.filter("vec_id % 50 = 0"), factor=1.0))
    assert found == plain_neighbours(list(range(3000)), vectors, asked, 5)


def test_pruned_search_reaches_the_recall_it_promises(spark, data_root):
    root = f"{data_root}/sf0.1"
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").filter("embedding IS NOT NULL").collect()
    ids = [r[0] for r in rows]
    exact = plain_neighbours(ids, [r[1] for r in rows], [i for i in ids if i % 50 == 0], 5)
    found = neighbours(similar_embeddings_job(spark, root))
    assert found.keys() == exact.keys() and all(len(x) == 5 for x in found.values())
    assert sum(len({*found[q]} & {*exact[q]}) for q in exact) >= 0.9 * 5 * len(exact)


def test_trees_prune_clustered_vectors():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(64, 16))
    points = centres[draw.integers(64, size=20000)] + draw.normal(size=(20000, 16)) * 0.02
    points /= np.linalg.norm(points, axis=1)[:, None]
    tree = Tree(points)
    exact = np.sort(np.argsort(-(points[:50] @ points.T), axis=1)[:, :5])
    assert (np.sort(tree.search(points[:50], 5, 1.0)) == exact).all()


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [nan, 1.0]), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [inf, 1.0]), (None, [1.0, 1.0]),
            (6, [2.0]), (7, [0.0, 3.0]), (7, [0.0, 3.0]), (8, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = nearest_found(df, df, k=5).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == {
        (0, 1, 6, 1.0), (0, 2, 7, 0.0), (6, 1, 0, 1.0), (6, 2, 7, 0.0), (7, 1, 0, 0.0), (7, 2, 6, 0.0)
    }
    none = df.filter("false")
    assert nearest_found(none, none).collect() == [] and nearest_found(df, none).collect() == []


def plain_clusters(rows, k=16, rounds=3, seed=1):
    """Every vector compared with every centroid in every round."""
    ids, vectors = [r[0] for r in rows], np.array([r[1] for r in rows], np.int64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())
    centroids = vectors[order[:k]]

    def nearest():
        far = ((vectors[:, None] - centroids) ** 2).sum(2)
        return far.argmin(1), far.min(1)

    for _ in range(rounds):
        cluster, _ = nearest()
        centroids = np.array([vectors[cluster == j].sum(0) // (cluster == j).sum() if (cluster == j).any() else c for j, c in enumerate(centroids)])
    cluster, least = nearest()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return {(i, int(c), int(d), int(least[cluster == c].sum()), int(least.sum()), digest[c]) for i, c, d in zip(ids, cluster, least, strict=True)}


def test_clusters_equal_full_comparison(spark, data_root):
    root = f"{data_root}/sf0.1"
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()
    whole = [(r[0], np.floor(64 * np.array(r[1], np.float64)).astype(int)) for r in rows if r[1] and len(r[1]) == 64]
    assert {tuple(r) for r in embedding_clusters_job(spark, root).collect()} == plain_clusters(whole)


def test_clusters_with_ties_and_odd_vectors(spark):
    draw = random.Random(4)
    good = [(i, [draw.randint(-2, 2) for _ in range(3)]) for i in range(400)]
    odd = [(900, None), (901, [1, 2]), (902, [1, None, 2]), (903, []), (904, [1, 2, 3, 4])]
    schema = "vec_id long, vector array<long>"
    df = spark.createDataFrame(good + odd, schema)
    assert {tuple(r) for r in cluster_vectors(df, 3).collect()} == plain_clusters(good)
    assert {tuple(r) for r in cluster_vectors(df.filter("vec_id < 5"), 3).collect()} == plain_clusters(good[:5])
    assert cluster_vectors(df.filter("vec_id >= 900"), 3).collect() == []
    repeated = spark.createDataFrame([(1, [1, 2, 3])] * 3 + [(None, [5, 5, 5])], schema)
    assert sorted((r.vec_id or 0, r.distance) for r in cluster_vectors(repeated, 3).collect()) == [(0, 0), (1, 0), (1, 0), (1, 0)]


def test_bounds_settle_vectors_and_never_a_wrong_one():
    draw = np.random.default_rng(6)
    centres = draw.integers(-500, 500, size=(16, 8))
    vectors = centres[draw.integers(16, size=5000)] + draw.integers(-60, 60, size=(5000, 8))
    cluster, least, bound = assign(vectors, centres)
    radius = np.sqrt([least[cluster == j].max() for j in range(16)])
    moved = centres + draw.integers(-40, 40, size=centres.shape)
    cost = loosening(centres, moved, radius)
    assert (cost <= np.sqrt(((moved - centres) ** 2).sum(1)).max() * 1.001).all()
    far = np.sqrt(squared(vectors, moved).astype(float))
    far[np.arange(len(vectors)), cluster] = np.inf
    assert (bound - cost[cluster] <= far.min(1)).all()
    now, distance, _, open_ = reassign(vectors, moved, cluster, bound - cost[cluster])
    exact, exact_distance, _ = assign(vectors, moved)
    assert (now == exact).all() and (distance == exact_distance).all()
    assert open_.mean() < 0.5


def test_distances_refuse_to_overflow():
    big = np.array([[1 << 27, -(1 << 27)]])
    assert squared(big, -big).tolist() == [[2 << 56]]
    with pytest.raises(ValueError, match="too large"):
        squared(big << 10, big)
