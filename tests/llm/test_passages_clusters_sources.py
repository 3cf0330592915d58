"""Repeated passages, vector clusters and source divergence against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tradeflow.llm import repeated_passages
from tradeflow.llm.centroids import approach, cluster_vectors
from tradeflow.llm.repeated_passages import remove_repeats
from tradeflow.llm.source_divergence import source_divergence


def plain_removal(rows, window=13):
    """Each row's words, how many go and which stay, by looking every window up."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    ids = [math.inf if i is None else i for i, _ in rows]
    first = {}
    for i, found in zip(ids, words):
        for at in range(len(found) - window + 1):
            run = tuple(found[at : at + window])
            first[run] = min(first.get(run, math.inf), i)
    out = []
    for (doc, _), i, found in zip(rows, ids, words):
        gone = set()
        for at in range(len(found) - window + 1):
            if first[tuple(found[at : at + window])] < i:
                gone.update(range(at, at + window))
        out.append((doc, len(found), len(gone), " ".join(w for at, w in enumerate(found) if at not in gone)))
    return out


def shared_texts(count: int, seed: int = 3):
    """Texts over few words, with passages of 10 to 40 words copied to any offset."""
    rng = random.Random(seed)
    word = lambda: f"{rng.choice(['a', 'Be', 'é', '中', 'x,'])}{rng.randint(0, 300)}"
    passages = [[word() for _ in range(rng.randint(10, 40))] for _ in range(12)]
    rows = []
    for i in range(count):
        words = [word() for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 8)
            at = rng.randint(0, len(words))
            words[at:at] = passage[cut:]
        rows.append((rng.randint(0, count), rng.choice([" ", "  ", "\n", "\t"]).join(words)))
    return rows


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks of a few texts and many buckets, so that the tests' rows meet across them."""
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 20_000)


@pytest.mark.parametrize("window", [7, 13, 20])
def test_repeats_equal_a_look_at_every_window(spark, small_blocks, window):
    odd = [(None, "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"), (5, None), (6, ""), (7, " \n ")]
    odd += [(8, odd[0][1]), (8, odd[0][1]), (None, odd[0][1] + " fifteen"), (9, "again and " * 40), (10, "again and " * 3000)]
    rows = shared_texts(400) + odd
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n_words int, block string").repartition(5)
    got = remove_repeats(docs, window)
    assert got.columns == ["doc_id", "text", "block", "n_words", "n_removed"]
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got.collect()) == Counter(plain_removal(rows, window))


def test_no_documents_have_no_repeats(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(docs).collect() == []
    with pytest.raises(ValueError):
        remove_repeats(docs, window=5)


def plain_clusters(rows, count, rounds, size, scale=256):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:count]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centres)), key=lambda c: (apart(v, centres[c]), c))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)].append(v)
        for c, found in members.items():
            centres[c] = [sum(column) // len(found) for column in zip(*found)]
    out = [(i, nearest(v), apart(v, centres[nearest(v)])) for i, v in kept]
    inertia = Counter()
    for _, c, d in out:
        inertia[c] += d
    digest = lambda c: hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()
    return [(i, c, d, inertia[c], sum(inertia.values()), digest(c)) for i, c, d in out]


@pytest.mark.parametrize("count,far", [(7, 1.0), (1, 1.0), (12, 3e5)])
def test_clusters_equal_plain_rounds(spark, count, far):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 4))
    rows = [(i, (far * (centres[i % 6] + 0.4 * rng.normal(size=4))).tolist()) for i in range(600)]
    rows += [rows[3], rows[3], (3, rows[4][1]), (700, None), (701, []), (702, [1.0, 2.0]), (703, [1.0, None, 0.0, 0.0]), (704, [math.nan, 0.0, 0.0, 0.0]), (705, [math.inf, 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(3)
    got = cluster_vectors(vectors, clusters=count, rounds=4, dimensions=4)
    assert Counter(tuple(r) for r in got.collect()) == Counter(plain_clusters(rows, count, 4, 4))


def test_clusters_of_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.distance) for r in cluster_vectors(vectors, dimensions=2).collect()} == {(1, 0), (2, 0)}
    assert cluster_vectors(vectors.where("false"), dimensions=2).collect() == []


def test_no_vector_gets_nearer_than_its_cluster_allows():
    rng = np.random.default_rng(1)
    old = rng.normal(size=(9, 3)) * 10
    new = old + rng.normal(size=(9, 3)) * rng.choice([0, 0.1, 4], size=(9, 1))
    radius = rng.uniform(0, 6, size=9)
    allowed = approach(old, new, radius)
    for i in range(9):
        way = rng.normal(size=(20_000, 3))
        points = old[i] + way / np.linalg.norm(way, axis=1)[:, None] * radius[i] * rng.uniform(0, 1, size=(20_000, 1))
        for j in set(range(9)) - {i}:
            gain = np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)
            assert gain.max() <= allowed[i] + 1e-9
    assert allowed.sum() < np.linalg.norm(new - old, axis=1).max() * 9


def plain_divergence(rows, least, top):
    counts, docs, groups = Counter(), Counter(), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts.update((lang, source, t) for t in terms)
        docs.update((lang, t) for t in set(terms))
    out = []
    for lang, sources in groups.items():
        terms = [t for (l, t), n in docs.items() if l == lang and n >= least]
        size = {s: sum(counts[lang, s, t] for t in terms) for s in sources}
        share = lambda count, total: 1 + 10**9 * (count + 5) // (total + 5 * len(terms))
        p = {s: {t: share(counts[lang, s, t], size[s]) for t in terms} for s in sources}
        q = {t: share(sum(counts[lang, s, t] for s in sources), sum(size.values())) for t in terms}
        for s in sources:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in terms), o) for o in sources if o != s]
            typical = [(p[s][t] - q[t], t) for t in terms if counts[lang, s, t] and p[s][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", typical, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return out


@pytest.mark.parametrize("cells", [1 << 21, 40])
def test_divergence_equals_plain_counts(spark, monkeypatch, cells):
    monkeypatch.setattr("tradeflow.llm.source_divergence.SHARD_CELLS", cells)
    rng = random.Random(2)
    pool = ["The", "the", "été", "ÉTÉ", "中文", "x1y", "don't", "A", "😀", "\x7f", "über", "b\x00c", "\xa0", "zeta"]
    rows = [(" ".join(rng.choices(pool, k=rng.randint(0, 12))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None])) for _ in range(300)]
    rows += [("", "fr", "alone"), (None, "es", "s1"), ("rare words", "es", "s2"), (None, None, "s9"), ("the " * 20_000, "en", "s1")]
    docs = spark.createDataFrame([(*r, 1, "y") for r in rows], "text string, lang string, source string, n int, term string").repartition(4)
    got = source_divergence(docs, least_docs=20, top=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(tuple(r) for r in got.collect()) == Counter(plain_divergence(rows, 20, 4))
    assert source_divergence(docs.where("false")).collect() == []
