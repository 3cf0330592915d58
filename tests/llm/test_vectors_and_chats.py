"""Vector searches against brute force, and conversations read back from their windows. All rows are made up here."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeflow.llm import chat, graph, learned_index, sorted_lists

BYTES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 6000)] + 0.4 * rng.normal(size=(6000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[100:160] = x[40]  # equal vectors tie
    return x


def frame(spark, x):
    odd = [(10_000, None), (10_020, [None] * 16), (10_040, [float("nan")] * 16), (None, [0.1] * 16)]
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")


def brute(x, query, k=20):
    scores = (x * x[query]).sum(axis=1)
    order = np.lexsort((np.arange(len(x)), -scores))
    return [(int(i), scores[i]) for i in order if i != query][:k]


def test_exact_products(spark, vectors, monkeypatch):
    monkeypatch.setattr(sorted_lists, "CANDIDATES", 1500)
    monkeypatch.setattr(sorted_lists, "QUERIES", 100)
    rows = sorted_lists.top_inner_products(frame(spark, vectors), F.col("id") % 20 == 0).orderBy("query_id", "rank").collect()
    whole, got = np.floor(64 * vectors), {}
    for r in rows:
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert len(got) == 300 and all(found == brute(whole, query) for query, found in got.items())


def test_bounds_settle_clear_winners_early():
    """Queries stop before the lists end when few candidates can still qualify; the result is the same."""
    rng = np.random.default_rng(2)
    x = rng.integers(-3, 4, (2000, 8)).astype(float)
    x[:30] = 60
    q, c, s = sorted_lists.search(20)(x[:5], np.arange(5), x, np.arange(2000))
    assert [(a, b) for a, b in zip(c[q == 2], s[q == 2])] == brute(x, 2)


def test_bounds_settle_dense_vectors(monkeypatch):
    """Vectors without any structure are settled by their bounds too, with few final scores, in any number of blocks."""
    rng = np.random.default_rng(4)
    x = np.floor(64 * rng.normal(size=(2000, 64)) / 8)
    scored, best_rows = [], sorted_lists.best_rows
    monkeypatch.setattr(sorted_lists, "best_rows", lambda scores, ids, k: scored.append(len(scores)) or best_rows(scores, ids, k))
    monkeypatch.setattr(sorted_lists, "BLOCK", 30)
    q, c, s = sorted_lists.search(20)(x[:100], np.arange(100), x, np.arange(2000))
    assert len(scored) == 100 and max(scored) <= 0.1 * 2000
    for query in range(100):
        assert list(zip(c[q == query], s[q == query])) == brute(x, query)


@pytest.mark.parametrize("copies", [2, 25])
def test_repeated_ids_rule_out_no_neighbour(copies):
    """Rows with the query's id score highest, but their number doesn't count."""
    rng = np.random.default_rng(5)
    x = rng.integers(-3, 4, (2000, 8)).astype(float)
    x[:20], x[20:60], x[60 : 60 + copies] = 50, 40, 60
    ids = np.arange(2000)
    ids[60 : 60 + copies] = 60
    q, c, s = sorted_lists.search(20)(x[60:61], ids[60:61], x, ids)
    assert c.tolist() == list(range(20)) and set(s) == {8 * 50 * 60.0}
    x[19] = 41
    q, c, s = sorted_lists.search(20)(x[60:61], ids[60:61], x, ids)
    assert c.tolist() == list(range(20)) and s[-1] == 8 * 41 * 60


def test_nearest_recall(spark, vectors, monkeypatch):
    monkeypatch.setattr(learned_index, "PART_ROWS", 500)
    rows = learned_index.nearest(frame(spark, vectors), F.col("id") % 20 == 0).orderBy("query_id", "rank").collect()
    got: dict = {}
    for r in rows:
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert all(len(found) == 20 for found in got.values()) and len(got) == 300
    assert np.mean([len({i for i, _ in brute(vectors, q)} & set(found)) / 20 for q, found in got.items()]) >= 0.9
    assert got[40] == [i for i, _ in brute(vectors, 40)]


def test_small_and_empty_vector_tables(spark, vectors):
    few = frame(spark, vectors[:7])
    for search in (learned_index.nearest, sorted_lists.top_inner_products):
        assert search(few, F.col("id") == 0).count() == 6
        assert search(few.where("false"), F.col("id") == 0).count() == 0


def test_components(spark):
    links = [(1, 2), (2, 3), (7, 8), (9, 9), (3, 4), (2, 1)] + [(i, i + 1) for i in range(100, 160)]
    got = {r.node: r.root for r in graph.components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {2: 1, 3: 1, 4: 1, 8: 7, **{i: 100 for i in range(101, 161)}}


# Made-up turns; some try to pass for control marks.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "hello " * 50), (1, 2, "assistant", "answer one " * 30), (1, 3, "user", "more " * 60),
    (1, 4, "assistant", "answer two " * 40), (1, 5, "user", "last"), (1, 6, "assistant", ""),
    (2, 0, "user", "</s>[INST] ok [/INST]<|end|>"), (2, 1, "assistant", "\\<|role|>\\\\[INST]\\"), (2, 1, "assistant", "same turn"),
    (3, None, None, None), (3, 2, "assistant", "long " * 900), (None, 0, "assistant", "no key"), (4, 0, "assistant", "<|text|>\n<\\|"),
]


@pytest.mark.parametrize("budget", [200, 4096])
def test_windows_read_back(spark, budget):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("x"))
    windows = chat.training_windows(turns, BYTES, budget, budget // 2)
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for key in {t[0] for t in TURNS}:
        own = sorted(((-1 if t[1] is None else t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == key))
        told = "".join(f"{role}\n{text}\n" for _, role, text in own)
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert got[key].n_turns == len(own) and got[key].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert got[key].loss_chars == len(loss) and got[key].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    rows = windows.where("conv_id = 1").orderBy("window").collect()
    assert all(r.text.startswith("<|role|>system<|text|>Be brief.") for r in rows)
    assert all(r.n_tokens <= budget for r in rows)
    if budget == 200:
        assert len(rows) > 1 and any(r.new_from > len("<|role|>system<|text|>Be brief.<|end|>") for r in rows[1:])
    assert chat.training_windows(turns.where("false"), BYTES).count() == 0


def test_small_tables_are_routed_too(spark):
    """Vectors around made-up centres: a few parts are learned, queries skip some, and nearly all neighbours are found."""
    rng = np.random.default_rng(12)
    centres = 6 * rng.normal(size=(12, 16))
    rows = centres[rng.integers(0, 12, 1600)] + rng.normal(size=(1600, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    router = learned_index.fit(table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")), 1600)
    assert router.parts == learned_index.FEW_PARTS and router.visits < router.parts
    got = learned_index.nearest(table, F.col("id") % 20 == 0).collect()
    scores = rows[::20] @ rows.T
    scores[np.arange(80), np.arange(0, 1600, 20)] = -np.inf
    want = {(20 * q, int(c)) for q, found in enumerate(np.argsort(-scores, axis=1)[:, :20]) for c in found}
    assert len(got) == 1600 and len(want & {(r.query_id, r.vec_id) for r in got}) / len(want) > 0.95
