"""Extra columns with the operators' own names, the whole pipeline, disclosure against plain counts, and hot fingerprints; all rows are made up."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradeflow.llm import near_copies, personal_data, site_quality
from tradeflow.session import checkpoint_root

EXTRA = {"n": "5", "good": "'g'", "strength": "1.5D", "overall": "true", "host_rate": "7", "spans": "'own'", "score": "0.25D", "_row": "1L", "c1": "'c'"}


def with_extra(df):
    return df.withColumns({c: F.expr(v) for c, v in EXTRA.items()})


def corpus(spark, size: int = 240):
    """Documents and labels; one word makes a text toxic, shouting makes it bad, every tenth text is a copy."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
    rows, labels = [], []
    for i in range(size):
        text = " ".join(" ".join(word() for _ in range(9)) + "." for _ in range(6))
        text = f"{text} you blargh {word()}." if i % 8 == 0 else text
        text = text.upper().replace(" ", "!! ") if i % 5 == 0 else text
        text = rows[1][1] if i % 10 == 9 else text
        rows.append((i, text, ["en", "de"][i % 2], f"s{i % 3}", len(text)))
        labels.append((i, int(i % 5 != 0), int(i % 8 == 0)))
    docs = spark.createDataFrame([*rows, (size, None, None, None, None), (size + 1, "", "en", "s1", 0)], "doc_id long, text string, lang string, source string, n_chars long")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_every_stage_keeps_columns_of_any_name(spark, work_dir):
    docs, labels = corpus(spark)
    labels.write.parquet(f"{work_dir}/labels.parquet")
    docs = with_extra(docs)
    want = docs.select(*EXTRA).first()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, work_dir)
        assert docs.columns == [*docs.columns[:5], *EXTRA] and before > docs.count() - (name == "personal data") > 100
        assert docs.select(*EXTRA).distinct().collect() == [want], name


def test_whole_pipeline(spark, work_dir):
    docs, labels = corpus(spark)
    for folder, rows in (("some", docs), ("none", docs.where("false"))):
        rows.write.parquet(f"{work_dir}/{folder}/documents.parquet")
        labels.write.parquet(f"{work_dir}/{folder}/labels.parquet")
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    packed = corpus_pipeline.run(spark, f"{work_dir}/some")
    assert packed.count() > 0
    assert [name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before] == ["packing"]
    assert corpus_pipeline.run(spark, f"{work_dir}/none").collect() == []


def test_site_quality_with_clashing_columns(spark):
    docs, labels = corpus(spark, 60)
    got = site_quality.score(with_extra(docs), site_quality.fit(docs, labels))
    assert got.columns[-3:] == ["text_score", "site_rate", "quality_score"]
    assert got.select(*EXTRA).distinct().count() == 1 and got.count() == docs.count()


def spans_of(spark, texts):
    found = personal_data.entity_spans(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    return {r.text[s.start : s.end].lower() for r in found for s in r.spans if s.kind == "term"}


def test_a_word_beside_a_frequent_address_now_and_then_tells_nothing(spark):
    rng = random.Random(1)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    near = [f"{words(30)} harbour zz@mail.example {words(30)}" for _ in range(5)]
    texts = near + [f"{words(30)} zz@mail.example {words(30)}" for _ in range(95)] + [f"{words(30)} harbour {words(30)}" for _ in range(5)]
    assert spans_of(spark, texts + [words(40) for _ in range(895)]) == set()


def test_disclosure_equals_plain_counts(spark):
    rng = random.Random(6)
    filler = lambda n: " ".join("".join(rng.choices("abcdefghijkl", k=7)) for _ in range(n))
    names, texts = [f"name{chr(97 + i)}x".replace("name", "nom") for i in range(12)], []
    for i in range(600):
        entity, name = f"p{rng.randint(0, 5)}@mail.example", rng.choice(names)
        # The first names favour one address each, the others stand anywhere.
        own = f"p{names.index(name)}@mail.example" if names.index(name) < 6 and rng.random() < 0.97 else entity
        texts.append(f"{filler(30)} {name} {own} {filler(30)}" if i % 3 else f"{filler(30)} {rng.choice(names[6:])} {filler(30)}")
    with_entity, with_term, both = defaultdict(int), defaultdict(int), defaultdict(int)
    for text in texts:
        words = re.findall(r"[a-z]{3,}", text)
        for name in names:
            with_term[name] += name in words
        for entity in set(re.findall(r"p[0-9]@mail\.example", text)):
            with_entity[entity] += 1
            before = text[: text.index(entity)].split()[-personal_data.NEAR :]
            for name in set(before) & set(names):
                both[entity, name] += 1
    share = lambda e, t, n: math.log(n * len(texts) / (with_entity[e] * with_term[t])) / -math.log(with_entity[e] / len(texts))
    shares = {(e, t): share(e, t, n) for (e, t), n in both.items() if n >= personal_data.CONTEXTS}
    want = {t for (_, t), s in shares.items() if s >= personal_data.DISCLOSED}
    assert 0 < len(want) < len(names) and min(abs(s - personal_data.DISCLOSED) for s in shares.values()) > 1e-6
    assert spans_of(spark, texts) == want


@pytest.mark.parametrize("shared_half", [0, 1])
def test_fingerprints_that_share_a_half(monkeypatch, shared_half):
    rng = np.random.default_rng(7)
    other = np.unique(np.concatenate([rng.integers(0, 2**32, 300), rng.integers(0, 2**9, 300) << 11]).astype(np.uint64))
    marks = np.sort(other << np.uint64(32) | np.uint64(77) if shared_half == 0 else other | np.uint64(77 << 32))
    values = np.full(len(marks), 77 | shared_half << 32)
    narrow = near_copies._links_of(values, marks, 3)
    monkeypatch.setattr(near_copies, "WIDE_RUN", 10)
    wide = near_copies._links_of(values, marks, 3)
    assert len(narrow[0]) > 100 and all(np.array_equal(a, b) for a, b in zip(narrow, wide))


def test_a_hot_half_takes_time_in_proportion():
    rng = np.random.default_rng(8)

    def seconds(size: int) -> float:
        marks = np.unique(rng.integers(0, 2**32, size).astype(np.uint64)) << np.uint64(32)
        begin = time.process_time()
        near_copies._links_of(np.zeros(len(marks), np.int64), marks, 3)
        return time.process_time() - begin

    seconds(20_000)
    assert seconds(80_000) < 10 * seconds(20_000) + 1
