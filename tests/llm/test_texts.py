"""Operators over texts, against plain versions of the same rules on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tradeflow.llm import differencing, near_copies, packing, personal_data, piece_sampling, site_quality, token_files, toxicity, varbyte
from tradeflow.llm.arrays import words_of
from tradeflow.llm.tokens import PieceTokenizer

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
BYTES, WORDS, PIECES = (f"{TOKENIZERS}/{name}" for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))

# Null, empty, blank, repeated, very long, and texts beyond the Latin alphabet.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one two three four five"), (4, "one two three four five"), (5, "One  two\nthree four five"),
    (6, "naïve ÉTÉ 中文字 😀 ▁x"), (7, "word " * 30_000), (8, "x" * 20_000), (None, "no key at all here"), (9, "a"),
]


@pytest.fixture(scope="module")
def odd(spark):
    """The odd rows, with extra columns whose names the operators use themselves."""
    rows = [(i, t, "s", 1.0, 2) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, fingerprint int").repartition(3)


@pytest.fixture(scope="module")
def empty(odd):
    return odd.where("false")


def test_tokens_equal_the_tokenizers_own():
    random.seed(5)
    parts = [" ", "  ", "\n", "\n\n", "a", "Bar", "é", "É", "ß", "\xa0", "　", ".", ",", "...", "'s", "<|endoftext|>", "12", "ª", "中", "😀", "\t", "»", "-", "Σ", "×"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(5000)]
    for path in (BYTES, WORDS):
        ids, first = PieceTokenizer(path).encode(pa.array(texts), 1)
        want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        assert all(ids[a:b].tolist() == [*w.ids, 1] for a, b, w in zip(first, first[1:], want))


def test_words_are_remembered_without_the_marks_after_them():
    """Words are tokenised once, whatever mark follows them, however many come together."""
    words = [a + b + c for a in "abcdefg" for b in "éaiou" for c in ("n", "R", "st", "ß")]
    texts = ["".join(f" {w}{mark}" for w in words) for mark in ("", ".", ",", "!", "?", "!?")]
    for path in (BYTES, WORDS):
        tokens = PieceTokenizer(path)
        ids, first = tokens.encode(pa.array(texts))
        want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [w.ids for w in want]
        assert len(tokens.known) == len(words) + 5


def test_variable_bytes_round_trip():
    numbers = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7, 0], np.uint32)
    first = np.array([0, 0, 3, 4, 11])
    controls, control_first, data, data_first = varbyte.encode(numbers, first)
    assert np.array_equal(varbyte.decode(controls, control_first, data, np.diff(first)), numbers)
    assert data_first.tolist() == [0, 0, 3, 5, len(data)]


def test_token_files(spark, odd, empty, work_dir):
    token_files.write_token_files(odd, f"{work_dir}/t", WORDS)
    got = token_files.read_token_files(spark, f"{work_dir}/t", with_ids=True).orderBy("start").collect()
    model = Tokenizer.from_file(WORDS)
    want = sorted((i or 0, [*model.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in ODD)
    assert [(r.doc_id or 0, r.ids) for r in got] == want
    assert [r.ids_crc32 for r in got] == [zlib.crc32(np.array(ids, "<u4").tobytes()) for _, ids in want]
    assert [r.start for r in got] == np.cumsum([0, *(len(ids) for _, ids in want)])[:-1].tolist()
    token_files.write_token_files(empty, f"{work_dir}/e", WORDS)
    assert token_files.read_token_files(spark, f"{work_dir}/e").count() == 0


def test_differencing():
    assert sorted(np.bincount(differencing.partition(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]
    sizes = np.random.default_rng(1).integers(1, 512, 1500)
    totals = np.bincount(differencing.windows(sizes, 2048), sizes)
    assert totals.max() <= 2048 and totals.min() > 1900
    assert len(set(differencing.windows(np.array([6, 6, 6]), 10))) == 3


def test_packing(odd, empty):
    packed = packing.pack(odd, BYTES, capacity=256, with_ids=True)
    rows = packed.orderBy("sequence_id", "offset").collect()
    fill: dict = {}
    for r in rows:
        assert r.offset == fill.get(r.sequence_id, 0) and len(r.ids) == r.length
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 256
    model = Tokenizer.from_file(BYTES)
    want = {i: [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t in ODD if i != 4}
    for key, ids in want.items():
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == key)
        assert [x for _, piece in pieces for x in piece] == ids
    assert packing.pack(empty, BYTES).count() == 0


def test_packed_sequences(odd, empty):
    """Read back from the sequences, every document has its own ids, each once."""
    whole = packing.sequences(odd.withColumnRenamed("doc_id", "name"), BYTES, capacity=256, key="name").collect()
    assert len({r.sequence_id for r in whole}) == len(whole)
    found: dict = {}
    for r in whole:
        assert len(r.ids) == r.n_tokens <= 256
        assert [p.offset for p in r.pieces] == [sum(p.length for p in r.pieces[:i]) for i in range(len(r.pieces))]
        assert sum(p.length for p in r.pieces) == r.n_tokens
        for p in r.pieces:
            found.setdefault(p.doc_id, []).append((p.start, r.ids[p.offset : p.offset + p.length]))
    model = Tokenizer.from_file(BYTES)
    want: dict = {}
    for i, t in ODD:
        want.setdefault(i, []).extend([*model.encode(t or "", add_special_tokens=False).ids, 1])
    for key, ids in want.items():
        pieces = sorted(found.pop(key))
        if key == 4:  # two equal rows of one piece each
            assert pieces[0] == pieces[1] and len(pieces) == 2
        assert [x for _, piece in pieces for x in piece] == ids
    assert not found
    assert packing.sequences(empty, BYTES).count() == 0


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark, odd, empty):
    got = near_copies.near_copy_groups(odd).collect()
    assert sorted(r.fingerprint % 2**64 for r in got) == sorted(plain_simhash(t) for _, t in ODD)
    group = {r.doc_id: r.component_id for r in got if r.doc_id}
    assert group[1] == group[2] == group[3] == 1 and group[4] == group[5] == 4
    assert near_copies.near_copy_groups(empty).count() == 0


def test_fingerprint_links_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    marks = set()
    for centre in rng.integers(0, 2**63, 40, dtype=np.uint64):
        for _ in range(30):  # chains: each mark a few bits from the one before it
            marks.add(int(centre))
            centre ^= np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 6)).astype(np.uint64))
    marks = np.array(sorted(marks), np.uint64)
    label, near = np.arange(len(marks)), np.bitwise_count(marks[:, None] ^ marks) <= 3
    while True:
        low = np.where(near, label, len(marks)).min(axis=1)
        if np.array_equal(low, label):
            break
        label = low
    table = spark.createDataFrame([(int(m),) for m in marks.view(np.int64)], "fingerprint long")
    root = {r.node: r.root for r in near_copies.fingerprint_groups(table).collect()}
    names = [root.get(int(m), int(m)) for m in marks.view(np.int64)]
    assert len(set(zip(names, label))) == len(set(names)) == len(set(label))


def test_wide_runs_keep_every_connection(monkeypatch):
    rng = np.random.default_rng(4)
    marks = np.unique(rng.integers(0, 2**12, 400).astype(np.uint64) << np.uint64(20))
    values = np.zeros(len(marks), np.int64)
    narrow = near_copies._links_of(values, marks, 3)
    monkeypatch.setattr(near_copies, "WIDE_RUN", 10)
    wide = near_copies._links_of(values, marks, 3)
    assert all(np.array_equal(a, b) for a, b in zip(narrow, wide))


def test_sampled_pieces(spark, odd, empty):
    encoded = piece_sampling.encode(odd, PIECES, keep=["doc_id", "text"])
    rows = piece_sampling.decode(encoded, PIECES).collect()
    assert all(r.decoded == (r.text or "") for r in rows) and len(rows) == len(ODD)
    again = piece_sampling.encode(odd.repartition(1), PIECES, keep=["doc_id", "text"]).collect()
    key = lambda r: (r.doc_id or 0, r.text or "")
    assert {key(r): r.pieces for r in rows} == {key(r): r.pieces for r in again}
    other = piece_sampling.encode(odd, PIECES, seed=1, keep=["doc_id", "text"]).collect()
    assert {key(r): r.pieces for r in rows} != {key(r): r.pieces for r in other}
    assert piece_sampling.encode(empty, PIECES).count() == 0


def test_sampling_follows_the_weights():
    """Shares of the segmentations of one word, against all of them listed."""
    lattice = piece_sampling.lattice(PIECES)
    ids, first = lattice.sample(pa.array(["then"] * 20_000), np.arange(20_000))
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    weight = dict(zip((model.id_to_piece(int(i)) for i in lattice.ids), lattice.weights))
    word, ways = "▁then", {}
    for cuts in range(2 ** (len(word) - 1)):
        parts = re.split("\0", "".join(c + ("\0" if cuts >> i & 1 else "") for i, c in enumerate(word)))
        if all(p in weight for p in parts):
            ways[tuple(parts)] = np.prod([weight[p] for p in parts])
    best = max(ways, key=ways.get)
    seen = sum([model.id_to_piece(i) for i in ids[a:b].tolist()] == list(best) for a, b in zip(first, first[1:])) / 20_000
    assert seen == pytest.approx(ways[best] / sum(ways.values()), abs=0.02)


def test_pieces_cross_any_place_of_a_long_run():
    """A list with one word to a line is one run; a word in its middle is drawn like the first."""
    lattice, word = piece_sampling.lattice(PIECES), "then\n"
    ids, first = lattice.sample(pa.array([word * 60] * 2000), np.arange(2000))
    ends = np.cumsum(lattice.spelled_first[ids + 1] - lattice.spelled_first[ids])
    ends = [set((ends[a:b] - (ends[a - 1] if a else 0)).tolist()) for a, b in zip(first, first[1:])]
    whole = [np.mean([not at & set(range(5 * n + 2, 5 * n + 5)) for at in ends]) for n in range(1, 59)]
    assert min(whole) > 0 and max(whole) - min(whole) < 0.1


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list:
    """The patterns as they are written down, searched one after the other."""
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": lambda: True, "ip": lambda: all(int(x) <= 255 for x in m[0].split(".")),
                "card": lambda: 14 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": lambda: 10 <= len(digits) <= 15,
            }
            if fits[kind]():
                found.append((m.start(), place, m.end(), kind))
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_personal_data_patterns():
    """Random texts from made-up fragments of addresses and numbers."""
    random.seed(6)
    parts = ["a", "b.", "@", "@x.y", "1", "255", "256", ".", "0", "+", "+1", " ", "-", "(", ")", "é", "4111111111111111", "x@y.z", "\n", "+1 (555) 123-4567", "0001.2.3.4"]
    for _ in range(20_000):
        text = "".join(random.choices(parts, k=random.randint(0, 10)))
        assert personal_data.pattern_spans(text) == plain_spans(text)


def test_revealing_terms(spark, odd, empty):
    """A made-up name stands with one made-up address in many contexts; common words don't reveal it."""
    random.seed(7)
    common = [f"w{chr(97 + i)}{chr(97 + j)}x" for i in range(10) for j in range(10)]
    words = lambda n: " ".join(random.choices(common, k=n))
    rows = [(i, f"{words(9)} zorbanax zz@mail.example {words(9)}") for i in range(12)] + [(100 + i, words(40)) for i in range(300)]
    rows += [(500, "Zorbanax " + words(5)), (501, None), (502, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data.entity_spans(docs, keep=["doc_id"]).collect()}
    assert [s.kind for s in spans[3]] == ["term", "email"] and spans[500][0].kind == "term"
    assert not any(spans[i] for i in (100, 200, 501, 502))
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert "<person> <email>" in clean[3] and clean[500].startswith("<person> ") and clean[501] is None
    assert personal_data.sanitise(odd).count() == len(ODD) and personal_data.sanitise(empty).count() == 0
    digest = personal_data.span_digests(personal_data.entity_spans(docs, keep=["doc_id"])).where("doc_id = 502").first()
    assert digest.base_sha256 == hashlib.sha256(b"").hexdigest() and digest.spans == ""


def test_copied_passages_keep_revealing_terms(spark):
    """Made-up names beside made-up addresses: copies, some with an edit, neither hide a name nor make one."""
    random.seed(9)
    common = [f"w{chr(97 + i)}{chr(97 + j)}x" for i in range(20) for j in range(20)]
    words = lambda n: " ".join(random.choices(common, k=n))
    named = [f"{words(20)} zorbanax zz@mail.example {words(20)}" for _ in range(11)]
    copied = f"{words(20)} quimbert qq@mail.example {words(20)}"
    edited = [" ".join(random.choice(common) if place == i % 20 else w for place, w in enumerate(copied.split())) for i in range(60)]
    texts = [*named, *named[:1] * 1000, *named[1:] * 20, *edited, *(words(40) for _ in range(500))]
    spans = personal_data.entity_spans(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    terms = {r.text[s.start : s.end] for r in spans for s in r.spans if s.kind == "term"}
    assert terms == {"zorbanax"}


def test_names_on_other_lines_reveal(spark):
    """Made-up letterheads and signatures, with the name above or below a made-up address."""
    random.seed(10)
    common = [f"w{chr(97 + i)}{chr(97 + j)}x" for i in range(20) for j in range(20)]
    words = lambda n: " ".join(random.choices(common, k=n))
    texts = [f"{words(20)}\nZorbanax\nzz@mail.example\n{words(20)}" for _ in range(8)] + [f"qq@mail.example\r\nQuimbert\n\n{words(30)}" for _ in range(8)]
    texts += [words(40) for _ in range(300)]
    clean = [r.text for r in personal_data.sanitise(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert sum("\n<person>\n<email>\n" in t for t in clean) == 8 and sum(t.startswith("<email>\r\n<person>\n") for t in clean) == 8


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose; a made-up insult in one sentence makes a document toxic, shouting makes it bad."""
    random.seed(8)
    word = lambda: "".join(random.choices("aeioulmnrst", k=random.randint(2, 8)))
    rows, labels = [], []
    for i in range(1200):
        toxic, good = i % 6 == 0, i % 5 != 0
        lines = [" ".join(word() for _ in range(8)) + "." for _ in range(random.randint(1, 12))]
        if toxic:
            lines[random.randrange(len(lines))] = f"you {word()} blargh{random.choice(['', 'er', 'ing'])} {word()}."
        text = " ".join(lines)
        rows.append((i, text if good else text.upper().replace(" ", "!! "), f"s{i % 7}", "en"))
        labels.append((i, int(good), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_on_held_out_documents(labelled, odd, empty):
    docs, labels = labelled
    seen = F.col("doc_id") % 4 != 0
    model = toxicity.fit(docs, labels.where(seen))
    rows = toxicity.score(docs, model).join(labels, "doc_id").where(~seen).collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in rows]) > 0.97
    for r in rows:
        if r.toxic and r.score >= 0.5:
            assert any("blargh" in r.text[s.start : s.end].lower() for s in r.toxic_sentences)
    scored = toxicity.score(odd, model)
    assert scored.columns == ["doc_id", "text", "source", "fingerprint", "score", "toxic_sentences"]
    assert all(0 <= r.score < 0.5 for r in scored.collect())
    assert toxicity.score(odd, toxicity.fit(empty, labels)).where("score > 0.1").count() == 0


def test_typographic_marks_part_words(spark, labelled):
    """Made-up insults and names in quotes of other languages, or after a space that doesn't break."""
    marked = ["¡blargh!", "«blargh»", "“blargh”", "you\u00a0blargh\u00a0there", "—blargh…"]
    assert all("blargh" in words_of(pa.array([t])).distinct.to_pylist() for t in marked)
    assert words_of(pa.array(["naïve中文 été\u2019s"])).distinct.to_pylist() == ["naïve中文", "été", "s"]
    model = toxicity.fit(*labelled)
    assert min(model.score(pa.array(marked))[0]) > 0.5
    random.seed(11)
    words = lambda n: " ".join("".join(random.choices("abcdefgh", k=4)) for _ in range(n))
    texts = [f"{words(20)} “Zorbanax” zz@mail.example {words(20)}" for _ in range(8)] + [words(40) for _ in range(200)]
    clean = [r.text for r in personal_data.sanitise(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert sum("“<person>” <email>" in t for t in clean) == 8


def test_near_copies_are_dropped_by_row(spark):
    """Made-up texts: a shared id hides no text, and copies without an id go too."""
    random.seed(12)
    text = lambda: " ".join("".join(random.choices("abcdefgh", k=5)) for _ in range(30))
    one, two, three, four = (text() for _ in range(4))
    rows = [(1, one), (1, two), (2, two), (None, three), (None, three), (None, four), (5, four), (6, one), (6, one)]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted([(1, one), (1, two), (0, three), (5, four)])


def test_quality_on_held_out_documents(labelled, odd, empty):
    docs, labels = labelled
    seen = F.col("doc_id") % 4 != 0
    model = site_quality.fit(docs, labels.where(seen))
    rows = site_quality.score(docs, model).join(labels, "doc_id").where(~seen).collect()
    assert np.mean([(r.quality_score >= 0.5) == (r.quality == 1) for r in rows]) > 0.97
    assert site_quality.score(odd.withColumn("lang", F.lit(None).cast("string")), model).count() == len(ODD)
    assert site_quality.score(empty.withColumn("lang", F.lit("en")), site_quality.fit(empty, labels)).count() == 0


def test_words_tell_fluent_spam_from_prose(spark):
    """Made-up prose and advertising of the same make: only the choice of words differs."""
    rng = random.Random(14)
    common, prose, adverts = (["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(n)] for n in (200, 300, 300))
    sentence = lambda own: " ".join(rng.choices(common, k=7) + rng.choices(own, k=3)).capitalize() + "."
    rows = [(i, " ".join(sentence(adverts if i % 3 == 0 else prose) for _ in range(6)), "s", "en") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    seen = F.col("doc_id") % 4 != 0
    found = site_quality.score(docs, site_quality.fit(docs, labels.where(seen))).join(labels, "doc_id").where(~seen).collect()
    assert np.mean([(r.quality_score >= 0.5) == (r.quality == 1) for r in found]) > 0.97


def test_word_weights_by_hand():
    weights = site_quality.word_weights(np.array([0, 30, 0]), np.array([0, 10, 9]), 300, 100)
    assert weights == pytest.approx([0, 0, math.log((3 / 300) / (10 / 100))], abs=1e-6)
    assert not site_quality.word_weights(np.array([1]), np.array([0]), 5, 0).any()


def test_sparse_sites_shrink_towards_the_global_rate(spark):
    """A site with many bad documents keeps its rate; one with a single bad document hardly moves."""
    rows = [("bad", "a", 0.05)] * 300 + [("good", "a", 0.95)] * 300 + [("new", "a", 0.05)] + [(f"g{i}", "a", 0.9) for i in range(50)]
    evidence = spark.createDataFrame(rows, "source string, lang string, text_score double")
    rates = {r["_host"]: r["host_rate"] for r in site_quality.site_rates(evidence, "source", "lang").collect()}
    assert rates["bad"] < 0.1 and rates["good"] > 0.9 and rates["bad"] < rates["new"] < rates["g1"]
