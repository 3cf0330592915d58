"""Personal data in whole texts: patterns, and terms that give the found persons away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Removing them isn't enough if other words reveal whom a text is about, so the
corpus tells how strongly terms near such an entity point to it: the pointwise
mutual information of term and entity, as a share of the entity's own
information. It is 1 when the term occurs with that entity only and 0 when it
tells nothing. Terms above a threshold are replaced by a general word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.arrays import Words, mixed, slices, starts_of, text_bytes, text_column, words_of
from tradeflow.llm.graph import components
from tradeflow.llm.staging import set_apart, staged, with_text_columns

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number can't begin inside a run of digits that failed from its start.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Words to each side of an entity that may reveal it, on its own line or others, and their least length.
NEAR, LETTERS = 6, 3
# A term must stand with the entity in this many different passages, and carry this share of its information.
CONTEXTS, DISCLOSED = 3, 0.8
# Words to each side that tell one passage from another. Two passages are alike if one of so many bands of minima agrees.
AROUND, BANDS, MINIMA = 24, 12, 6
# Places whose surroundings are compared at once.
PLACES = 4096
# Text whose words are held at once.
HELD_BYTES = 2 << 20
# One in so many texts shows which terms are far too common to reveal anyone.
COMMON = 64
# Bits of the filter through which texts are searched for suspect terms.
FILTER_BITS = 1 << 23
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
SPANS = "array<struct<start:int,end:int,kind:string>>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield start, done
        at = text.find("@", done)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """All entities, by start and then in the order of ``KINDS``; matches of one kind don't overlap."""
    out = [(a, b, "email") for a, b in emails(text)]
    out += [(*m.span(), "ip") for m in IP.finditer(text) if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) <= 3 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append((*m.span(), "card"))
    if "+" in text:
        out += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def batch_spans(texts: pa.StringArray) -> list[list[tuple[int, int, str]]]:
    """``pattern_spans`` of each text; only texts with a digit or @ are looked at closely."""
    data, offsets = text_bytes(texts)
    marks = starts_of((data >= 48) & (data <= 57) | (data == 64))[offsets]
    out: list[list[tuple[int, int, str]]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.diff(marks)):
        out[row] = pattern_spans(texts[int(row)].as_py())
    return out


def passage_keys(words: Words, texts: np.ndarray, begin: np.ndarray, end: np.ndarray, names: np.ndarray) -> np.ndarray:
    """``BANDS`` numbers for each place, the words ``begin`` to ``end`` of a text.

    Places of one name share all numbers if the same words stand around them, and
    nearly always one at least if only a few words differ (minima of hashes).
    """
    near = np.concatenate([begin[:, None] - 1 - np.arange(AROUND), end[:, None] + np.arange(AROUND)], axis=1)
    there = (near >= words.first[texts][:, None]) & (near < words.first[texts + 1][:, None])
    used, place = np.unique(words.codes[near[there]], return_inverse=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w.lower(), 42) for w in words.distinct.take(pa.array(used)).to_pylist()), np.uint64, len(used))
    slot = np.full(near.shape, len(used))
    slot[there] = place.ravel()
    keys = np.empty((len(texts), BANDS), np.uint64)
    for band in range(BANDS):
        keys[:, band] = mixed(names + np.uint64(band))
        for row in range(MINIMA):
            order = np.append(mixed(hashes + np.uint64(1 + band * MINIMA + row)), np.uint64(2**64 - 1))
            keys[:, band] = mixed(keys[:, band] ^ order[slot].min(axis=1))
    return keys


def _place_columns(words: Words, texts: np.ndarray, begin: np.ndarray, end: np.ndarray, names: list[str]) -> list[pa.Array]:
    """Columns ``name``, ``text``, ``place`` and ``keys``; equal texts have one number, and so have places with equal keys."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(n, 42) for n in names), np.uint64, len(names))
    keys = passage_keys(words, texts, begin, end, hashes)
    rows, of = np.unique(texts, return_inverse=True)
    data = memoryview(words.data)
    text = np.fromiter((xxhash.xxh64_intdigest(data[words.offsets[r] : words.offsets[r + 1]], 42) for r in rows.tolist()), np.uint64, len(rows))[of.ravel()]
    place = np.fromiter((xxhash.xxh64_intdigest(k.tobytes(), 42) for k in keys), np.uint64, len(keys))
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()), pa.array(keys.ravel().view(np.int64)))
    return [pa.array(names, pa.string()), pa.array(text.view(np.int64)), pa.array(place.view(np.int64)), lists]


PLACE_FIELDS = "name string, text bigint, place bigint, keys array<bigint>"
PLACE_NAMES = ["name", "text", "place", "keys"]


def _entity_places(column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each entity, with the terms near it."""
        for part in slices(batches, column, HELD_BYTES):
            texts = text_column(part.column(column))
            spans = batch_spans(texts)
            rows = np.repeat(np.arange(len(spans)), [len(s) for s in spans])
            if not len(rows):
                continue
            words = words_of(texts)
            heads = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))
            base = np.searchsorted(heads, words.offsets[rows])
            start, stop = (heads[base + np.array([s[side] for found in spans for s in found])] for side in (0, 1))
            first, last = words.first[rows], words.first[rows + 1]
            begin = np.clip(np.searchsorted(words.until, start, side="right"), first, last)
            end = np.clip(np.searchsorted(words.at, stop), first, last)
            for at in range(0, len(rows), PLACES):
                names, terms = [], []
                for a, b, i, j, low, high in zip(*(x[at : at + PLACES].tolist() for x in (start, stop, begin, end, first, last))):
                    names.append(words.data[a:b].tobytes().decode().lower())
                    near = np.array([*range(max(low, i - NEAR), i), *range(j, min(high, j + NEAR))], np.int64)
                    found = {w.lower() for w in words.distinct.take(pa.array(words.codes[near])).to_pylist()}
                    terms.append([w for w in found if len(w) >= LETTERS and w.isalpha()])
                columns = _place_columns(words, *(x[at : at + PLACES] for x in (rows, begin, end)), names)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(terms, pa.list_(pa.string()))], names=[*PLACE_NAMES, "terms"])

    return run


def _in_passages(places: DataFrame) -> DataFrame:
    """Add ``passage``, one number for all places of a name whose surroundings are equal or nearly equal."""
    met = places.select("place", "keys").dropDuplicates(["place"]).select("place", F.explode("keys").alias("key"))
    shared = met.groupBy("key").agg(F.min("place").alias("least"), F.max("place").alias("most")).where("least < most").select("key", "least")
    links = staged(met.join(shared, "key").where("place > least").select("place", "least").distinct(), "passage-links")
    groups = links.toDF("node", "root") if links.isEmpty() else components(links)
    # Scrambled, so that the smallest passage of a text isn't always one that many texts share.
    return places.join(groups, places.place == groups.node, "left").withColumn("passage", F.xxhash64(F.coalesce("root", "place"))).drop("node", "root", "keys")


def _passages(places: DataFrame, *by: str) -> DataFrame:
    """How many passages there are for each value of ``by``; a text stands for one of them, however many it has."""
    return places.groupBy(*by, "text").agg(F.min("passage").alias("passage")).groupBy(*by).agg(F.countDistinct("passage").alias("passages"))


def _bit(term: bytes) -> int:
    return xxhash.xxh64_intdigest(term, 42) & (FILTER_BITS - 1)


def _filter(terms: DataFrame) -> np.ndarray:
    """The packed bits of all terms; at most one row for each bit reaches the driver."""
    places = terms.select(F.xxhash64("term").bitwiseAND(FILTER_BITS - 1)).distinct().toPandas().to_numpy().ravel()
    if not len(places):
        return np.zeros(0, np.uint8)
    bits = np.zeros(FILTER_BITS, np.uint8)
    bits[places.astype(np.int64)] = 1
    return np.packbits(bits)


def _suspects(words: Words, packed: np.ndarray) -> np.ndarray:
    """Which distinct words of a batch pass the filter, in lower case."""
    places = np.fromiter((_bit(w.lower().encode()) for w in words.distinct.to_pylist()), np.int64, len(words.distinct))
    return (packed[places >> 3] >> (7 - (places & 7)) & 1).astype(bool)


def _term_places(column: str, packed: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each place of a suspect term."""
        for part in slices(batches, column, HELD_BYTES) if len(packed) else ():
            words = words_of(text_column(part.column(column)))
            found = np.flatnonzero(_suspects(words, packed)[words.codes])
            texts = words.texts[found]
            for at in range(0, len(found), PLACES):
                here = found[at : at + PLACES]
                names = [w.lower() for w in words.distinct.take(pa.array(words.codes[here])).to_pylist()]
                yield pa.RecordBatch.from_arrays(_place_columns(words, texts[at : at + PLACES], here, here + 1, names), names=PLACE_NAMES)

    return run


def _term_passages(docs: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """In how many different passages each of the ``terms`` stands, as ``term`` and ``texts``."""
    places = staged(docs.select(text).mapInArrow(_term_places(text, _filter(terms)), PLACE_FIELDS), "term-places")
    return _passages(_in_passages(places), "name").select(F.col("name").alias("term"), F.col("passages").alias("texts"))


def entity_spans(docs: DataFrame, text: str = "text", keep: list[str] | None = None, contexts: int = CONTEXTS, disclosed: float = DISCLOSED) -> DataFrame:
    """Add ``spans``: start, end and kind of everything that gives a person away, in code points.

    Kinds are those of ``KINDS``, and ``term`` for revealing words. Spans go by
    start, then kind as listed. Null and empty texts have none. Passages that are
    equal or nearly equal count once, near entities as elsewhere, so copies neither
    make words revealing nor hide those that are. A column named ``spans`` is replaced.

    Every text is read three times: for the words near entities, for the passages
    that hold each of these, and for the revealing ones themselves. Terms are
    found through a hash filter of fixed size and confirmed by a join, so their
    number has no bound.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "spans"]
    found = staged(docs.select(text).mapInArrow(_entity_places(text), f"{PLACE_FIELDS}, terms array<string>"), "entity-places")
    placed = staged(_in_passages(found).withColumnRenamed("name", "entity"), "entity-passages")
    entities = _passages(placed, "entity").withColumnRenamed("passages", "seen")
    near = placed.select("entity", "text", "passage", F.explode("terms").alias("term"))
    pairs = staged(_passages(near, "entity", "term").withColumnRenamed("passages", "together"), "entity-terms")
    total = max(1, docs.count())
    # Information that the term gives about the entity, over the entity's own information.
    p_entity, p_term, p_both = F.col("seen") / total, F.greatest("texts", "together") / total, F.col("together") / total
    share = F.log(p_both / (p_entity * p_term)) / -F.log(F.least(p_entity, F.lit(0.999999)))
    often = pairs.where(F.col("together") >= contexts).join(entities, "entity")
    # A term that is too common for all of its entities in a few of the texts is so in all of them.
    some = _term_passages(docs.where(F.pmod(F.xxhash64(text), F.lit(COMMON)) == 0), text, often)
    often = staged(often.join(some, "term", "left").where(F.col("texts").isNull() | (share >= disclosed)).drop("texts"), "suspect-terms")
    revealing = staged(often.join(_term_passages(docs, text, often), "term").where(share >= disclosed).select("term").distinct(), "revealing-terms")
    packed = _filter(revealing)

    def run(part: pa.RecordBatch):
        texts = text_column(part.column(text))
        found = [[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in batch_spans(texts)]
        if not len(packed):
            hits = [[] for _ in found]
        else:
            words = words_of(texts)
            chosen = np.flatnonzero(_suspects(words, packed)[words.codes])
            points = starts_of((words.data & 0xC0) != 0x80)
            doc = words.texts[chosen]
            base = points[words.offsets[doc]]
            hits = [[] for _ in found]
            names = words.distinct.take(pa.array(words.codes[chosen])).to_pylist()
            for d, a, b, name in zip(doc.tolist(), (points[words.at[chosen]] - base).tolist(), (points[words.until[chosen]] - base).tolist(), names):
                hits[d].append({"start": a, "end": b, "kind": name.lower()})
        return [pa.array(found, pa.list_(SPAN)), pa.array(hits, pa.list_(SPAN))]

    marked = with_text_columns(docs, text, f"_found {SPANS}, _hits {SPANS}", run, keep, HELD_BYTES)
    marked = staged(marked.withColumn("_row", F.monotonically_increasing_id()), "entity-spans")
    hits = marked.select("_row", F.explode("_hits").alias("hit")).select("_row", "hit.start", "hit.end", F.col("hit.kind").alias("term"))
    spans = hits.join(revealing, "term").groupBy("_row").agg(
        F.collect_list(F.struct(F.col("start"), F.col("end"), F.lit("term").alias("kind"))).alias("_terms")
    )
    spans = staged(spans, "term-spans")
    apart = lambda t: ~F.exists("_found", lambda f: (f.start < t.end) & (t.start < f.end))
    order = {kind: place for place, kind in enumerate([*KINDS, "term"])}
    rank = lambda k: F.element_at(F.create_map(*(F.lit(x) for pair in order.items() for x in pair)), k)
    both = F.concat("_found", F.filter(F.coalesce("_terms", F.array().cast(SPANS)), apart))
    ranked = F.array_sort(F.transform(both, lambda s: F.struct(s.start.alias("start"), rank(s.kind).alias("rank"), s.end.alias("end"), s.kind.alias("kind"))))
    final = F.transform(ranked, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind")))
    return marked.join(spans, "_row", "left").select(*keep, final.alias("spans"))


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every span replaced: ``<email>``, ``<ip>``, ``<card>``, ``<phone>``, and ``<person>`` for revealing terms.

    Overlapping spans are replaced as one, under the first one's kind. Texts
    without spans, null ones included, stay as they are, and so do all other
    columns, whatever their names.
    """
    plain, names = set_apart(docs, text), docs.columns
    columns = plain.columns
    source = entity_spans(plain, text, columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans")
            texts = batch.column(text)
            found = np.flatnonzero(np.asarray(spans.value_lengths().fill_null(0)))
            new = {}
            for row in found.tolist():
                old, parts, at = texts[row].as_py(), [], 0
                for span in spans[row].as_py():
                    if span["start"] >= at:
                        parts += [old[at : span["start"]], f"<{span['kind'].replace('term', 'person')}>"]
                    at = max(at, span["end"])
                new[row] = "".join([*parts, old[at:]])
            if new:
                mask = np.zeros(len(texts), bool)
                mask[found] = True
                texts = pc.replace_with_mask(texts, pa.array(mask), pa.array([new[r] for r in found.tolist()], texts.type))
            yield pa.RecordBatch.from_arrays([texts if c == text else batch.column(c) for c in columns], names=names)

    return source.mapInArrow(run, docs.schema)


def span_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per text: how many spans of each pattern, a digest of these, and all spans as text."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        key, *map(count, KINDS), F.sha2(written(F.filter("spans", lambda s: s.kind != "term")), 256).alias("base_sha256"), written("spans").alias("spans")
    )
