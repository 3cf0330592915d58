"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A document is toxic if any of its sentences is. Each sentence gets a
probability from the terms in it, a document the noisy-or of its sentences:
1 - (1 - p1)(1 - p2)... Only documents carry labels; the likelihood of these
labels trains the sentence scores, which then point to the offending sentences.
Terms are words and the first four and five letters of longer words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.arrays import Words, slices, starts_of, text_column, words_of
from tradeflow.llm.staging import with_text_columns

# Labelled documents that the model learns from, and terms that it weighs, at most.
TRAINING_DOCUMENTS = 20_000
TERMS = 4_096
# A term counts if it stands in this many toxic training documents, and that far beyond chance.
LEAST_TOXIC, LEAST_DEVIATIONS = 5, 5.0
PREFIXES = (4, 5)


def _terms(words: pa.StringArray) -> list[pa.StringArray]:
    """Each distinct word, and its prefixes marked by a hyphen (null for words no longer than that)."""
    lower = pc.utf8_lower(words)
    length = pc.utf8_length(lower)
    cut = [pc.if_else(pc.greater(length, n), pc.binary_join_element_wise(pc.utf8_slice_codeunits(lower, 0, n), "-", ""), None) for n in PREFIXES]
    return [lower, *cut]


def _sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A sentence number for each word, and the first sentence of each text; full stop, !, ? and line ends close one."""
    ends = np.cumsum(np.isin(words.data, np.frombuffer(b".!?\n", np.uint8)))
    mark = (ends[words.at] if len(words.at) else np.zeros(0, np.int64)) + words.texts
    new = np.diff(mark, prepend=-1) > 0
    new[words.first[:-1][words.first[:-1] < len(mark)]] = True
    number = np.cumsum(new) - 1
    return number, np.append(number, new.sum())[words.first]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice: each term, and how many toxic and other documents hold it."""
    for part in slices(batches, "text"):
        words = words_of(text_column(part.column("text")))
        toxic = part.column("toxic").to_numpy(zero_copy_only=False)
        for terms in _terms(words.distinct):
            coded = terms.dictionary_encode()
            size = len(coded.dictionary)
            code = np.asarray(pc.fill_null(coded.indices, size)).astype(np.int64)[words.codes]
            pairs = np.unique(words.texts * (size + 1) + code)
            doc, code = np.divmod(pairs, size + 1)
            there = code < size
            totals = [np.bincount(code[there], toxic[doc[there]] == label, size).astype(np.int64) for label in (1, 0)]
            yield pa.RecordBatch.from_arrays([coded.dictionary.cast(pa.string()), *map(pa.array, totals)], names=["term", "toxic", "other"])


@dataclass
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its terms."""

    terms: pa.StringArray
    weights: np.ndarray
    bias: float

    def of_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The weight of each word, and whether it has any known term."""
        total = np.zeros(len(words.distinct))
        known = np.zeros(len(words.distinct), bool)
        for terms in _terms(words.distinct):
            place = np.asarray(pc.fill_null(pc.index_in(terms, value_set=self.terms), -1)).astype(np.int64)
            total += np.where(place >= 0, self.weights[place], 0) if len(self.weights) else 0
            known |= place >= 0
        return total[words.codes], known[words.codes]

    def score(self, texts: pa.StringArray) -> tuple[np.ndarray, list[list[dict]]]:
        """Each text's probability, and its sentences at one half or more, as code point spans."""
        words = words_of(texts)
        number, first = _sentences(words)
        weight, known = self.of_words(words)
        odds = np.full(int(first[-1]), self.bias)
        np.add.at(odds, number[known], weight[known])
        clean = starts_of_floats(np.logaddexp(0, odds))
        scores = -np.expm1(-(clean[first[1:]] - clean[first[:-1]]))
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        guilty = np.flatnonzero(odds >= 0)
        if len(guilty):
            points = starts_of((words.data & 0xC0) != 0x80)
            begin, end = np.searchsorted(number, guilty), np.searchsorted(number, guilty, side="right") - 1
            for doc, a, b, o in zip(np.searchsorted(first, guilty, side="right") - 1, words.at[begin], words.until[end], odds[guilty]):
                base = points[words.offsets[doc]]
                spans[doc].append({"start": int(points[a] - base), "end": int(points[b] - base), "score": float(1 / (1 + np.exp(-o)))})
        return np.clip(scores, 0.0, 1.0), spans


def starts_of_floats(values: np.ndarray) -> np.ndarray:
    """Running total with a leading zero."""
    return np.concatenate([[0.0], np.cumsum(values)])


def fit_noisy_or(
    doc: np.ndarray, sentence: np.ndarray, term: np.ndarray, plain: np.ndarray, toxic: np.ndarray, terms: int, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Weights and bias that make the document labels likeliest, by gradient steps (Adam).

    ``sentence`` and ``term`` pair sentences with terms, ``doc`` gives each
    sentence's document, ``plain`` each document's number of sentences without
    known terms.
    """
    weights, rate = np.append(np.zeros(terms), -6.0), 0.1
    mean, square = np.zeros(terms + 1), np.zeros(terms + 1)
    for step in range(1, steps + 1):
        odds = weights[-1] + np.bincount(sentence, weights[term], len(doc))
        total = np.bincount(doc, np.logaddexp(0, odds), len(toxic)) + plain * np.logaddexp(0, weights[-1])
        total = np.maximum(total, 1e-12)
        # Derivative of the negative log-likelihood by the total, then by each sentence's log-odds.
        by_total = np.where(toxic, -1 / np.expm1(np.minimum(total, 500)), 1.0)
        by_odds = by_total[doc] / (1 + np.exp(-odds))
        slope = np.append(np.bincount(term, by_odds[sentence], terms), by_odds.sum() + (by_total * plain).sum() / (1 + np.exp(-weights[-1])))
        slope = slope / len(toxic) + 1e-5 * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """Learn sentence scores from documents labelled 0 or 1.

    Learns from about ``most`` labelled documents at most, chosen by a hash of
    their key; equal texts count once. A key with conflicting labels counts as
    toxic; null keys and labels take no part. Without toxic documents every
    text scores near 0.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("toxic"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("_key"), F.lit(1_000_000)) < int(share * 1_000_000))
    # Bounded by ``most``, so it may be broadcast.
    found = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(chosen), "_key")
    sample = found.select("text", "toxic").dropDuplicates(["text"]).persist()
    totals = sample.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    toxic, total = totals["toxic"] or 0, totals["all"]
    rate = toxic / max(1, total)
    counts = sample.mapInArrow(_term_counts, "term string, toxic bigint, other bigint").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    chance = (F.col("toxic") + F.col("other")) * F.lit(rate)
    beyond = (F.col("toxic") - chance) / F.sqrt(chance * F.lit(1 - rate) + 1e-9)
    best = counts.where(F.col("toxic") >= LEAST_TOXIC).withColumn("beyond", beyond).where(F.col("beyond") >= LEAST_DEVIATIONS)
    terms = pa.array([r["term"] for r in best.orderBy(F.desc("beyond"), "term").limit(TERMS).collect()], pa.string())
    blank = SentenceModel(terms, np.zeros(len(terms)), 0.0)

    def sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document as its label, plain sentences, and (sentence, term) pairs."""
        for part in slices(batches, "text"):
            words = words_of(text_column(part.column("text")))
            number, first = _sentences(words)
            pairs = []
            for found in _terms(words.distinct):
                place = np.asarray(pc.fill_null(pc.index_in(found, value_set=blank.terms), -1)).astype(np.int64)[words.codes]
                there = place >= 0
                pairs.append(np.stack([number[there], place[there]]))
            number, place = np.unique(np.concatenate(pairs, axis=1), axis=1)
            edges = np.searchsorted(number, first)
            doc = np.searchsorted(first, number, side="right") - 1
            plain = np.diff(first) - np.bincount(np.searchsorted(first, np.unique(number), side="right") - 1, minlength=len(first) - 1)
            lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(x, pa.int32())) for x in (number - first[doc], place)]
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(plain), *lists], names=["toxic", "plain", "sentence", "term"])

    rows = sample.mapInArrow(sentences, "toxic int, plain bigint, sentence array<int>, term array<int>").toArrow().combine_chunks()
    sample.unpersist()
    if not toxic or not len(terms):
        return SentenceModel(terms, np.zeros(len(terms)), -20.0)
    lengths = np.asarray(pc.list_value_length(rows["sentence"]))
    owner = np.repeat(np.arange(len(lengths)), lengths)
    pairs = np.stack([owner, np.asarray(pc.list_flatten(rows["sentence"]))])
    distinct, sentence = np.unique(pairs, axis=1, return_inverse=True)
    weights, bias = fit_noisy_or(
        distinct[0], sentence.ravel(), np.asarray(pc.list_flatten(rows["term"])), np.asarray(rows["plain"]), np.asarray(rows["toxic"]) == 1, len(terms)
    )
    return SentenceModel(terms, weights, bias)


def score(docs: DataFrame, model: SentenceModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_sentences``, the spans to blame, to every document.

    One pass without a shuffle; columns of these names are replaced. Null and
    empty texts have no sentence and score 0.
    """

    def run(part: pa.RecordBatch):
        scores, spans = model.score(text_column(part.column(text)))
        return [scores, pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))]

    return with_text_columns(docs, text, "score double, toxic_sentences array<struct<start:int,end:int,score:double>>", run, keep)
