"""Document quality from a text classifier and from what its site is like.

A logistic classifier gives each document a probability of being good, from
simple measures of its text and from its words: how much more often each word
stands in good than in bad labelled documents. Sites (hosts) and their sections (paths) have rates
of their own: a hierarchical beta-binomial model shrinks a section's rate towards its
site's and a site's towards the global rate, the more the fewer documents there
are. How far sites really differ, beyond chance, sets the strength (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.arrays import Words, text_column, words_of
from tradeflow.llm.staging import staged, with_text_columns

TRAINING_DOCUMENTS = 20_000
# Numbers that measures() gives for a text.
MEASURES = 9
# Words share this many weights by hash, so the model has one size whatever the vocabulary.
WORD_WEIGHTS = 1 << 18
# Documents without any lean that each word is taken to have stood in besides those seen.
WORD_PRIOR = 4.0
# Texts whose mean word weights differ by less than this are hardly told apart by them.
LEAST_WORD_SPREAD = 0.25
# Site sections up to this many are broadcast; beyond it the join shuffles.
BROADCAST_SITES = 200_000


def measures(words: Words) -> np.ndarray:
    """One row of numbers per text: its characters, words and their repetition; an empty text has zeros."""
    size = np.maximum(np.diff(words.offsets), 1)
    count = np.diff(words.first)
    some = np.maximum(count, 1)
    data = words.data

    def share(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return np.diff(total[words.offsets])

    upper = share((data >= 65) & (data <= 90))
    lower = share((data >= 97) & (data <= 122))
    symbols = share((data > 32) & (data < 127) & ~((data >= 48) & (data <= 57)) & ~((data >= 65) & (data <= 90)) & ~((data >= 97) & (data <= 122)) & (data != 44) & (data != 46))
    digits = share((data >= 48) & (data <= 57))
    breaks = share(data == 10)
    pairs, times = np.unique(words.texts * len(words.distinct) + words.codes, return_counts=True)
    owner = pairs // max(len(words.distinct), 1)
    distinct = np.bincount(owner, minlength=len(count))
    most = np.zeros(len(count))
    np.maximum.at(most, owner, times)
    letters = np.concatenate([[0], np.cumsum(words.until - words.at)])
    return np.column_stack([
        upper / np.maximum(upper + lower, 1), symbols / size, digits / size, breaks / some, distinct / some ** 0.9, most / some,
        np.diff(letters[words.first]) / some / 10, np.log1p(count) / 10, count == 0,
    ])


def word_places(words: Words) -> np.ndarray:
    """Which of the shared weights each distinct word of a batch has."""
    found = (xxhash.xxh64_intdigest(word, 42) for word in words.distinct.to_pylist())
    return np.fromiter((h & (WORD_WEIGHTS - 1) for h in found), np.int64, len(words.distinct))


def word_weights(good: np.ndarray, bad: np.ndarray, good_docs: int, bad_docs: int) -> np.ndarray:
    """Log of how much likelier each word is in good documents, given how many of either kind hold it; 0 if unknown."""
    if not good_docs or not bad_docs:
        return np.zeros(len(good), np.float32)
    share = good_docs / (good_docs + bad_docs)
    return (np.log((good + WORD_PRIOR * share) / good_docs) - np.log((bad + WORD_PRIOR * (1 - share)) / bad_docs)).astype(np.float32)


@dataclass
class TextModel:
    """A logistic model over standardised measures and their squares.

    The last measure, the mean weight of the words, has no square: documents
    that the words were learned from lie far outside what the model has seen of
    it, which may only push them further the same way.
    """

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    words: np.ndarray

    def score(self, texts: pa.StringArray) -> np.ndarray:
        """The probability that each text is good."""
        words = words_of(texts)
        total = np.bincount(words.texts, self.words[word_places(words)][words.codes], len(texts))
        return self.probability(np.column_stack([measures(words), total / np.maximum(np.diff(words.first), 1)]))

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.mean) / self.scale, -8, 8)
        return np.column_stack([z, z[:, :-1] ** 2, np.ones(len(z))])

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(rows) @ self.weights, -30, 30)))


def fit_logistic(rows: np.ndarray, good: np.ndarray, words: np.ndarray, steps: int = 25) -> TextModel:
    """Penalised Newton steps; with one class only, the model gives that class, without rows one half."""
    size = rows.shape[1]
    if not len(rows):
        return TextModel(np.zeros(size), np.ones(size), np.zeros(2 * size), words)
    scale = rows.std(axis=0) + 1e-6
    scale[-1] = max(scale[-1], LEAST_WORD_SPREAD)
    model = TextModel(rows.mean(axis=0), scale, np.zeros(2 * size), words)
    x = model.inputs(rows)
    for _ in range(steps):
        p = model.probability(rows)
        slope = x.T @ (p - good) + 1.0 * model.weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
        model.weights = model.weights - np.linalg.solve(bend, slope)
    return model


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most: int = TRAINING_DOCUMENTS) -> TextModel:
    """Learn the text classifier from about ``most`` documents labelled 0 or 1 at most, chosen by a hash of their key.

    Null keys and labels take no part; a key with conflicting labels counts as bad.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(label).cast("int").alias("_good"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("_key"), F.lit(1_000_000)) < int(share * 1_000_000))
    found = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(chosen), "_key")
    half = F.pmod(F.xxhash64(F.md5(F.coalesce("text", F.lit("")))), F.lit(2)).cast("int")  # copies are in one half

    def run(part: pa.RecordBatch):
        words = words_of(text_column(part.column("text")))
        pairs = np.unique(words.texts * WORD_WEIGHTS + word_places(words)[words.codes], return_counts=True)
        first = np.searchsorted(pairs[0], np.arange(len(words.first)) * WORD_WEIGHTS)
        lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x, pa.int32())) for x in (pairs[0] % WORD_WEIGHTS, pairs[1])]
        return [_lists(measures(words)), *lists]

    fields = "measures array<double>, places array<int>, times array<int>"
    sample = staged(with_text_columns(found.withColumn("_half", half), "text", fields, run, ["_good", "_half"]), "quality-sample")
    held = sample.select("_half", "_good", F.explode("places").alias("place")).groupBy("_half", "_good", "place").count().toPandas()
    totals = np.zeros((2, 2, WORD_WEIGHTS))  # by half, label and weight: bounded, whatever the documents hold
    totals[held["_half"], held["_good"], held["place"]] = held["count"]
    docs_of = np.zeros((2, 2), np.int64)
    for row in sample.groupBy("_half", "_good").count().collect():
        docs_of[row["_half"], row["_good"]] = row["count"]
    # A document's own words would praise it: each half is judged by what the other one says of words.
    other = [word_weights(totals[1 - h, 1], totals[1 - h, 0], docs_of[1 - h, 1], docs_of[1 - h, 0]) for h in (0, 1)]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            places, times = (part.column(c) for c in ("places", "times"))
            owner = np.repeat(np.arange(len(places)), np.asarray(pc.list_value_length(places)))
            weight = np.stack(other)[np.asarray(part.column("_half"))[owner], np.asarray(places.flatten())]
            count = np.asarray(times.flatten())
            mean = np.bincount(owner, weight * count, len(places)) / np.maximum(np.bincount(owner, count, len(places)), 1)
            rows = np.column_stack([np.asarray(part.column("measures").flatten()).reshape(len(places), -1), mean])
            yield pa.RecordBatch.from_arrays([_lists(rows), part.column("_good")], names=["measures", "_good"])

    rows = sample.mapInArrow(judged, "measures array<double>, _good int").toPandas()
    words = word_weights(*totals.sum(axis=0)[::-1], *docs_of.sum(axis=0)[::-1])
    return fit_logistic(np.stack(rows["measures"]) if len(rows) else np.zeros((0, MEASURES + 1)), rows["_good"].to_numpy(float), words)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, total: str, count: str, prior: Column) -> float:
    """Pseudo-documents that a prior is worth, from how far group rates spread beyond chance (method of moments)."""
    rate = F.col(total) / F.col(count)
    found = groups.where(F.col(count) > 1).agg(
        F.sum(F.col(count) * (rate - prior) ** 2).alias("spread"), F.sum(prior * (1 - prior)).alias("chance"),
        F.sum((F.col(count) - 1) * prior * (1 - prior)).alias("room"),
    ).first()
    if not found["room"]:
        return 100.0
    # Expected spread of a group of n: v(1 + (n - 1)r), with r the correlation within groups; strength is 1/r - 1.
    within = min(max((found["spread"] - found["chance"]) / found["room"], 1e-3), 0.9)
    return 1 / within - 1


def site_rates(evidence: DataFrame, host: str, path: str) -> DataFrame:
    """Per host and path: documents, summed probabilities, and the shrunken rate ahead of it.

    Pre-aggregated by path before it is grouped by host, so a site with a third
    of all documents costs one row per section.
    """
    paths = staged(evidence.groupBy(host, path).agg(F.count("*").alias("n"), F.sum("text_score").alias("good")), "site-sections")
    hosts = paths.groupBy(host).agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    whole = paths.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = min(max((whole["good"] or 0.0) / max(whole["n"] or 0, 1), 1e-4), 1 - 1e-4)
    host_strength = _strength(hosts, "host_good", "host_n", F.lit(overall))
    hosts = hosts.withColumn("host_rate", (F.col("host_good") + host_strength * overall) / (F.col("host_n") + host_strength))
    joined = paths.withColumnRenamed(host, "_host").join(hosts.withColumnRenamed(host, "_same"), F.expr("_host <=> _same")).drop("_same", "host_n", "host_good")
    path_strength = _strength(joined, "good", "n", F.col("host_rate"))
    return joined.select(
        "_host", F.col(path).alias("_path"), "n", "good", "host_rate", F.lit(path_strength).alias("strength"), F.lit(overall).alias("overall")
    )


def score(docs: DataFrame, model: TextModel, host: str = "source", path: str = "lang", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``text_score``, ``site_rate`` and their combination ``quality_score`` to every document.

    ``site_rate`` is the posterior rate of the document's section without the
    document itself; the final log-odds are those of the text plus how far the
    section lies from the global rate. Null hosts and paths are sites of their
    own. Columns of the new names are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("text_score", "site_rate", "quality_score")]

    def run(part: pa.RecordBatch):
        return [model.score(text_column(part.column(text)))]

    evidence = with_text_columns(docs, text, "text_score double", run, list(dict.fromkeys([*keep, host, path])))
    if text in keep:  # whole texts take more to write and read again than to score again
        scores = with_text_columns(docs, text, "text_score double", run, [host, path])
    else:
        evidence = staged(evidence, "text-scores")
        scores = evidence.select(host, path, "text_score")
    sites = staged(site_rates(scores, host, path), "site-rates")
    if sites.count() <= BROADCAST_SITES:
        sites = F.broadcast(sites)
    joined = evidence.join(sites, evidence[host].eqNullSafe(sites["_host"]) & evidence[path].eqNullSafe(sites["_path"]))
    # Named by their table: documents may have columns of the same names.
    n, good, strength, host_rate, overall = (sites[c] for c in ("n", "good", "strength", "host_rate", "overall"))
    score_ = evidence["text_score"]
    rate = (good - score_ + strength * host_rate) / (n - 1 + strength)
    rate = F.least(F.greatest(rate, F.lit(1e-4)), F.lit(1 - 1e-4))
    odds = _log_odds(F.least(F.greatest(score_, F.lit(1e-9)), F.lit(1 - 1e-9))) + _log_odds(rate) - _log_odds(overall)
    return joined.select(*(evidence[c] for c in keep), score_, rate.alias("site_rate"), (1 / (1 + F.exp(-odds))).alias("quality_score"))
