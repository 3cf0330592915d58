"""How far the sources of a corpus differ in their choice of words, language by language.

Arrow functions split and count the words of whole batches of texts; only
counts leave a task. Counts are merged by word, and words that enough
documents of a language use are dealt out in shards. Each shard holds a table of
all sources by its words and gives its part of every divergence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.arrays import slices, text_column
from tradeflow.llm.staging import staged

# All ASCII characters but letters part words; characters beyond ASCII belong to them.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Added to every count, so that a missing word makes no share zero.
SMOOTHING = 5
# Shares are whole numbers out of this many, so that sums don't depend on their order.
WHOLE_STEPS, STEP = 3, 1000
# Sources times words that a shard holds at least; it gives a row for every two sources, so it holds no fewer cells either.
SHARD_CELLS = 1 << 17
COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source uses each term, and in how many documents, for some texts at a time."""
    for part in slices(batches, "text"):
        split = pc.split_pattern_regex(pc.ascii_lower(text_column(part.column("text"))), pattern=BETWEEN)
        terms, rows = pc.list_flatten(split), pc.list_parent_indices(split)
        real = pc.not_equal(terms, "")
        terms, rows = terms.filter(real).dictionary_encode(), rows.filter(real)
        by_text = pa.table({"row": rows, "term": terms.indices}).group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
        names = {c: text_column(part.column(c)).dictionary_encode() for c in ("lang", "source")}
        coded = {c: pc.take(names[c].indices, by_text["row"]) for c in names}
        merged = pa.table({**coded, "term": by_text["term"], "n": by_text["count_all"]}).group_by(["lang", "source", "term"], use_threads=False).aggregate(
            [("n", "sum"), ("n", "count")]
        )
        names["term"] = terms
        columns = [*(pc.take(names[c].dictionary, merged[c]) for c in ("lang", "source", "term")), merged["n_sum"], merged["n_count"]]
        yield from pa.table(columns, names=["lang", "source", "term", "n", "docs"]).combine_chunks().to_batches()


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * counts / totals)``, three digits at a time so that large counts stay exact."""
    out, rest = np.zeros(np.broadcast(counts, totals).shape, np.int64), counts
    for _ in range(WHOLE_STEPS):
        rest = rest * STEP
        out, rest = out * STEP + rest // totals, rest % totals
    return out + 1


def _shard(top: int):
    def run(counts: pa.Table, groups: pa.Table) -> pa.Table:
        """A shard's part of the divergence of all pairs of sources, and each source's most typical terms."""
        columns = {c: [] for c in ("source", "part", "item", "value")}

        def add(source: str, part: str, items: list[str], values: np.ndarray) -> None:
            columns["source"] += [source] * len(items)
            columns["part"] += [part] * len(items)
            columns["item"] += items
            columns["value"] += values.tolist()

        if groups.num_rows:
            sources = groups["source"].to_pylist()
            place = {s: i for i, s in enumerate(sources)}
            terms = sorted(set(counts["term"].to_pylist()), key=str.encode)
            column = {t: i for i, t in enumerate(terms)}
            used = np.zeros((len(sources), len(terms)), np.int64)
            used[[place[s] for s in counts["source"].to_pylist()], [column[t] for t in counts["term"].to_pylist()]] = np.asarray(counts["n"])
            smooth = SMOOTHING * np.asarray(groups["terms"])
            share = shares(used + SMOOTHING, (np.asarray(groups["size"]) + smooth)[:, None])
            usual = shares(used.sum(0) + SMOOTHING, np.asarray(groups["lang_size"])[0] + smooth[0])
            for i, source in enumerate(sources):
                add(source, "pair", sources[:i] + sources[i + 1 :], np.delete(np.abs(share - share[i]).sum(1), i))
                over = np.where(used[i] > 0, share[i] - usual, 0)
                best = np.lexsort((np.arange(len(terms)), -over))[:top]
                best = best[over[best] > 0]
                add(source, "term", [terms[j] for j in best], over[best])
        lang = (groups if groups.num_rows else counts)["lang"][0]
        types = {"source": pa.string(), "part": pa.string(), "item": pa.string(), "value": pa.int64()}
        return pa.table({"lang": pa.array([lang.as_py()] * len(columns["item"]), pa.string()), **{c: pa.array(columns[c], types[c]) for c in types}})

    return run


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Divergence of every pair of sources of a language, and the terms each source is fondest of.

    Terms are runs of letters and characters beyond ASCII, A-Z in lower case; those in at
    least ``least_docs`` documents of their language count. A group's share of a term is
    ``1 + floor(10^9 * (count + 5) / (all counts + 5 * terms))``. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank`` (from 1, by falling value, then item):

    * ``pair``: ``item`` is another source of the language, ``value`` the sum over all terms
      of the two shares' distance;
    * ``term``: ``item`` is a term that the source uses with a larger share than its language
      does, ``value`` the difference; the first ``top`` ones.

    Null texts, languages and sources are read as empty. Sources without any term take part;
    a source alone in its language has no pairs. Repeated rows count as documents of their
    own. Other columns don't matter. An empty table gives an empty result.
    """
    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    partial = filled.mapInArrow(_counted, COUNTS)
    # One shuffle serves both the merging of counts and the count of documents.
    merged = partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    spread = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = staged(merged.withColumn("in_docs", spread).where(F.col("in_docs") >= least_docs).select("lang", "source", "term", "n"), "common-terms")

    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_size"), F.count(F.lit(1)).alias("terms"))
    groups = filled.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["size", "lang_size", "terms"])
    groups = staged(groups, "sources")
    largest = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"), F.max("terms").alias("terms")).agg(F.max("sources"), F.max("terms")).first()
    sources, terms = (n or 0 for n in largest)
    shards = 1 + sources * terms // max(SHARD_CELLS, sources**2)

    dealt = kept.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
    everywhere = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))))
    parts = dealt.groupBy("lang", "shard").cogroup(everywhere.groupBy("lang", "shard")).applyInArrow(
        _shard(top), "lang string, source string, part string, item string, value bigint"
    )
    totals = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return totals.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
