"""From raw documents to packed training sequences.

Toxic documents go, then low-quality ones; of each group of near-copies one
document stays; personal data is replaced; what is left is packed into
sequences. Every stage is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import near_copies, packing, personal_data, site_quality, toxicity
from tradeflow.llm.jobs import table, tokenizer_file
from tradeflow.llm.staging import cleared, restored, set_apart
from tradeflow.session import delete_own, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is under one half, with all their columns; null and empty texts have none and stay."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    return restored(toxicity.score(set_apart(docs, "text"), model).where("score < 0.5"), docs, "text")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than bad, given their text and where they come from, with all their columns.

    A null source or language is one of its own.
    """
    model, used = site_quality.fit(docs, table(spark, sf_dir, "labels")), ("text", "source", "lang")
    return restored(site_quality.score(set_apart(docs, *used), model, "source", "lang").where("quality_score >= 0.5"), docs, *used)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-copy group: that with the smallest id, or any if none has an id."""
    # Rows that agree in id and text are copies; all others have keys of their own, whatever their ids.
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.md5("text").alias("digest")))
    groups = near_copies.near_copy_groups(keyed, shingle_words=3, most_bits=3, key="_key")
    kept = groups.where(F.col("_key") == F.col("component_id")).select("_key").distinct()
    return keyed.dropDuplicates(["_key"]).join(kept, "_key", "left_semi").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and revealing terms replaced; ``n_chars`` follows the new text."""
    return personal_data.sanitise(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 2,048 token ids, with the documents in each; no documents, no sequences."""
    return packing.sequences(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each to what the one before it wrote.

    Once a stage has been written, nothing needs its input or its intermediate
    tables any more, and they are removed. Only the last table stays.
    """
    docs, read = table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with cleared(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if read:
            delete_own(spark, read)
        docs, read = spark.read.parquet(path), path
    return docs
