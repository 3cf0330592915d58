"""Runnable jobs over a folder of ``<table>.parquet`` inputs, with production parameters.

Each job takes the session and the folder, applies one operator to the whole
table and returns its full result. Tokenizer files come from the folder in
``tokenizers``, by default the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import (
    centroids, learned_index, near_copies, packing, personal_data, piece_sampling, repeated_passages, site_quality, sorted_lists, source_divergence,
    token_files, toxicity,
)
from tradeflow.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id") -> Column:
    """A fifth of all documents, by key, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out()))
    return toxicity.score(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_sentences"
    )


def best_integer_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth vector."""
    return sorted_lists.top_inner_products(table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from its text and from its source and language section."""
    docs = table(spark, folder, "documents")
    model = site_quality.fit(docs, table(spark, folder, "labels").where(~held_out()))
    return site_quality.score(docs, model, "source", "lang", keep=["doc_id", "source", "lang"]).withColumn("keep", F.col("quality_score") >= 0.5)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return learned_index.nearest(table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def sampled_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding it gives the text back."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    encoded = piece_sampling.encode(table(spark, folder, "documents"), model, keep=["doc_id", "text"])
    decoded = piece_sampling.decode(encoded, model)
    return decoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("lossless"))


def packed_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of personal data in every document."""
    return personal_data.span_digests(personal_data.entity_spans(table(spark, folder, "documents"), keep=["doc_id"]))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document: three-word shingles, at most three bits apart."""
    groups = near_copies.near_copy_groups(table(spark, folder, "documents"), shingle_words=3, most_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_file_index(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files below the checkpoint folder, and what reading them back finds."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizers))
    return token_files.read_token_files(spark, path)


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those removed because an earlier document has the same 13 words in a row, and a digest of the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster out of 40, and how close the clusters are."""
    return centroids.cluster_vectors(table(spark, folder, "embeddings"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words typical of each."""
    return source_divergence.source_divergence(table(spark, folder, "documents"))
