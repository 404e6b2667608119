"""Corpus jobs: each applies one operator to the whole tables of a folder."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_repeats import remove_repeated_bytes
from tidemark.llm.clustering import cluster_vectors
from tidemark.llm.contamination import mark_contamination
from tidemark.llm.infilling import infill_examples, restored_text
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.mixture import mix_sources
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.personal_data import find_personal_data
from tidemark.llm.phrase_repeats import remove_repeated_phrases
from tidemark.llm.quality import fit_quality, score_quality
from tidemark.llm.rules import quality_rules
from tidemark.llm.sharding import shard_documents
from tidemark.llm.storage import table
from tidemark.llm.toxicity import fit_toxicity, score_toxicity


def _held_out() -> Column:
    """A fifth of the documents, chosen by id, whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _learnable(spark: SparkSession, sf_dir: str, label: str, rows: int = 8000) -> DataFrame:
    """The labelled documents to learn from: the ``rows`` with the smallest hashes of their id.

    They are chosen by id alone, so that only their own texts are fetched.
    """
    documents, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    known = labels.where(~_held_out() & F.col(label).isNotNull()).join(documents.select("doc_id"), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id")).limit(rows).select("doc_id", F.col(label).alias("label"))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", predicted)


def _fingerprint(text: Column | str) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines dropped from every document because many documents have them."""
    docs = drop_repeated_lines(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", _fingerprint("text").alias("kept_sha256"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mixture of all sources by weight takes from every document."""
    docs = mix_sources(table(spark, sf_dir, "documents").select("doc_id", "text", "source"))
    return docs.select("doc_id", "size", "source_size", "target", "taken")


def quality_model(spark: SparkSession, sf_dir: str) -> np.ndarray:
    """Weights learned from ``labels.quality``."""
    return fit_quality(_learnable(spark, sf_dir, "quality"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from ``labels.quality``."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return _predictions(score_quality(docs, quality_model(spark, sf_dir)), 0.3)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from ``labels.toxic``."""
    model = fit_toxicity(_learnable(spark, sf_dir, "toxic"))
    return _predictions(score_toxicity(table(spark, sf_dir, "documents").select("doc_id", "text"), model), 0.5)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that stand in passages of the benchmark, and the items they come from."""
    docs = mark_contamination(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "benchmark"))
    items = F.sha2("item_ids", 256).alias("items_sha256")
    return docs.select("doc_id", "n_words", "n_hit", "n_items", items, "contaminated")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near-duplicates that every document belongs to."""
    return near_duplicates(table(spark, sf_dir, "documents"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts behind the quality rules, and whether they keep a document."""
    docs = quality_rules(table(spark, sf_dir, "documents").select("doc_id", "text", "lang"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return docs.select("doc_id", *counts, "base_failed", "kept")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes cut from every document because they stand in long strings that occur again."""
    docs = remove_repeated_bytes(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words cut from every document because an earlier document has the same passage."""
    docs = remove_repeated_phrases(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", _fingerprint("text").alias("kept_sha256"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = find_personal_data(table(spark, sf_dir, "documents").select("doc_id", "text"))
    counts = ["n_email", "n_ip", "n_card", "n_phone"]
    return docs.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every embedding, with the spread of the cluster and a fingerprint of its centroid."""
    found = cluster_vectors(table(spark, sf_dir, "embeddings"))
    centroid = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid)


def infilling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document cut and reordered to train filling in the middle, and rebuilt from the result."""
    made = infill_examples(table(spark, sf_dir, "documents"))
    cuts = [F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars")]
    digests = [_fingerprint(F.col("output")).alias("output_sha256"), _fingerprint(restored_text("output", "form")).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", *cuts, *digests)


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard of every document and its place there; shards are nearly equal in bytes."""
    docs = table(spark, sf_dir, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    grown = F.lit(None).cast("int").alias("grown_shard")
    return shard_documents(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", grown)
