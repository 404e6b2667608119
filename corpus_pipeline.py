"""Prepare a corpus for training: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import mark_contamination
from tidemark.llm.jobs import quality_model
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.membership import mark_possible
from tidemark.llm.mixture import mix_sources
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.quality import score_quality
from tidemark.llm.storage import saved, table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores under 0.3."""
    return score_quality(docs, quality_model(spark, sf_dir)).where("score >= 0.3").select(docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents have, from all but one of these."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates, that with the smallest id; null ids come last."""
    # Ids can be null or repeated, so a row is known by its place in the files that it was read from.
    docs = docs if docs.inputFiles() else saved(docs)
    columns = [F.col(f"`{c}`").alias(f"column{i}") for i, c in enumerate(docs.columns)]
    rows = docs.select(*columns, "doc_id", "text", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("key"))
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    placed = saved(rows.select("key", "doc_id").join(groups, "key"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")
    first = placed.groupBy("component_id").agg(F.min(order).alias("first")).select("first.key")
    dropped = saved(placed.select("key").join(first, "key", "left_anti"))
    # Only texts that may be dropped are moved for the join.
    marked = mark_possible(rows, "key", dropped)
    kept = marked.where("not possible").union(marked.where("possible").join(dropped, "key", "left_anti").select(marked.columns))
    return kept.select(*[F.col(f"column{i}").alias(c) for i, c in enumerate(docs.columns)])


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return mark_contamination(docs, table(spark, sf_dir, "benchmark")).where(~F.col("contaminated")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mixture of sources takes, with the number of words taken."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("quality", good_quality),
    ("lines", without_common_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("mixture", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
