"""Predefined queries, each applying one operator to the text tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import reports
from custlens.llm.bpe import load_encoding
from custlens.llm.context_trees import train_language_model
from custlens.llm.decontamination import find_contamination
from custlens.llm.language_id import identify_languages
from custlens.llm.near_duplicates import find_near_duplicates
from custlens.llm.quality import score_documents
from custlens.llm.secret_scans import scan_secrets
from custlens.llm.sharding import assign_shards
from custlens.llm.shingle_sets import SimilarityConfig
from custlens.llm.tables import (
    is_language_holdout,
    is_quality_holdout,
    read_text_table,
    read_training_labels,
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, training on the labels outside the holdout set."""
    docs = read_text_table(spark, data_dir)
    labels = read_training_labels(spark, data_dir)
    scored = score_documents(docs, labels)
    return scored.select(
        "doc_id", is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    contamination = find_contamination(
        read_text_table(spark, data_dir), read_text_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into eight shards of similar byte size, co-locating identical texts.

    Size-based packing is recomputed when a shard is added, so ``grown_shard`` is always null.
    """
    return assign_shards(read_text_table(spark, data_dir), n_shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents sharing 80% of their four-word shingles, keeping each cluster's lowest id."""
    return find_near_duplicates(
        read_text_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the credentials in every document and distinguish live ones from copied examples."""
    return reports.secret_digests(scan_secrets(read_text_table(spark, data_dir)))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, then hash the token ids and the decoded text."""
    digests = reports.round_trip_digests(load_encoding().round_trip("text")).alias(
        "digests"
    )
    return (
        read_text_table(spark, data_dir)
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on the documents outside the holdout set."""
    docs = read_text_table(spark, data_dir)
    model = train_language_model(docs.filter(~is_language_holdout()))
    return identify_languages(docs, model).select(
        "doc_id",
        is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )
