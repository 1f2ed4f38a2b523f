"""Readers and holdout splits for text tables, stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.sources.filesystem import join_path

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_text_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations``.

    Sets the session's Arrow batch limit to 4 MB unless one is already configured. Spark's default
    batch size suits short rows and uses a lot of off-heap memory with full documents.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``; false for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_quality_holdout() -> Column:
    """Return a predicate for the quality test set, which holds out a fifth of the documents."""
    return in_fold(0, 5)


def is_language_holdout() -> Column:
    """Return a predicate for the language test set, which holds out a third of the documents."""
    return in_fold(1, 3)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the holdout set."""
    return read_text_table(spark, data_dir, "labels").filter(~is_quality_holdout())
