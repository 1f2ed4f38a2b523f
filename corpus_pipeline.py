"""Pretraining data pipeline: filter, deduplicate, decontaminate, mask and tokenize documents.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.bpe import load_encoding
from custlens.llm.decontamination import drop_contaminated
from custlens.llm.near_duplicates import drop_near_duplicates
from custlens.llm.quality import filter_by_quality
from custlens.llm.secret_scans import mask_secrets
from custlens.llm.tables import read_text_table, read_training_labels
from custlens.runtime import new_scratch_path
from custlens.session import build_session
from custlens.sources.filesystem import join_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank ones."""
    return filter_by_quality(docs, read_training_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Empty documents are kept."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask each credential as either live or an example. Documents without any are unchanged."""
    return mask_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a ``round_trip`` check. Null text is treated as empty."""
    round_trip = load_encoding().round_trip("text")
    return docs.withColumns(
        {
            "token_ids": round_trip.token_ids,
            "n_tokens": F.size(round_trip.token_ids).cast("long"),
            "round_trip": round_trip.decoded == F.coalesce("text", F.lit("")),
        }
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_credentials),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is checkpointed as Parquet under ``output`` and read back for the next, so losing an
    executor only recomputes part of one stage. Existing data is never overwritten. ``output``
    defaults to a new directory under the session's shared scratch directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_text_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        path = join_path(output, name)
        stage_df.write.parquet(path)
        docs = spark.read.schema(stage_df.schema).parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the CLI or ``spark-submit`` and print document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the stages' tables"
    )
    args = parser.parse_args()
    tokenized_df = run(build_session("corpus-pipeline"), args.data, args.output)
    tokenized_df.selectExpr(
        "count(*) AS n_documents", "sum(n_tokens) AS n_tokens"
    ).show()


if __name__ == "__main__":
    main()
