"""Incrementally maintained token totals by source, language and tokenizer version.

Totals are additive, so each corpus change is applied as a signed delta: an insert adds a
document's counts, a delete subtracts them, and an update does both. Committing a batch tokenizes
only its documents and never rescans the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.runtime import materialize
from custlens.sources.versioned import VersionedTable

KEY_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURE_COLUMNS = ("n_documents", "n_tokens", "n_bytes")


class Tokenizer(Protocol):
    """Interface for counting tokens, implemented by ``BytePairEncoding`` among others."""

    version: str

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in a text, or 0 for null."""


class WhitespaceTokenizer:
    """Baseline tokenizer that splits on ASCII whitespace."""

    version = "whitespace@1"

    def count(self, text: Column | str) -> Column:
        """Return the number of words in a text, or 0 for null."""
        return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return ``doc_id``, ``KEY_COLUMNS`` and ``MEASURE_COLUMNS`` for each row and tokenizer.

    The result also serves as the insert delta for these documents. Null text counts as an empty
    document, and a null source or language is a valid key. Rows are not deduplicated. Extra
    columns are ignored, and empty input gives an empty result.
    """
    count_structs = [
        F.struct(
            F.lit(tokenizer.version).alias("tokenizer_version"),
            tokenizer.count("text").cast("long").alias("n_tokens"),
        )
        for tokenizer in tokenizers
    ]
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    token_counts = docs.select(
        "doc_id", "source", "lang", n_bytes, F.inline(F.array(*count_structs))
    )
    with_doc_count = token_counts.withColumn("n_documents", F.lit(1).cast("long"))
    return with_doc_count.select("doc_id", *KEY_COLUMNS, *MEASURE_COLUMNS)


def deletion_delta(counts: DataFrame) -> DataFrame:
    """Return the delta that subtracts these counts from the totals."""
    return counts.withColumns({measure: -F.col(measure) for measure in MEASURE_COLUMNS})


def update_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the delta that replaces counts after a text, source, language or tokenizer change."""
    return deletion_delta(before).unionByName(after)


class TokenLedger:
    """Versioned token totals stored at ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, KEY_COLUMNS)

    def commit(self, batch_id: str, delta: DataFrame) -> bool:
        """Apply a delta and return True, or return False if the batch was already committed.

        The totals and batch ID are published atomically, so a failed job can safely retry. Keys
        with no remaining documents are dropped. A batch that subtracts counts that were never
        added raises ``ValueError`` and leaves the totals unchanged.
        """
        batch_hash = hashlib.sha256(batch_id.encode()).hexdigest()
        if self._table.includes(batch_hash):
            return False
        entries = delta.select(*KEY_COLUMNS, *MEASURE_COLUMNS)
        if (current_totals := self._table.read()) is not None:
            entries = entries.unionByName(current_totals)
        totals = materialize(
            entries.groupBy(*KEY_COLUMNS).agg(
                *[F.sum(m).alias(m) for m in MEASURE_COLUMNS]
            )
        )
        has_orphaned_counts = (F.col("n_documents") == 0) & (
            F.greatest(*MEASURE_COLUMNS) > 0
        )
        if invalid_row := totals.filter(
            (F.least(*MEASURE_COLUMNS) < 0) | has_orphaned_counts
        ).first():
            raise ValueError(
                f"Batch {batch_id!r} removes counts that were never added: {invalid_row}"
            )
        self._table.replace(
            totals.filter("n_documents > 0"), self._table.next_number(), batch_hash
        )
        return True

    def totals(self) -> DataFrame:
        """Return the latest ``KEY_COLUMNS`` and ``MEASURE_COLUMNS``. Requires a prior commit."""
        return self._table.require()
