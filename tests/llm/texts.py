"""Helpers for building small document DataFrames. All text is synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.runtime import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use themselves, added to inputs to test for name collisions.
CLASHING_NAMES = (
    """row key value id count rank digest finding spans edits set sketch statistics
    score quality verdict kept size shard slot owner start n gram _salt
    token_ids n_tokens""".split()
)


def make_words(count: int, seed: object = 0) -> list[str]:
    """Generate pronounceable random words with few duplicates."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(count: int, seed: object = 0) -> str:
    return " ".join(make_words(count, seed))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\0",
    "İß ǅ 😀\xa0中文 é",
    make_text(60_000, "long"),
]


def make_documents(
    spark: SparkSession, records: Iterable[str | tuple | None]
) -> DataFrame:
    """Build a documents DataFrame from texts or ``(doc_id, text[, lang[, source]])`` tuples.

    A bare text uses its index in ``records`` as its ``doc_id``.
    """
    rows = []
    for index, record in enumerate(records):
        fields = record if isinstance(record, tuple) else (index, record)
        doc_id, text, lang, source = (*fields, *("en", "web")[len(fields) - 2 :])
        rows.append((doc_id, text, lang, source, None if text is None else len(text)))
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(f"my {name}") for name in CLASHING_NAMES})
