"""Helpers for joining and applying results to input DataFrames without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.operators.joins import lookup_join


def with_lookup_column(
    df: DataFrame, key: Column, lookup: DataFrame, name: str
) -> DataFrame:
    """Set column ``name`` from a key-value table with unique keys; unmatched rows get null."""
    joined = _join_on_key(df.drop(name), key, lookup.toDF("key", "value"), "left")
    return joined.select("row.*", F.col("value").alias(name))


def semi_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in the single-column table ``ids``."""
    return _join_on_key(docs, F.col("doc_id"), ids.toDF("key"), "left_semi").select(
        "row.*"
    )


def anti_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in the single-column table ``ids``."""
    return _join_on_key(docs, F.col("doc_id"), ids.toDF("key"), "left_anti").select(
        "row.*"
    )


def _join_on_key(df: DataFrame, key: Column, lookup: DataFrame, how: str) -> DataFrame:
    keyed_rows = df.select(F.struct("*").alias("row"), key.alias("key"))
    return lookup_join(keyed_rows, lookup, ["key"], how)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def replace_spans(docs: DataFrame, spans: Column) -> DataFrame:
    """Replace the given spans in ``text``, and update ``n_chars`` if that column exists.

    ``spans`` is a sorted array of non-overlapping ``start_byte, end_byte, replacement`` structs.
    Rows without spans are unchanged. Slicing by byte offset keeps the cost linear, since locating
    a code point requires scanning from the start of the text.
    """

    def apply_edit(edit: Column) -> Column:
        def gap_before(index: Column, end: Column) -> Column:
            start = F.coalesce(F.get(edit.spans, index - 1).end_byte, F.lit(0))
            return F.substring(edit.data, start + 1, end - start).cast("string")

        segments = F.transform(
            edit.spans,
            lambda span, i: F.concat(gap_before(i, span.start_byte), span.replacement),
        )
        return F.concat(
            F.array_join(segments, ""),
            gap_before(F.size(edit.spans), F.length(edit.data)),
        )

    spans_col = unique_column_name(docs, "spans")
    text_bytes = F.col("text").cast("binary")
    # Passing the bytes through a lambda makes Spark convert the text once, not once per span.
    edits = F.array(F.struct(text_bytes.alias("data"), F.col(spans_col).alias("spans")))
    has_spans = F.size(spans_col) > 0
    edited = docs.withColumn(spans_col, spans).withColumn(
        "text",
        F.when(has_spans, F.transform(edits, apply_edit)[0]).otherwise(F.col("text")),
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        edited = edited.withColumn(
            "n_chars", F.when(has_spans, length).otherwise(F.col("n_chars"))
        )
    return edited.drop(spans_col)
