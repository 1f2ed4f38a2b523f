"""Compact digests of operator outputs, for comparing runs without diffing entire corpora."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.llm import chat
from custlens.llm.secret_scans import SECRET_PATTERNS


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Parse formatted conversations and hash each one's turns and the text included in the loss.

    SHA-256 digests cannot be combined from partial digests, so the text of a multi-part
    conversation is collected and concatenated first. Single-part conversations are hashed before
    the shuffle.
    """
    lines = F.transform(
        "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    parts = (
        transcripts.withColumn(
            "turns", chat.parse_turns(F.col("formatted"), F.col("open_role"))
        )
        .withColumn("turns_text", F.array_join(lines, ""))
        .withColumn(
            "loss_text", chat.extract_loss_text(F.col("formatted"), F.col("loss_spans"))
        )
    )

    def hash_text(text_col: str) -> Column:
        is_single_part = F.col("n_parts") == 1
        part_texts = F.collect_list(
            F.when(~is_single_part, F.struct("part", F.col(text_col).alias("text")))
        )
        multipart_digest = F.sha2(F.array_join(F.sort_array(part_texts).text, ""), 256)
        return F.coalesce(
            F.max(F.when(is_single_part, F.sha2(text_col, 256))), multipart_digest
        )

    return parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        hash_text("turns_text").alias("turns_sha256"),
        F.sum(F.length("loss_text")).alias("loss_chars"),
        hash_text("loss_text").alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )


def secret_digests(scan_results: DataFrame) -> DataFrame:
    """Count each document's secrets by conclusive kind and by verdict, and list their spans.

    Each span covers the full match. Spans are ordered by start offset, then by kind.
    """
    conclusive_kinds = [
        pattern.name for pattern in SECRET_PATTERNS if pattern.conclusive
    ]
    kind_order = F.lit([pattern.name for pattern in SECRET_PATTERNS])

    def count_secrets(field: str, value: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret[field] == value)
        return F.size(matches).cast("long").alias(f"n_{value}")

    def to_sortable_span(secret: Column) -> Column:
        text = F.concat_ws(":", secret.kind, secret.match_start, secret.end).alias(
            "text"
        )
        return F.struct(
            secret.match_start, F.array_position(kind_order, secret.kind), text
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span)).text, ","
        )

    conclusive_secrets = F.filter(
        "secrets", lambda secret: secret.kind.isin(conclusive_kinds)
    )
    return scan_results.select(
        "doc_id",
        *[count_secrets("kind", name) for name in conclusive_kinds],
        F.sha2(format_spans(conclusive_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("verdict", "live"),
        count_secrets("verdict", "example"),
    )


def round_trip_digests(round_trip: Column) -> Column:
    """Return a struct of the token count and the digests of ``token_ids`` and ``decoded``.

    Token ids are hashed as little-endian unsigned 32-bit integers.
    """

    def digest_round_trip(batch: pa.Array) -> pa.Array:
        token_ids, decoded = batch.flatten()
        payloads = [
            (row.values.to_numpy().astype("<u4") for row in token_ids),
            (text.as_py().encode() for text in decoded),
        ]
        digests = [
            pa.array(hashlib.sha256(x).hexdigest() for x in rows) for rows in payloads
        ]
        field_names = ["n_tokens", "ids_sha256", "decoded_sha256"]
        return pa.StructArray.from_arrays(
            [token_ids.value_lengths().cast(pa.int64()), *digests], field_names
        )

    return_type = "struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>"
    return F.arrow_udf(digest_round_trip, return_type)(round_trip)
