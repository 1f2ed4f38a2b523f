"""Credential detection and masking using only native Spark expressions.

Regex patterns find candidates, which are then classified by their distribution across the corpus.
A value found under many owners is a widely copied ``example``. One confined to a few is ``live``,
unless it is an obvious ``placeholder``. Matches of conclusive patterns are reported regardless of
verdict; strings that only look random are reported only if live. Values are hashed on extraction,
so no plaintext credential is shuffled or stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.llm.rows import replace_spans, unique_column_name, with_lookup_column
from custlens.operators.joins import lookup_join
from custlens.runtime import materialize


class SecretPattern(NamedTuple):
    """A regex rule for detecting one kind of secret.

    Capture group ``group`` of ``pattern`` holds the value, which must be ASCII, end where the full
    match ends, and match the ``check`` regex.
    """

    name: str
    pattern: str
    group: int = 0
    check: str = ""
    conclusive: bool = True


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        check="^.{12}",
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
    SecretPattern(
        "opaque",
        r"(?<![\w-])[\w-]{20,}",
        check="^(?=.*[a-z])(?=.*[A-Z])(?:[^0-9]*+[0-9]++){3}",
        conclusive=False,
    ),
)

MASKS_BY_VERDICT = {
    "live": "[SECRET]",
    "example": "[EXAMPLE]",
    "placeholder": "[EXAMPLE]",
}

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|(.)\1{7}"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Owner and repository column names, and the thresholds for classifying a value as an example.

    By default each document is its own repository, owned by its source. Repositories are counted
    per owner, and null counts as a distinct owner or repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, sorted by start, then ``SECRET_PATTERNS`` order.

    Each secret has a ``kind``, the ``start`` and exclusive ``end`` of its value in code points, a
    ``value_sha256``, corpus-wide ``n_repositories`` and ``n_owners`` counts, and a ``verdict``.
    The full match runs from ``match_start`` to ``end`` and includes the key name in an assignment.
    Matches of the same kind never overlap; matches of different kinds may.

    Null or empty texts have no secrets. Duplicate rows each get the same result and are counted
    once. Other columns are ignored, and empty input produces empty output.
    """
    sort_keys = ("start", "kind_number")
    fields = (
        "kind",
        "start",
        "end",
        "value_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    secret = F.struct(*fields, "match_start").alias("secret")
    sorted_secrets = F.sort_array(F.collect_list(F.struct(*sort_keys, secret)))
    secrets = materialize(
        _classify_secrets(docs, ownership).groupBy("row").agg(sorted_secrets.secret)
    )
    row_keys = docs.select("doc_id", _row_key(ownership).alias("row"))
    return with_lookup_column(row_keys, F.col("row"), secrets, "secrets").select(
        "doc_id", F.coalesce("secrets", F.array()).alias("secrets")
    )


def mask_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    live_only: bool = False,
) -> DataFrame:
    """Return all rows and columns, with each secret replaced by the mask for its verdict.

    Overlapping secrets are merged under one mask, which is the live mask if any of them is live.
    A widely leaked key may still be valid, so examples are masked too unless ``live_only`` is set.
    """
    is_live = F.col("verdict") == "live"
    span_window = Window.partitionBy("row").orderBy("start", "kind_number")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    mask_map = F.create_map(
        *[F.lit(part) for entry in MASKS_BY_VERDICT.items() for part in entry]
    )
    edits = materialize(
        _classify_secrets(docs, ownership)
        .filter(is_live | F.lit(not live_only))
        .withColumn("opens_run", F.col("start") >= prev_max_end)
        .withColumn("run", F.count_if("opens_run").over(span_window))
        .groupBy("row", "run")
        .agg(
            F.min("start_byte").alias("start_byte"),
            F.max("end_byte").alias("end_byte"),
            mask_map[F.max_by("verdict", F.struct(is_live, "verdict"))].alias(
                "replacement"
            ),
        )
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start_byte", "end_byte", "replacement"))
            )
        )
    )
    edits_col = unique_column_name(docs, "edits")
    with_edits = with_lookup_column(docs, _row_key(ownership), edits, edits_col)
    return replace_spans(with_edits, F.col(edits_col)).drop(edits_col)


def _row_key(ownership: OwnershipConfig) -> Column:
    """Build a join key that distinguishes rows even when ids are null or duplicated."""
    ownership_json = F.to_json(F.struct(*_ownership_columns(ownership)))
    return F.struct("doc_id", F.xxhash64("text", ownership_json).alias("content"))


def _ownership_columns(ownership: OwnershipConfig) -> list[Column]:
    return [
        F.col(ownership.owner).alias("owner"),
        F.col(ownership.repository).alias("repository"),
    ]


def _classify_secrets(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return one row per secret, with its owner and repository counts and its verdict."""
    candidates = materialize(_find_candidates(docs, ownership))
    # Aggregate in stages so that rows for a hot value are combined map-side before each shuffle.
    ownership_counts = materialize(
        candidates.select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    is_example = (F.col("n_owners") >= ownership.example_owners) & (
        F.col("n_repositories") >= ownership.example_repositories
    )
    verdict = F.when(is_example, "example").when(F.col("is_placeholder"), "placeholder")
    return (
        lookup_join(candidates, ownership_counts, ["value_sha256"])
        .withColumn("verdict", verdict.otherwise("live"))
        .filter(F.col("conclusive") | (F.col("verdict") == "live"))
    )


def _find_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return the matches that pass validation, with offsets from a cumulative sum of ``step``."""
    matches = F.concat(
        *[_extract_matches(F.col("text"), rule) for rule in SECRET_PATTERNS]
    )
    cumulative_window = Window.partitionBy("row", "kind_number").orderBy("match_number")
    return (
        docs.select(
            _row_key(ownership).alias("row"), *_ownership_columns(ownership), "text"
        )
        .select("row", "owner", "repository", F.inline(matches))
        .distinct()
        .withColumn("end", F.sum("step").over(cumulative_window).cast("int"))
        .withColumn("end_byte", F.sum("step_bytes").over(cumulative_window).cast("int"))
        .filter("passes")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("start_byte", F.col("end_byte") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .drop("match_number", "step", "step_bytes", "passes", "length", "match_length")
    )


def _extract_matches(text: Column, rule: SecretPattern) -> Column:
    """Extract all matches of ``rule``; ``step`` is the distance between consecutive match ends."""

    def build_match_struct(match: Column, index: Column) -> Column:
        segment = F.concat(match.gap, match.whole)
        return F.struct(
            F.lit(rule.name).alias("kind"),
            F.lit(SECRET_PATTERNS.index(rule)).alias("kind_number"),
            F.lit(rule.conclusive).alias("conclusive"),
            index.alias("match_number"),
            F.length(segment).alias("step"),
            F.octet_length(segment).alias("step_bytes"),
            F.length(match.value).alias("length"),
            F.length(match.whole).alias("match_length"),
            F.sha2(match.value, 256).alias("value_sha256"),
            match.value.rlike(rule.check).alias("passes"),
            match.value.rlike(_PLACEHOLDER_PATTERN).alias("is_placeholder"),
        )

    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )
    matches = F.transform(
        F.filter(parts, lambda match: match.whole.isNotNull()), build_match_struct
    )
    return F.when(text.rlike(rule.pattern), matches).otherwise(F.array())
