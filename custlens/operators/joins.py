"""Skew-aware joins between fact tables and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.runtime import materialize

BROADCAST_BYTES_KEY = "spark.custlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_MAX_HOT_KEYS = 100_000
_ROWS_PER_SALT = 1_000_000
_STREAM_SALTS = 16
_FACTS_PER_TASK = 2_000_000
_LOOKUP_BYTES_PER_TASK = 16 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated hash table size fits the session's broadcast limit."""
    (size_bytes,) = df.select(F.sum(_estimate_row_bytes(df))).first()
    return (size_bytes or 0) <= _broadcast_limit(df)


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    return F.octet_length(F.struct(df["*"]).cast("string")) + 8 * (len(df.columns) + 3)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup``, avoiding task skew from hot keys.

    Broadcasts ``lookup`` if it fits the broadcast limit, which avoids shuffling ``facts``.
    Otherwise uses a salted join. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    Scans ``lookup`` twice.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how)


def partial_broadcast_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    n_facts: str | None = None,
) -> DataFrame:
    """Join like :func:`lookup_join`, for fact tables that are cheaper to rescan than to shuffle.

    If ``lookup`` is too large to broadcast in full, the most frequent keys are broadcast up to the
    size limit, and only fact rows with the remaining keys are shuffled. ``how`` is ``inner`` or
    ``left``. Scans ``lookup`` twice and ``facts`` up to four times.

    If ``lookup`` already has a column with the fact row count per key, pass its name as ``n_facts``
    to save a scan and shuffle of ``facts``. That column is dropped from the result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, not {how}")
    lookup_values = lookup.drop(n_facts) if n_facts else lookup
    if fits_broadcast(lookup_values):
        return facts.join(F.broadcast(lookup_values), key, how)
    non_null_facts = facts.filter(F.isnotnull(key))
    flagged_lookup = lookup.withColumn("_found", F.lit(True))
    if n_facts:
        lookup_with_counts = materialize(
            flagged_lookup.withColumnRenamed(n_facts, "_uses")
        )
    else:
        key_counts = non_null_facts.groupBy(key).agg(F.count("*").alias("_uses"))
        lookup_with_counts = materialize(key_counts.join(flagged_lookup, key, "left"))
    frequency_threshold = _broadcast_frequency_threshold(lookup_with_counts)
    is_frequent = F.col("_uses") > frequency_threshold
    frequent_lookup = lookup_with_counts.filter(is_frequent)
    rare_lookup = lookup_with_counts.filter(~is_frequent & F.col("_found"))

    if how == "left":
        broadcast_joined = facts.join(F.broadcast(frequent_lookup), key, how).filter(
            is_frequent | F.isnull(key)
        )
    else:
        broadcast_joined = facts.join(
            F.broadcast(frequent_lookup.filter("_found")), key
        )
    rare_facts = non_null_facts.join(
        F.broadcast(frequent_lookup.select(key)), key, "left_anti"
    )
    if frequency_threshold > _ROWS_PER_SALT:
        shuffle_joined = salted_join(rare_facts, rare_lookup, [key], how)
    else:
        # A shuffle hash join streams the fact rows; a sort-merge join would buffer them in memory.
        n_partitions = _num_join_partitions(lookup_with_counts.filter(~is_frequent))
        build_side = rare_lookup.repartition(n_partitions, key).hint("shuffle_hash")
        shuffle_joined = rare_facts.repartition(n_partitions, key).join(
            build_side, key, how
        )
    return broadcast_joined.unionByName(shuffle_joined).drop("_uses", "_found")


def _num_join_partitions(lookup_with_counts: DataFrame) -> int:
    """Return a partition count that bounds the lookup bytes and fact rows per task."""
    row_bytes = _estimate_row_bytes(lookup_with_counts.drop("_uses", "_found"))
    n_facts, size_bytes = lookup_with_counts.select(
        F.sum("_uses"), F.sum(row_bytes)
    ).first()
    parallelism = lookup_with_counts.sparkSession.sparkContext.defaultParallelism
    return max(
        parallelism,
        (n_facts or 0) // _FACTS_PER_TASK,
        (size_bytes or 0) // _LOOKUP_BYTES_PER_TASK,
    )


def _broadcast_frequency_threshold(lookup_with_counts: DataFrame) -> int:
    """Return the lowest threshold such that rows with ``_uses`` above it fit the broadcast limit.

    ``n`` fact rows have fewer than ``sqrt(2 * n)`` distinct key frequencies, so collecting is safe.
    """
    bytes_by_frequency = lookup_with_counts.groupBy("_uses").agg(
        F.sum(_estimate_row_bytes(lookup_with_counts.drop("_uses", "_found")))
    )
    remaining_bytes = _broadcast_limit(lookup_with_counts)
    for frequency, size_bytes in sorted(bytes_by_frequency.collect(), reverse=True):
        if (remaining_bytes := remaining_bytes - size_bytes) < 0:
            return frequency
    return 0


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key (including null) in proportion to its row count.

    Only lookup rows for hot keys are replicated, once per salt. A fact row's salt is derived from
    its input partition ID, which spreads even duplicate rows and is stable across task retries.
    Scans the join keys of ``facts`` twice. Streaming input cannot be counted in advance, so every
    key gets a fixed number of salts.
    """
    hot_keys = None if facts.isStreaming else _find_hot_keys(facts, on, rows_per_salt)

    def with_salt_count(df: DataFrame) -> DataFrame:
        if hot_keys is None:
            return df.withColumn("_salts", F.lit(_STREAM_SALTS))
        join_condition = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in on]
        joined = df.join(F.broadcast(hot_keys), join_condition, "left")
        return joined.select(
            *df.columns, F.coalesce("_salts", F.lit(1)).alias("_salts")
        )

    fact_salt = F.expr("pmod(spark_partition_id(), _salts)")
    exploded_salts = F.expr("explode(sequence(0, _salts - 1))")
    salted_facts = with_salt_count(facts).withColumn("_salt", fact_salt).drop("_salts")
    salted_lookup = (
        with_salt_count(lookup).withColumn("_salt", exploded_salts).drop("_salts")
    )
    return salted_facts.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def _find_hot_keys(
    facts: DataFrame, on: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return keys that need multiple salts, raising rows per salt as needed to bound the key count."""
    skewed_keys = materialize(
        facts.groupBy(*on).count().filter(F.col("count") > rows_per_salt)
    )
    (n_skewed_rows,) = skewed_keys.select(F.sum("count")).first()
    salt_bucket_size = max(rows_per_salt, (n_skewed_rows or 0) // _MAX_HOT_KEYS)
    return skewed_keys.filter(F.col("count") > salt_bucket_size).select(
        *[F.col(key).alias(f"_hot_{key}") for key in on],
        F.ceil(F.col("count") / salt_bucket_size).cast("int").alias("_salts"),
    )
