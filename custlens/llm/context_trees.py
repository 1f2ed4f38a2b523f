"""Byte-level context trees for prediction by partial matching (PPM), stored as n-gram counts.

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after an escape from each longer context. The escape count is the
number of distinct successors of the context (method C), and successors ruled out by an escape are
excluded from the shorter context. Trees are not pruned, and no process holds an entire tree.

A byte sequence is packed into an integer: a sentinel 1 followed by the bytes, oldest first. The
empty context is therefore 1, and the context of an n-gram is the n-gram shifted right by one byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.llm.batches import TextBytes, iter_chunk_slices, to_text_bytes
from custlens.runtime import materialize

# Each distinct n-gram is counted or looked up once per chunk, so larger chunks save work.
GRAM_CHUNK_BYTES = 2**20

_MAX_ORDER = 6
_EMPTY_CONTEXT = 1
_COUNTS_PER_SLICE = 2_000_000
# Multiples of this sum without floating-point error, so results are independent of aggregation order.
_BIT_COST_RESOLUTION = 2.0**-24


@dataclass(frozen=True)
class ContextTree:
    """Precomputed bit costs of the observed n-grams and the escapes for one language."""

    grams: pd.Index
    gram_bits: np.ndarray
    contexts: pd.Index
    escape_bits: np.ndarray

    @classmethod
    def freeze(cls, grams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Convert counts to bit costs. ``grams`` must include every suffix of each n-gram.

        The bytes excluded by an escape depend only on the context being escaped from, so the
        renormalisation of the shorter context is included in the escape cost.
        """
        gram_index = pd.Index(grams)
        context_ids, contexts = pd.factorize(grams >> 8)
        n_successors = np.bincount(context_ids)
        context_totals = np.bincount(context_ids, counts) + n_successors

        has_context = grams >> 8 != _EMPTY_CONTEXT
        suffix_idx = gram_index.get_indexer(_drop_oldest_byte(grams[has_context]))
        backoff_prob = np.full(len(grams), 1 / 256)
        backoff_prob[has_context] = (
            counts[suffix_idx] / context_totals[context_ids[suffix_idx]]
        )
        remaining_mass = 1 - np.bincount(context_ids, backoff_prob)
        escape_bits = -np.log2(n_successors / context_totals / remaining_mass)
        return cls(
            gram_index,
            -np.log2(counts / context_totals[context_ids]),
            pd.Index(contexts),
            escape_bits,
        )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the exact code length of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        while pending.size:
            gram_idx = self.grams.get_indexer(grams)
            bits[pending[gram_idx >= 0]] += self.gram_bits[gram_idx[gram_idx >= 0]]
            pending = pending[gram_idx < 0]
            grams = grams[gram_idx < 0]
            context_idx = self.contexts.get_indexer(grams >> 8)
            bits[pending[context_idx >= 0]] += self.escape_bits[
                context_idx[context_idx >= 0]
            ]
            is_unseen_byte = grams >> 8 == _EMPTY_CONTEXT
            bits[pending[is_unseen_byte]] += 8
            pending = pending[~is_unseen_byte]
            grams = _drop_oldest_byte(grams[~is_unseen_byte])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """N-gram counts (``lang, gram, n``) for all contexts of up to ``order`` bytes.

    ``roots`` is a local copy of the empty-context counts, at most 256 rows per language. Contexts
    ending in byte ``b`` form a branch, which is partitioned by the preceding byte into
    ``n_slices[b]`` slices.
    """

    order: int
    counts: DataFrame
    roots: pa.Table
    n_slices: list[int]

    @property
    def languages(self) -> list[str]:
        """The sorted language names. All cost arrays use this order."""
        return sorted(self.roots["lang"].unique().to_pylist())

    def costs(self, grams_df: DataFrame) -> DataFrame:
        """Return each ``gram`` with the cost in ``bits`` of its last byte in each language.

        An escape only drops the oldest byte of a context, so each n-gram is routed to a single
        slice of the trees, which contains all of its backoff contexts down to the root.
        """
        roots, languages = self.roots, self.languages

        def score_slice(query_grams: pa.Table, slice_counts: pa.Table) -> pa.Table:
            counts = pd.concat(
                [roots.to_pandas(), slice_counts.select(roots.column_names).to_pandas()]
            )
            bits = np.zeros((len(query_grams), len(languages)))
            for lang, lang_counts in counts.groupby("lang") if len(query_grams) else ():
                tree = ContextTree.freeze(
                    lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy()
                )
                bits[:, languages.index(lang)] = tree.bits(
                    query_grams["gram"].to_numpy()
                )
            rounded = (
                np.round(bits.ravel() / _BIT_COST_RESOLUTION) * _BIT_COST_RESOLUTION
            )
            cost_lists = pa.ListArray.from_arrays(
                np.arange(len(query_grams) + 1) * len(languages), rounded
            )
            return pa.table({"gram": query_grams["gram"], "bits": cost_lists})

        branch = _context_byte(1).alias("branch")
        n_slices = F.expr(f"array({', '.join(map(str, self.n_slices))})")[
            _context_byte(1)
        ]
        slice_id = _context_byte(2) % n_slices
        is_branch_root = F.shiftright("gram", 16) == _EMPTY_CONTEXT
        all_slices = F.sequence(F.lit(0), n_slices - 1)
        target_slices = F.explode(
            F.when(is_branch_root, all_slices).otherwise(F.array(slice_id))
        )
        queries_df = grams_df.select("gram", branch, slice_id.alias("slice"))
        sliced_counts_df = self.counts.where(
            F.shiftright("gram", 8) != _EMPTY_CONTEXT
        ).select("lang", "gram", "n", branch, target_slices.alias("slice"))
        cogrouped = queries_df.groupBy("branch", "slice").cogroup(
            sliced_counts_df.groupBy("branch", "slice")
        )
        return cogrouped.applyInArrow(score_slice, "gram long, bits array<double>")

    def commonest_grams(self, limit: int) -> DataFrame:
        """Return up to ``limit`` of the most frequent :func:`longest_grams` in the training data."""
        by_gram = self.counts.where("n_longest > 0").groupBy("gram")
        bucketed_df = by_gram.agg(
            F.floor(4 * F.log2(F.sum("n_longest"))).alias("grade")
        )
        bucket_sizes = (
            bucketed_df.groupBy("grade")
            .count()
            .toArrow()
            .sort_by([("grade", "descending")])
        )
        top_buckets = bucket_sizes["grade"].filter(
            np.cumsum(bucket_sizes["count"].to_numpy()) <= limit
        )
        return bucketed_df.where(F.col("grade").isin(top_buckets.to_pylist())).select(
            "gram"
        )


def train_language_model(docs_df: DataFrame, order: int = 4) -> LanguageModel:
    """Train a model by counting contexts of up to ``order`` bytes in ``text`` for each ``lang``.

    Rows with a null ``lang`` or a null or empty text are skipped, and duplicate rows are counted
    each time. Other columns are ignored. Empty input yields a model with no languages.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {_MAX_ORDER}.")
    counts_df = materialize(
        _count_grams(docs_df.where("lang IS NOT NULL").select("lang", "text"), order)
    )
    roots_df = counts_df.where(F.shiftright("gram", 8) == _EMPTY_CONTEXT).select(
        "lang", "gram", "n"
    )
    return LanguageModel(
        order, counts_df, roots_df.toArrow(), _allocate_slices_by_branch(counts_df)
    )


def longest_grams(texts: TextBytes, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte, with up to ``order`` context bytes from the same text."""
    padded = np.concatenate([np.zeros(order, np.uint8), texts.data])
    grams = np.ones(len(texts.data), np.int64)
    for step in range(order + 1):
        grams <<= 8
        grams |= padded[step : step + len(grams)]
    for position in range(order):
        indices = texts.offsets[:-1][np.diff(texts.offsets) > position] + position
        sentinel = 256 ** (position + 1)
        grams[indices] = grams[indices] % sentinel + sentinel
    return grams


def _drop_oldest_byte(grams: np.ndarray) -> np.ndarray:
    sentinels = 256 ** np.arange(_MAX_ORDER + 2)
    sentinel = sentinels[np.searchsorted(sentinels, grams, "right") - 2]
    return grams & (sentinel - 1) | sentinel


def _context_byte(lag: int) -> Column:
    """Return the byte ``lag`` positions before the last byte of ``gram``."""
    return F.shiftright("gram", 8 * lag).bitwiseAND(255).cast("int")


def _allocate_slices_by_branch(counts_df: DataFrame) -> list[int]:
    """Allocate slices in proportion to branch size, as the space character's branch is heavily skewed."""
    branch_sizes = dict(counts_df.groupBy(_context_byte(1)).count().collect())
    n_partitions = int(counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = min(
        sum(branch_sizes.values()) // n_partitions + 1, _COUNTS_PER_SLICE
    )
    return [
        min(math.ceil(branch_sizes.get(byte, 1) / rows_per_slice), 256)
        for byte in range(256)
    ]


def _count_grams(docs_df: DataFrame, order: int) -> DataFrame:
    """Return ``lang, gram, n`` for all lengths, rolled up from the longest-gram counts ``n_longest``."""

    def count_longest_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk_slice in iter_chunk_slices(texts, GRAM_CHUNK_BYTES):
                    grams, n = np.unique_counts(
                        longest_grams(to_text_bytes(texts[chunk_slice]), order)
                    )
                    yield pa.record_batch(
                        {"lang": pa.repeat(lang, len(n)), "full": grams, "n": n}
                    )

    sentinels = F.array(
        *[F.lit(256**length).cast("long") for length in range(1, order + 2)]
    )
    return (
        docs_df.mapInArrow(count_longest_grams, "lang string, full long, n long")
        .groupBy("lang", "full")
        .agg(F.sum("n").alias("n"))
        .withColumn("lead", F.explode(sentinels))
        .where(F.col("lead") <= F.col("full"))
        .withColumn("gram", F.col("full") % F.col("lead") + F.col("lead"))
        .withColumn(
            "n_longest", F.when(F.col("gram") == F.col("full"), F.col("n")).otherwise(0)
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"), F.sum("n_longest").alias("n_longest"))
    )
