"""Language identification by minimum PPM code length.

The model is static, so the cost of a byte depends only on its n-gram. Costs of the most frequent
n-grams are broadcast and summed while scanning the texts. The remaining n-grams are looked up in
the distributed context trees and added afterwards. Texts are never shuffled, and the broadcast size
affects only where a cost is looked up, not the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.llm.batches import segment_sums, to_text_bytes, make_text_udf
from custlens.llm.context_trees import GRAM_CHUNK_BYTES, LanguageModel, longest_grams
from custlens.operators.joins import lookup_join
from custlens.runtime import materialize

UNDETERMINED_LANGUAGE = "und"
BROADCAST_BYTES = 16 * 2**20

_SCAN_TYPES = {
    "n_bytes": "long",
    "has_letter": "boolean",
    "bits": "array<double>",
    "rare": "array<struct<gram:long,n:long>>",
}


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, bits_per_byte`` for each row, based only on its text.

    ``score`` is the posterior probability of the predicted language under a uniform prior. Ties are
    broken alphabetically. A high ``bits_per_byte`` suggests a language the model was not trained
    on. The result is ``und`` with score 0 if the text is null or has no letters, or if the model is
    empty. Duplicate rows are preserved, other columns are ignored, and empty input yields empty
    output.
    """
    code_lengths_df = compute_code_lengths(docs_df, model, broadcast_bytes)
    languages = F.lit(model.languages).cast("array<string>")
    best_language = F.get(
        languages, F.array_position("bits", F.col("least")).cast("int") - 1
    )
    normaliser = F.expr(
        "aggregate(bits, 0D, (total, own) -> total + pow(2, least - own))"
    )
    return code_lengths_df.withColumn(
        "least", F.when(F.col("has_letter"), F.array_min("bits"))
    ).select(
        "doc_id",
        F.coalesce(best_language, F.lit(UNDETERMINED_LANGUAGE)).alias("lang_pred"),
        F.when(F.col("least").isNull(), 0.0).otherwise(1 / normaliser).alias("score"),
        F.try_divide("least", "n_bytes").alias("bits_per_byte"),
    )


def compute_code_lengths(
    docs_df: DataFrame, model: LanguageModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return each row's ``doc_id, n_bytes, has_letter`` and total code length in ``bits`` per language.

    A null text is treated as empty and costs zero bits.
    """
    scan_result = _make_scan_udf(model, broadcast_bytes)("text").alias("scan")
    # Assign row ids before the checkpoint so that task retries cannot change them.
    row_id = F.monotonically_increasing_id().alias("row")
    scanned_df = materialize(
        docs_df.select("doc_id", scan_result).select("doc_id", "scan.*", row_id)
    )

    rare_grams_df = scanned_df.select("row", F.inline("rare"))
    costs_df = materialize(model.costs(rare_grams_df.select("gram").distinct()))
    language_sums = [
        F.sum(F.col("n") * F.col("bits")[i]) for i in range(len(model.languages))
    ]
    rare_bits = F.array(*language_sums).cast("array<double>").alias("rare_bits")
    rare_bits_df = (
        lookup_join(rare_grams_df, costs_df, ["gram"]).groupBy("row").agg(rare_bits)
    )
    total_bits = F.zip_with("bits", "rare_bits", lambda common, rare: common + rare)
    return scanned_df.join(rare_bits_df, "row", "left").select(
        "doc_id", "n_bytes", "has_letter", F.coalesce(total_bits, "bits").alias("bits")
    )


def _make_scan_udf(model: LanguageModel, broadcast_bytes: int) -> Callable[..., Column]:
    """Build a UDF that sums the ``bits`` of a text's common n-grams and lists its ``rare`` n-grams."""
    order = model.order
    n_languages = len(model.languages)
    common_grams = model.costs(
        model.commonest_grams(broadcast_bytes // (8 + 8 * n_languages))
    ).toArrow()
    costs = (
        pc.list_flatten(common_grams["bits"])
        .to_numpy()
        .reshape(len(common_grams), n_languages)
    )
    # Lookup misses return index -1, so pad with a zero cost. Their actual cost is added later.
    padded_costs = np.pad(costs, [(0, 1), (0, 0)]).T.copy()
    sc = model.counts.sparkSession.sparkContext
    broadcast_costs = sc.broadcast(
        (pd.Index(common_grams["gram"].to_numpy()), padded_costs)
    )

    def sum_common_costs(texts: pa.Array) -> pa.Array:
        gram_index, costs_by_language = broadcast_costs.value
        text_bytes = to_text_bytes(texts)
        gram_ids, grams = pd.factorize(longest_grams(text_bytes, order))
        cost_idx = gram_index.get_indexer(grams)
        bits = [
            segment_sums(lang_costs.take(cost_idx).take(gram_ids), text_bytes.offsets)
            for lang_costs in costs_by_language
        ]
        columns = [
            pa.array(np.diff(text_bytes.offsets)),
            pc.match_substring_regex(texts, r"\pL").fill_null(False),
            pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * n_languages, np.ravel(bits, "F")
            ),
            _count_grams_per_text(grams, gram_ids, cost_idx < 0, text_bytes.offsets),
        ]
        return pa.StructArray.from_arrays(columns, list(_SCAN_TYPES))

    fields_ddl = ",".join(
        f"{name}:{data_type}" for name, data_type in _SCAN_TYPES.items()
    )
    return make_text_udf(sum_common_costs, f"struct<{fields_ddl}>", GRAM_CHUNK_BYTES)


def _count_grams_per_text(
    grams: np.ndarray, gram_ids: np.ndarray, gram_mask: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return per-text occurrence counts for the ``grams`` selected by ``gram_mask``."""
    positions = np.flatnonzero(gram_mask.take(gram_ids))
    text_ids = np.searchsorted(offsets, positions, "right") - 1
    pair_keys, counts = np.unique_counts(text_ids * len(grams) + gram_ids[positions])
    pair_text_ids, pair_gram_ids = np.divmod(pair_keys, len(grams))
    entries = pa.StructArray.from_arrays([grams[pair_gram_ids], counts], ["gram", "n"])
    return pa.ListArray.from_arrays(
        np.searchsorted(pair_text_ids, np.arange(len(offsets))), entries
    )
