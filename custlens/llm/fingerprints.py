"""Document fingerprinting with FracMinHash (scaled MinHash) sketches.

A sketch retains every shingle hash below a fixed fraction of the hash range. Each shingle is sampled
independently of the rest of its text, so sketches grow with text length, can be merged by set
union, and can estimate the containment of a short text in a much longer one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.llm.batches import to_list_array, to_text_bytes, make_text_udf
from custlens.llm.hashing import scramble, shingle_hashes, sorted_set
from custlens.operators.joins import lookup_join
from custlens.runtime import materialize

_MAX_HASH = 2**63 - 1
_BYTE_HASHES = scramble(np.arange(256))


@dataclass(frozen=True)
class SketchConfig:
    """Settings for sampling one in ``scale`` shingles of ``shingle_bytes`` UTF-8 bytes each.

    Byte shingles also work for scripts written without spaces. Sketches are only comparable if they
    were built with the same config.
    """

    shingle_bytes: int = 12
    scale: int = 32

    @property
    def ceiling(self) -> int:
        """The inclusive upper threshold for retained hashes."""
        return _MAX_HASH // self.scale


def fingerprint_documents(
    docs_df: DataFrame, config: SketchConfig = SketchConfig()
) -> DataFrame:
    """Add or overwrite the :func:`sketch` column and its hex-encoded ``fingerprint``.

    Both depend only on the text. Duplicate rows are preserved, and empty input yields empty output.
    """
    sketched_df = docs_df.withColumn("sketch", sketch("text", config))
    return sketched_df.withColumn("fingerprint", sketch_to_hex("sketch"))


def sketch(text: Column | str, config: SketchConfig = SketchConfig()) -> Column:
    """Return the sampled shingle hashes of the full text, in ascending order.

    A null or empty text has an empty sketch, and a text shorter than a shingle is treated as one
    shingle. If no hash is below the threshold, the minimum hash is kept so that short texts do not
    all get the same sketch.
    """

    def sample_hashes(hashes: np.ndarray) -> np.ndarray:
        hashes = hashes & _MAX_HASH
        return sorted_set(
            hashes[hashes <= max(config.ceiling, hashes.min(initial=_MAX_HASH))]
        )

    def scaled_sketch(texts: pa.Array) -> pa.Array:
        data, offsets = to_text_bytes(texts)
        shingles = shingle_hashes(
            _BYTE_HASHES.take(data), offsets, config.shingle_bytes
        )
        return to_list_array([sample_hashes(hashes) for hashes in shingles])

    return make_text_udf(scaled_sketch, "array<long>")(text)


def sketch_to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def merge_sketches(
    left: Column | str, right: Column | str, config: SketchConfig = SketchConfig()
) -> Column:
    """Merge two sketches into the sketch of the union of their texts' shingles."""
    union = F.sort_array(F.array_union(left, right))
    return F.filter(union, lambda value, i: (value <= config.ceiling) | (i == 0))


def estimate_containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of the query's shingles present in the reference, from their sketches.

    An empty query scores 1 if the reference is also empty, and 0 otherwise.
    """
    containment = F.try_divide(
        F.size(F.array_intersect(query, reference)), F.size(query)
    )
    return F.coalesce(containment, (F.size(reference) == 0).cast("double"))


def estimate_corpus_containment(docs_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Estimate each document's ``containment`` in a corpus, returning one row per ``doc_id``.

    Both DataFrames must have a ``sketch`` column. The merged corpus sketch is stored as one row per
    hash rather than a single array, so it scales to any size. A document with no text scores 0.
    """
    corpus_hashes_df = materialize(
        corpus_df.select(F.explode("sketch").alias("hash")).distinct()
    )
    doc_hashes_df = docs_df.select("doc_id", F.explode_outer("sketch").alias("hash"))
    joined_df = lookup_join(
        doc_hashes_df,
        corpus_hashes_df.withColumn("found", F.lit(True)),
        ["hash"],
        "left",
    )
    return joined_df.groupBy("doc_id").agg(
        (F.count("found") / F.count("*")).alias("containment")
    )
