"""Word shingle sets, bottom-k sketches and Jaccard similarity for text columns.

Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than the shingle size
yields a single shingle. A null text or one without words yields none.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from custlens.llm.batches import to_list_array, to_text_bytes, make_text_udf
from custlens.llm.hashing import byte_class, find_words, shingle_hashes, sorted_set

_WORD_BYTES = byte_class(rb"\S")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have a Jaccard similarity >= ``percent``.

    A sketch holds the ``sketch_size`` smallest hashes of a set. ``miss_chance`` is the sketch
    filter's false negative rate at the threshold; the rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must be from 1 to 100."
            )
        if self.least_estimate == 0:
            raise ValueError(
                "This threshold and miss_chance need a larger sketch_size."
            )

    @property
    def threshold(self) -> Fraction:
        """The minimum Jaccard similarity for two texts to match."""
        return Fraction(self.percent, 100)

    @property
    def least_estimate(self) -> Fraction:
        """The minimum sketch estimate that requires exact verification, from the binomial CDF."""
        k, p = self.sketch_size, self.threshold
        cdf = accumulate(
            math.comb(k, m) * p**m * (1 - p) ** (k - m) for m in range(k + 1)
        )
        return Fraction(sum(probability <= self.miss_chance for probability in cdf), k)


def meets_threshold(count: Column, min_ratio: Fraction, total: Column) -> Column:
    """Check ``count >= min_ratio * total`` using integer arithmetic."""
    return (
        count.cast("long") * min_ratio.denominator
        >= total.cast("long") * min_ratio.numerator
    )


def summarize_shingle_set(text: Column | str, config: SimilarityConfig) -> Column:
    """Return a struct of the shingle set's size (``n_shingles``), ``digest`` and ``sketch``."""

    def sketch_shingles(texts: pa.Array) -> pa.Array:
        sets = _hash_shingle_sets(texts, config.shingle_words)
        sizes = pa.array([len(hashes) for hashes in sets], pa.int64())
        digests = pa.array(
            [hashlib.sha256(hashes).digest()[:16] for hashes in sets], pa.binary()
        )
        sketches = to_list_array([hashes[: config.sketch_size] for hashes in sets])
        field_names = ["n_shingles", "digest", "sketch"]
        return pa.StructArray.from_arrays([sizes, digests, sketches], field_names)

    return_type = "struct<n_shingles:long,digest:binary,sketch:array<long>>"
    return make_text_udf(sketch_shingles, return_type)(text)


def hash_shingle_set(text: Column | str, config: SimilarityConfig) -> Column:
    """Return the hashes of all distinct shingles in a text."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        return to_list_array(_hash_shingle_sets(texts, config.shingle_words))

    return make_text_udf(hash_shingles, "array<long>")(text)


def may_be_similar(
    left: Column | str, right: Column | str, config: SimilarityConfig
) -> Column:
    """Check whether the Jaccard estimate from two sketches is high enough to need verification.

    The estimate is the fraction of the union's sketch that appears in both input sketches.
    """
    union = F.slice(F.sort_array(F.array_union(left, right)), 1, config.sketch_size)
    intersection = F.array_intersect(F.array_intersect(left, right), union)
    return meets_threshold(F.size(intersection), config.least_estimate, F.size(union))


def are_similar(
    left: Column | str, right: Column | str, config: SimilarityConfig
) -> Column:
    """Check exact Jaccard similarity against the threshold, using shingles rather than hashes."""

    def verify_jaccard(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        @lru_cache(maxsize=4)
        def to_shingles(text: bytes | None) -> set[tuple[bytes, ...]]:
            words = (text or b"").lower().split()
            return set(
                zip(*(words[i:] for i in range(min(config.shingle_words, len(words)))))
            )

        def is_match(set_a: set, set_b: set) -> bool:
            overlap = len(set_a & set_b)
            return overlap > 0 and 100 * overlap >= config.percent * (
                len(set_a) + len(set_b) - overlap
            )

        pairs = zip(
            left_texts.cast(pa.binary()).to_pylist(),
            right_texts.cast(pa.binary()).to_pylist(),
        )
        return pa.array(
            [is_match(to_shingles(a), to_shingles(b)) for a, b in pairs], pa.bool_()
        )

    return make_text_udf(verify_jaccard, "boolean")(left, right)


def _hash_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = find_words(to_text_bytes(texts), _WORD_BYTES)
    return list(
        map(sorted_set, shingle_hashes(words.hashes, words.offsets, shingle_words))
    )
