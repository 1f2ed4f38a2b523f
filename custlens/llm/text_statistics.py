"""Surface-level text statistics that are independent of language and topic."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from custlens.llm.batches import TextBytes, segment_sums, to_text_bytes, make_text_udf
from custlens.llm.hashing import (
    Words,
    byte_class,
    find_words,
    shingle_hashes,
    sorted_set,
)

_BYTE_CLASS_PATTERNS = {
    "upper_case": rb"[A-Z]",
    "digits": rb"[0-9]",
    "punctuation": rb"[.,;:?]",
    "exclamations": rb"!",
    "symbols": rb"[#$%&*+/<=>@\\^_`{|}~\[\]]",
    "white_space": rb"\s",
    "line_breaks": rb"\n",
    "letters": rb"[A-Za-z\x80-\xff]",
}
_WORD_RATIO_NAMES = (
    "short_words",
    "repeated_words",
    "top_word",
    "stutters",
    "repeated_triples",
)

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    *_BYTE_CLASS_PATTERNS,
    *_WORD_RATIO_NAMES,
)

_BYTE_CLASS_TABLE = np.column_stack(
    [byte_class(pattern) for pattern in _BYTE_CLASS_PATTERNS.values()]
)
_WORD_BYTES = byte_class(rb"\S")
_SHORT_WORD_BYTES = 3


def text_statistics(text: Column | str) -> Column:
    """Compute statistics over the full text, as an array in ``STATISTIC_NAMES`` order.

    Null text is treated as empty. Ratios are square-root transformed to stabilise their variance.
    """
    return make_text_udf(_measure, "array<double>")(text)


def _measure(texts: pa.Array) -> pa.Array:
    text_bytes = to_text_bytes(texts)
    words = find_words(text_bytes, _WORD_BYTES)
    n_words = np.diff(words.offsets)
    mean_word_length = segment_sums(
        words.ends - words.starts, words.offsets
    ) / np.maximum(n_words, 1)
    ratios = np.hstack([_byte_class_ratios(text_bytes), _word_ratios(words)])
    stats = np.column_stack(
        [np.log1p(n_words), np.log1p(mean_word_length), np.sqrt(ratios)]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(STATISTIC_NAMES), stats.ravel()
    )


def _byte_class_ratios(texts: TextBytes) -> np.ndarray:
    byte_counts = [
        np.bincount(texts.data[a:b], minlength=256) for a, b in pairwise(texts.offsets)
    ]
    class_counts = np.reshape(byte_counts, (-1, 256)) @ _BYTE_CLASS_TABLE
    return class_counts / np.maximum(np.diff(texts.offsets), 1)[:, None]


def _word_ratios(words: Words) -> np.ndarray:
    is_short = words.ends - words.starts <= _SHORT_WORD_BYTES
    trigrams_per_text = shingle_hashes(words.hashes, words.offsets, 3)
    counts = []
    for (start, stop), trigrams in zip(
        pairwise(words.offsets), trigrams_per_text, strict=True
    ):
        hashes = words.hashes[start:stop]
        word_counts = np.unique_counts(hashes).counts
        counts.append(
            (
                np.count_nonzero(is_short[start:stop]),
                len(hashes) - len(word_counts),
                word_counts.max(initial=1) - 1,
                np.count_nonzero(hashes[1:] == hashes[:-1]),
                len(trigrams) - len(sorted_set(trigrams)),
            )
        )
    n_words = np.maximum(np.diff(words.offsets), 1)
    return np.reshape(counts, (-1, len(_WORD_RATIO_NAMES))) / n_words[:, None]
