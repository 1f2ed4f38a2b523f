"""Deterministic 64-bit hashing of the words and shingles in a chunk of texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from custlens.llm.batches import (
    TextBytes,
    lengths_to_offsets,
    segment_positions,
    segment_sums,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words(NamedTuple):
    """Each word's byte range and hash. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def byte_class(pattern: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table of the byte values that match ``pattern``."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


def scramble(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed uint64 values using the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def find_words(texts: TextBytes, word_bytes: np.ndarray) -> Words:
    """Tokenise each text into maximal runs of ``word_bytes`` and hash them with A-Z lower-cased."""
    in_word = word_bytes.take(texts.data)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    positional_bytes = segment_positions(ends - starts) << 8 | _LOWER_CASE.take(
        texts.data[in_word]
    )
    hashes = scramble(
        segment_sums(scramble(positional_bytes), lengths_to_offsets(ends - starts))
    )
    return Words(starts, ends, hashes, np.searchsorted(starts, texts.offsets))


def window_hashes(units: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` token hashes, ignoring text boundaries."""
    n_windows = max(len(units) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for step in range(width):
        combined *= _GOLDEN
        combined += units[step : step + n_windows]
    return scramble(combined).view(np.int64)


def shingle_hashes(
    units: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield each text's shingle hashes, in order.

    A text shorter than ``width`` has a single shingle, and an empty text has none.
    """
    windows = window_hashes(units, width)
    for start, stop in pairwise(offsets.tolist()):
        if stop - start >= width:
            yield windows[start : stop - width + 1]
        else:
            yield window_hashes(units[start:stop], max(stop - start, 1))


def sorted_set(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
