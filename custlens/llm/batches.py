"""Handing texts to NumPy a bounded number of bytes at a time.

A text is never cut, so a worker's memory follows the chunk size or the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for the arrays derived from a chunk to stay in the processor's cache.
CHUNK_BYTES = 2**18


class TextBytes(NamedTuple):
    """Texts laid end to end in UTF-8. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


def to_text_bytes(texts: pa.Array) -> TextBytes:
    """View Arrow strings as bytes. A null is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return TextBytes(data, offsets - offsets[0])


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Cut a batch into runs of rows that hold about ``chunk_bytes`` of text each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // chunk_bytes)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    )


def make_text_udf(
    kernel: Callable[..., pa.Array], returns: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Make a column function that calls ``kernel`` on each chunk. Its first column is the text."""

    def apply(*columns: pa.Array) -> pa.Array:
        parts = iter_chunk_slices(columns[0], chunk_bytes)
        results = [kernel(*(column[rows] for column in columns)) for rows in parts]
        # Workers are reused, and Arrow would hold on to its peak through all later stages.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    apply.__name__ = kernel.__name__
    return F.arrow_udf(apply, returns)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Number the elements of each of several consecutive runs from 0."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add up each run of ``values``; an empty run gives 0."""
    filled = np.diff(offsets) > 0
    sums = np.zeros(len(filled), values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """An ``array<long>`` column from one NumPy array per row."""
    values = np.concatenate([np.empty(0, np.int64), *rows])
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), values
    )
