r"""Pre-tokenization for byte-level BPE: split texts into pieces that are merged independently.

Boundaries are computed for a whole chunk at once from character classes, and match this regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from custlens.llm.batches import lengths_to_offsets, to_text_bytes

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _SPACE, _LETTER, _NUMBER = range(4)


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Each Unicode version adds letters, so the classes come from the ``tokenizers`` library's own
    regex engine. All matching characters are in the first four Unicode planes.
    """
    classes = np.full(0x110000, _OTHER, np.uint8)
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    for class_id, pattern in {
        _SPACE: r"\s",
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
    }.items():
        class_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        classes[_code_points(class_filter.normalize_str(characters))] = class_id
    return classes


def pretokenize(
    texts: pa.Array, classes: np.ndarray, added_tokens: Collection[str]
) -> pa.ListArray:
    """Split each text into UTF-8 pieces.

    Each added token is kept as a single piece, and no other piece can equal an added token.
    """
    strings = texts.fill_null("").to_pylist()
    text_offsets = lengths_to_offsets([len(string) for string in strings])
    code_points = _code_points("".join(strings))
    added_spans = _find_added_token_spans(strings, text_offsets, added_tokens)

    is_hard_boundary = np.zeros(len(code_points) + 1, bool)
    is_hard_boundary[text_offsets] = is_hard_boundary[added_spans] = True
    is_boundary = _find_piece_boundaries(
        code_points, classes.take(code_points), is_hard_boundary
    )
    for start, end in added_spans.tolist():
        is_boundary[start + 1 : end] = False

    data = to_text_bytes(texts).data
    char_offsets = np.flatnonzero(is_boundary)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))[char_offsets]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(char_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(char_offsets, text_offsets), pieces)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _find_added_token_spans(
    strings: list[str], offsets: np.ndarray, added_tokens: Collection[str]
) -> np.ndarray:
    longest_first = sorted(added_tokens, key=len, reverse=True)
    token_regex = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
    spans = [
        (offset + match.start(), offset + match.end())
        for offset, string in zip(offsets, strings)
        for match in token_regex.finditer(string)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_piece_boundaries(
    code_points: np.ndarray, classes: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of piece start positions. Matching never crosses a hard boundary."""
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before other text; if it is a plain space, attach it
    # to that text as a prefix.
    is_space = classes == _SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(char)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary
