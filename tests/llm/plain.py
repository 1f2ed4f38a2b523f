"""Plain Python reference implementations that share no code with the operators under test."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def near_duplicates(
    texts: Mapping[int, str | None], width: int, threshold_pct: int = 80
) -> list[tuple]:
    """Return ``doc_id, n_shingles, component_id, kept`` sorted by ID, using all-pairs Jaccard."""
    shingle_ids: dict[tuple, int] = {}
    shingle_sets = {
        doc_id: {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in shingles(
                re.findall(r"[^\x20\x09-\x0D]+", lower(text)), width
            )
        }
        for doc_id, text in texts.items()
    }
    edges = []
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and 100 * min(len(set_a), len(set_b)) >= threshold_pct * max(
            len(set_a), len(set_b)
        ):
            n_shared = len(set_a & set_b)
            if 100 * n_shared >= threshold_pct * (len(set_a) + len(set_b) - n_shared):
                edges.append((a, b))
    component_ids = {doc_id: doc_id for doc_id in shingle_sets} | components(edges)
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    )


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def contamination(
    texts: Mapping[int, str | None], items: Iterable[tuple]
) -> list[tuple]:
    """Return ``doc_id, n_words, n_hit, item_ids, contaminated`` sorted by ID."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in shingles(tokenize(text), 13):
            ngram_index[ngram].add(item_id)
    results, widths = [], set(map(len, ngram_index))
    for doc_id, text in sorted(texts.items()):
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids)),
                is_contaminated,
            )
        )
    return results


def secret_spans(
    text: str | None, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment = rf"""({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment, re.IGNORECASE | re.ASCII), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    spans = [
        (name, *match.span(0 if whole_match else group))
        for name, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
