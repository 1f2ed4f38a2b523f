"""Detect and remove evaluation benchmark passages in training documents.

Texts are tokenised into words: A-Z are lower-cased, and every non-alphanumeric ASCII character is a
delimiter. The hashes of the benchmark's word windows (n-grams) are broadcast as a hash set. Each
task looks up every window in its documents and verifies hash matches against the actual words, so
the corpus is not shuffled and hash collisions cannot cause false positives.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.llm.batches import (
    TextBytes,
    lengths_to_offsets,
    segment_positions,
    to_text_bytes,
    make_text_udf,
)
from custlens.llm.hashing import (
    Words,
    byte_class,
    find_words,
    shingle_hashes,
    window_hashes,
)
from custlens.llm.rows import replace_spans, unique_column_name, with_lookup_column
from custlens.operators.ranking import running_totals
from custlens.runtime import materialize

_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_WORD_BYTES = byte_class(_WORD_PATTERN.pattern)

_SPAN_FIELDS = ("first_word", "end_word", "start_byte", "end_byte")
_HITS_DDL = (
    f"item_ids:array<string>,spans:array<struct<{':int,'.join(_SPAN_FIELDS)}:int>>"
)
_FINDING_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int32()))),
    }
)


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for matching benchmark passages and flagging contaminated documents.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    A document is contaminated if matching windows cover at least one word and at least ``percent``
    percent of its words. Each broadcast holds at most ``broadcast_bytes`` of items plus one item,
    and uses about twelve times that much worker memory. Larger benchmarks require multiple scans.
    """

    window_words: int = 13
    percent: int = 5
    broadcast_bytes: int = 16 * 2**20


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, spans, contaminated`` for each input row.

    ``benchmark_df`` must have ``item_id`` and ``text``. ``n_hit`` counts the words covered by any
    matching window, and ``spans`` holds the contiguous runs of those words as end-exclusive word
    and UTF-8 byte offsets. ``item_ids`` lists the matched items as sorted, distinct strings.

    A null text has no words. Items with no words never match, and items with a null id match but
    are omitted from ``item_ids``. Rows are evaluated independently, so duplicates are preserved.
    Other columns are ignored. An empty benchmark flags nothing, and empty input yields empty output.
    """
    scanned_df, finding_col = _with_finding(
        docs_df.select("doc_id", "text"), benchmark_df, rule
    )
    is_contaminated = _is_contaminated(F.col(finding_col), rule).alias("contaminated")
    return scanned_df.select("doc_id", f"{finding_col}.*", is_contaminated)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving the rest unchanged."""
    scanned_df, finding_col = _with_finding(docs_df, benchmark_df, rule)
    return scanned_df.where(~_is_contaminated(F.col(finding_col), rule)).drop(
        finding_col
    )


def remove_benchmark_spans(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Remove every span reported by :func:`find_contamination` from the text, keeping all rows."""
    scanned_df, finding_col = _with_finding(docs_df, benchmark_df, rule)
    deletions = F.transform(
        F.col(finding_col).spans, lambda span: span.withField("replacement", F.lit(""))
    )
    return replace_spans(scanned_df, deletions).drop(finding_col)


def _is_contaminated(finding: Column, rule: ContaminationRule) -> Column:
    return (finding.n_hit > 0) & (100 * finding.n_hit >= rule.percent * finding.n_words)


def _with_finding(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, str]:
    """Add a findings struct column and return the DataFrame and the column name.

    The final scan merges in the hits from any earlier scans.
    """
    finding_col = unique_column_name(docs_df, "finding")
    *earlier_shards, last_shard = _split_for_broadcast(
        benchmark_df, rule.broadcast_bytes
    )
    null_hits = F.lit(None).cast(f"struct<{_HITS_DDL}>")
    if not earlier_shards:
        return (
            docs_df.withColumn(
                finding_col, _make_scan_udf(last_shard, rule)("text", null_hits)
            ),
            finding_col,
        )

    digest = F.sha2("text", 256)
    scan_dfs = (
        docs_df.select(
            digest.alias("digest"),
            _make_scan_udf(shard, rule)("text", null_hits).alias("found"),
        )
        for shard in earlier_shards
    )
    hit_dfs = [
        materialize(df.where("found.n_hit > 0").dropDuplicates(["digest"]))
        for df in scan_dfs
    ]
    agg_exprs = [
        F.flatten(F.collect_list(f"found.{c}")).alias(c) for c in ("item_ids", "spans")
    ]
    prior_hits_df = (
        reduce(DataFrame.union, hit_dfs).groupBy("digest").agg(F.struct(*agg_exprs))
    )
    joined_df = with_lookup_column(docs_df, digest, prior_hits_df, finding_col)
    return (
        joined_df.withColumn(
            finding_col, _make_scan_udf(last_shard, rule)("text", finding_col)
        ),
        finding_col,
    )


def _split_for_broadcast(benchmark_df: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark by byte size into shards small enough to collect and broadcast."""
    items_df = benchmark_df.where("text IS NOT NULL").select(
        F.col("item_id").cast("string"), "text"
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")).cast("long")
    (total_bytes,) = items_df.select(F.zeroifnull(F.sum(item_bytes))).first()
    if total_bytes <= max_bytes:
        return [items_df]
    cumulative_df = running_totals(
        items_df.distinct(), [], ["item_id", "text"], bytes=item_bytes
    )
    shard_col = F.floor((F.col("running_bytes") - item_bytes) / max_bytes).alias(
        "portion"
    )
    sharded_df = materialize(cumulative_df.select("item_id", "text", shard_col))
    shard_ids = sharded_df.select("portion").distinct().collect()
    return [sharded_df.where(F.col("portion") == shard_id) for (shard_id,) in shard_ids]


class _WindowIndex(NamedTuple):
    """Inverted index of benchmark windows, mapping ``hashes[i]`` to ``places[slots[i]:slots[i + 1]]``.

    Each row of ``places`` holds an index into ``item_ids`` and the window's start and end offsets
    in ``data``.
    """

    hashes: pd.Index
    slots: np.ndarray
    places: np.ndarray
    widths: list[int]
    data: bytes
    item_ids: list[str | None]


def _build_window_index(items: pa.Table, window_words: int) -> _WindowIndex:
    texts = to_text_bytes(items["text"].combine_chunks())
    words = find_words(texts, _WORD_BYTES)
    hashes_per_item = list(shingle_hashes(words.hashes, words.offsets, window_words))
    n_windows = np.array([len(windows) for windows in hashes_per_item], np.int64)
    item_idx = np.repeat(np.arange(len(hashes_per_item)), n_windows)
    first_words = words.offsets[item_idx] + segment_positions(n_windows)
    widths = np.minimum(np.diff(words.offsets), window_words)[item_idx]
    postings = np.column_stack(
        [item_idx, words.starts[first_words], words.ends[first_words + widths - 1]]
    )
    hashes = np.concatenate([np.empty(0, np.int64), *hashes_per_item])
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    return _WindowIndex(
        pd.Index(unique_hashes),
        lengths_to_offsets(counts),
        postings[np.argsort(hashes)].astype(np.int32),
        np.unique(widths).tolist(),
        texts.data.tobytes(),
        items["item_id"].to_pylist(),
    )


def _make_scan_udf(
    items_df: DataFrame, rule: ContaminationRule
) -> Callable[..., Column]:
    """Build a UDF that takes a text and its prior hits and adds the hits against ``items_df``."""
    index = _build_window_index(items_df.toArrow(), rule.window_words)
    # Broadcast a plain tuple so that workers can unpickle it without this package installed.
    broadcast_index = items_df.sparkSession.sparkContext.broadcast(tuple(index))

    def scan_windows(texts: pa.Array, prior_hits: pa.Array) -> pa.Array:
        return _scan_batch(
            to_text_bytes(texts),
            prior_hits.to_pylist(),
            _WindowIndex(*broadcast_index.value),
        )

    return make_text_udf(scan_windows, f"struct<n_words:long,n_hit:long,{_HITS_DDL}>")


def _scan_batch(
    texts: TextBytes, prior_hits: list[dict | None], index: _WindowIndex
) -> pa.Array:
    words = find_words(texts, _WORD_BYTES)
    ranges_by_row = defaultdict(list)
    items_by_row = defaultdict(set)
    for row, start, width, item_ids in _iter_verified_hits(texts, words, index):
        ranges_by_row[row].append((start, start + width))
        items_by_row[row] |= item_ids

    findings = []
    for row, prior in enumerate(prior_hits):
        if prior:
            ranges_by_row[row] += [
                (span["first_word"], span["end_word"]) for span in prior["spans"]
            ]
            items_by_row[row].update(prior["item_ids"])
        word_offset, byte_offset = words.offsets[row], texts.offsets[row]
        merged_ranges = _merge_ranges(ranges_by_row[row])
        spans = [
            (
                start,
                end,
                words.starts[word_offset + start] - byte_offset,
                words.ends[word_offset + end - 1] - byte_offset,
            )
            for start, end in merged_ranges
        ]
        n_hit = sum(end - start for start, end in merged_ranges)
        findings.append(
            (
                words.offsets[row + 1] - word_offset,
                n_hit,
                sorted(items_by_row[row] - {None}),
                spans,
            )
        )
    return pa.array(findings, _FINDING_TYPE)


def _iter_verified_hits(
    texts: TextBytes, words: Words, index: _WindowIndex
) -> Iterator[tuple[int, int, int, set[str | None]]]:
    """Yield the row, first word index, width and item ids of each benchmark window occurrence."""

    @cache
    def find_matching_items(slot: int, passage: bytes) -> set[str | None]:
        passage_words = _WORD_PATTERN.findall(passage.lower())
        return {
            index.item_ids[item_idx]
            for item_idx, start, end in index.places[
                index.slots[slot] : index.slots[slot + 1]
            ].tolist()
            if _WORD_PATTERN.findall(index.data[start:end].lower()) == passage_words
        }

    for width in index.widths:
        slots = index.hashes.get_indexer(window_hashes(words.hashes, width))
        first_words = np.flatnonzero(slots >= 0)
        rows = np.searchsorted(words.offsets, first_words, "right") - 1
        in_one_text = first_words + width <= words.offsets[rows + 1]
        for row, first_word in zip(
            rows[in_one_text].tolist(), first_words[in_one_text].tolist()
        ):
            passage = texts.data[
                words.starts[first_word] : words.ends[first_word + width - 1]
            ].tobytes()
            if item_ids := find_matching_items(slots[first_word], passage):
                yield row, first_word - int(words.offsets[row]), width, item_ids


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
