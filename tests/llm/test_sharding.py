from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from custlens.llm import bin_packing, queries
from custlens.llm.bin_packing import (
    Histogram,
    best_fit_decreasing,
    find_balanced_capacity,
)
from custlens.llm.sharding import assign_shards, write_shards
from custlens.operators.joins import BROADCAST_BYTES_KEY
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    with_clashing_columns,
)
from tests.support import collect_as_dict, collect_rows

SIZES_STRATEGY = st.lists(st.integers(1, 40), max_size=80)


def make_histogram(sizes):
    unique_sizes, counts = np.unique(np.array(sizes, int), return_counts=True)
    return Histogram(unique_sizes[::-1], counts[::-1])


def shard_sizes(manifest):
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    rows_by_shard = defaultdict(list)
    for row in manifest:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [
        sum(row.size for row in rows_by_shard[shard])
        for shard in range(len(rows_by_shard))
    ]


@given(SIZES_STRATEGY, st.integers(1, 70))
@settings(deadline=None, database=None)
def test_histogram_packing_matches_per_item_packing(sizes, capacity):
    free_space, expected = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
        ]
        best_bin = min(candidates)[1] if candidates else len(free_space)
        free_space += [] if candidates else [capacity]
        free_space[best_bin] -= size
        expected.append(best_bin)
    packing = best_fit_decreasing(make_histogram(sizes), capacity)
    runs = np.searchsorted(packing.last_items, range(1, len(sizes) + 1))
    assert [packing.bins[run] for run in runs] == expected and packing.n_bins == len(
        free_space
    )


@given(SIZES_STRATEGY, st.integers(1, 9))
@settings(deadline=None, database=None)
def test_balanced_capacity_fits_and_one_less_does_not(sizes, n_bins):
    histogram = make_histogram(sizes)
    capacity = find_balanced_capacity(histogram, n_bins)
    assert best_fit_decreasing(histogram, capacity).n_bins <= n_bins
    assert (
        len(sizes) <= n_bins
        or best_fit_decreasing(histogram, capacity - 1).n_bins > n_bins
    )


def test_bin_tree_stays_balanced():
    tree = None
    for free_space in range(2000):
        tree = bin_packing._insert(tree, (free_space, 0))
    for free_space in range(500, 2000):
        best_fit, tree = bin_packing._pop_best_fit(tree, 500)
        assert best_fit == (free_space, 0)
    assert tree.height <= 1.45 * math.log2(502)


def test_corpus_fills_eight_balanced_shards_with_duplicates_colocated(
    spark, text_dir, corpus
):
    texts = collect_as_dict(corpus, "doc_id", "text")
    manifest = queries.shard_manifest(spark, text_dir).collect()
    assert sorted(row[:3] for row in manifest) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    sizes = shard_sizes(manifest)
    assert len(sizes) == 8 and max(sizes) < 1.001 * min(sizes)
    assert len({(texts[row.doc_id], row.shard) for row in manifest}) == len(
        set(texts.values())
    )


def test_oversized_group_gets_own_shard_and_others_stay_balanced(
    spark, configure, many_partitions
):
    configure(BROADCAST_BYTES_KEY, 0)
    docs = make_documents(
        spark, [make_text(30)] * 300 + [make_text(n % 50, n) for n in range(1, 600)]
    )
    manifest = assign_shards(docs, n_shards=8)
    first_size, *other_sizes = shard_sizes(manifest.collect())
    assert first_size == 300 * (len(make_text(30)) + 1)
    assert len(other_sizes) == 7 and max(other_sizes) < 1.01 * min(other_sizes)
    assert collect_rows(assign_shards(docs.repartition(5), n_shards=8)) == collect_rows(
        manifest
    )


def test_edge_case_rows_are_packed_by_capacity_and_written_exactly_once(spark, output):
    docs = with_clashing_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, (3, "x"), (None, "y"), (None, "z")])
    )
    manifest = assign_shards(docs, capacity=30)
    assert shard_sizes(manifest.collect()) == [len(EDGE_CASE_TEXTS[-1]) + 1, 29, 12]
    write_shards(docs, manifest, output)
    written = spark.read.parquet(output)
    original = docs.drop("shard", "slot")
    assert collect_rows(written, *original.columns) == collect_rows(original)
    assert collect_rows(written, "shard", "slot", "doc_id") == collect_rows(
        manifest, "shard", "slot", "doc_id"
    )


def test_writes_both_texts_on_size_and_checksum_collision(spark, output):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    docs = make_documents(spark, [(None, "plumless"), (None, "buckeroo")])
    write_shards(docs, assign_shards(docs, n_shards=2), output)
    assert collect_rows(spark.read.parquet(output), "text") == [
        ("buckeroo",),
        ("plumless",),
    ]


def test_empty_input_returns_no_shards_and_invalid_limits_are_rejected(spark):
    assert collect_rows(assign_shards(make_documents(spark, []), n_shards=8)) == []
    for limits in [{}, {"capacity": 5, "n_shards": 2}, {"n_shards": 0}]:
        with pytest.raises(ValueError):
            assign_shards(make_documents(spark, []), **limits)
