from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from custlens.llm.fingerprints import (
    SketchConfig,
    estimate_containment,
    estimate_corpus_containment,
    fingerprint_documents,
    merge_sketches,
    sketch,
)
from custlens.runtime import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    with_clashing_columns,
)
from tests.support import collect_as_dict, collect_rows

KEEP_ALL_SCALING = SketchConfig(scale=1)


def byte_shingles(text):
    data = text.encode()
    return {data[start : start + 12] for start in range(max(len(data) - 11, 1))}


def test_sketch_retains_all_hashes_below_threshold(spark):
    text = f"{make_text(3000)} é😀 {make_text(100)}"
    docs = make_documents(spark, [text])
    all_hashes, retained = docs.select(
        sketch("text", KEEP_ALL_SCALING), sketch("text")
    ).first()
    assert len(all_hashes) == len(byte_shingles(text))
    assert retained == [value for value in all_hashes if value < 2**63 / 32]
    assert len(retained) == pytest.approx(len(all_hashes) / 32, rel=0.15)


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    parts = [
        long_text[9000:13_000],
        long_text[:2000] + make_text(290, "new"),
        make_text(600, "other"),
    ]
    parts_df = create_local_dataframe(spark, enumerate(parts), "n int, part string")
    containment = estimate_containment(sketch("part"), sketch(F.lit(long_text)))
    estimates = collect_as_dict(
        parts_df.withColumn("estimate", containment), "n", "estimate"
    )
    assert (
        estimates[0] == 1
        and estimates[1] == pytest.approx(0.5, abs=0.13)
        and estimates[2] < 0.03
    )


def test_merged_sketches_equal_sketch_of_union(spark):
    text = make_text(800)
    prefix, suffix, full, x, y = (
        sketch(F.lit(t)) for t in (text[:3011], text[3000:], text, "x", "y")
    )
    result = spark.range(1).select(
        merge_sketches(prefix, suffix) == full, merge_sketches(x, y) == F.least(x, y)
    )
    assert result.first() == (True, True)


def test_corpus_containment_detects_text_split_across_documents(spark):
    text = make_text(800)
    corpus = fingerprint_documents(
        make_documents(spark, [text[:3011], text[3000:], text[3000:]])
    )
    docs = fingerprint_documents(
        make_documents(spark, [text, make_text(300, "other"), None])
    )
    assert collect_rows(estimate_corpus_containment(docs, corpus)) == [
        (0, 1.0),
        (1, 0.0),
        (2, 0.0),
    ]


def test_edge_case_texts_share_fingerprint_only_when_equal(spark):
    docs = fingerprint_documents(
        with_clashing_columns(make_documents(spark, EDGE_CASE_TEXTS * 2))
    )
    fingerprints = list(
        collect_as_dict(docs.orderBy("doc_id"), "doc_id", "fingerprint").values()
    )
    assert (
        fingerprints[:7] == fingerprints[7:]
        and fingerprints[:2] == ["", ""]
        and len(set(fingerprints)) == 6
    )
    unrelated_sketch = sketch(F.lit("?"))
    containment = docs.select(
        estimate_containment("sketch", "sketch"),
        estimate_containment("sketch", unrelated_sketch),
    )
    assert set(containment.collect()) == {(1.0, 0.0)}
    assert collect_rows(fingerprint_documents(make_documents(spark, []))) == []
