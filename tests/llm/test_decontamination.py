from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from custlens.llm import decontamination, hashing, queries
from custlens.llm.batches import to_text_bytes
from custlens.llm.decontamination import (
    ContaminationRule,
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from custlens.llm.tables import read_text_table
from custlens.runtime import create_local_dataframe
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    with_clashing_columns,
    make_words,
)
from tests.support import collect_as_dict, collect_rows

QUESTION = make_words(20, "question")
CONTAMINATED_PASSAGE = " ".join(QUESTION[:13])


def make_benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def test_corpus_contamination_matches_reference(spark, text_dir, corpus):
    items = collect_rows(
        read_text_table(spark, text_dir, "benchmark"), "item_id", "text"
    )
    expected = plain.contamination(collect_as_dict(corpus, "doc_id", "text"), items)
    assert any(contaminated for *_, contaminated in expected)
    assert collect_rows(queries.benchmark_contamination(spark, text_dir)) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(matched_items),
            plain.sha256(",".join(matched_items)),
            contaminated,
        )
        for doc_id, n_words, n_hit, matched_items, contaminated in expected
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [10**6, 150], ids=["one scan", "several scans"]
)
def test_edge_case_items_and_texts_match_reference(spark, broadcast_bytes):
    items = [
        (9, " ".join(QUESTION)),
        (10, " ".join(QUESTION[3:])),
        (9, "É b"),
        (2, "B-c_d"),
    ]
    items += [(None, "x"), (3, None), (4, "?!"), (2, "B-c_d")]
    rng = random.Random(0)
    fragments = [
        "É",
        "é",
        "b",
        "C",
        "d",
        "x",
        "y",
        CONTAMINATED_PASSAGE.upper(),
        " ".join(QUESTION[13:]),
    ]
    texts = [rng.choice(" ,_\n").join(rng.choices(fragments, k=12)) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, " ".join(QUESTION[:6]), " ".join(QUESTION[6:13])]
    rule = ContaminationRule(broadcast_bytes=broadcast_bytes)
    result = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), rule
    )
    assert collect_rows(result.drop("spans")) == plain.contamination(
        dict(enumerate(texts)), items
    )


def test_drops_documents_at_five_percent_word_overlap(spark):
    texts = [
        f"{CONTAMINATED_PASSAGE} {make_text(247)}",
        f"{CONTAMINATED_PASSAGE} {make_text(248)}",
        None,
        (None, CONTAMINATED_PASSAGE),
        (2, None),
    ]
    docs = with_clashing_columns(make_documents(spark, texts))
    decontaminated = drop_contaminated(
        docs, make_benchmark(spark, [(1, CONTAMINATED_PASSAGE)])
    )
    assert decontaminated.columns == docs.columns and collect_rows(
        decontaminated
    ) == collect_rows(docs.filter("doc_id > 0"))


def test_removes_benchmark_spans_and_preserves_remaining_text(spark):
    texts = [
        f"Né: {CONTAMINATED_PASSAGE.title()}! 中 {CONTAMINATED_PASSAGE}",
        "Né",
        None,
    ]
    docs = with_clashing_columns(make_documents(spark, texts))
    cleaned = remove_benchmark_spans(
        docs, make_benchmark(spark, [(1, CONTAMINATED_PASSAGE)])
    )
    assert collect_rows(cleaned, "text", "n_chars") == [
        (None, None),
        ("Né", 2),
        ("Né: ! 中 ", 8),
    ]
    assert collect_rows(cleaned.drop("text", "n_chars")) == collect_rows(
        docs.drop("text", "n_chars")
    )


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(
        hashing, "scramble", lambda values: np.zeros(len(values), np.uint64)
    )
    index = decontamination._build_window_index(
        pa.table({"item_id": ["1"], "text": ["a b"]}), 13
    )
    result = decontamination._scan_batch(
        to_text_bytes(pa.array(["c d", "c A b"])), [None, None], index
    )
    assert [row["n_hit"] for row in result.to_pylist()] == [0, 2]


def test_handles_empty_benchmark_or_documents(spark):
    result = find_contamination(
        make_documents(spark, ["a b"]), make_benchmark(spark, [])
    )
    assert collect_rows(result) == [(0, 2, 0, [], [], False)]
    assert (
        collect_rows(
            find_contamination(
                make_documents(spark, []), make_benchmark(spark, [(1, "a")])
            )
        )
        == []
    )
