from __future__ import annotations

import pytest

import corpus_pipeline
from custlens.llm.tables import read_text_table
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, with_clashing_columns
from tests.support import collect_as_dict, collect_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, text_dir, corpus, output
):
    tokens = corpus_pipeline.run(spark, text_dir, output)
    tables = [spark.read.parquet(f"{output}/{name}") for name in STAGES]
    assert all(table.dtypes == corpus.dtypes for table in tables[:-1])
    filtered, deduplicated, decontaminated, masked, encoded = (
        collect_as_dict(table, "doc_id", "text") for table in tables
    )

    labels = collect_as_dict(
        read_text_table(spark, text_dir, "labels"), "doc_id", "quality"
    )
    assert sum(
        (doc_id in filtered) != label for doc_id, label in labels.items()
    ) <= 0.02 * len(labels)

    assert deduplicated == {
        doc_id: filtered[doc_id]
        for doc_id, *_, is_kept in plain.near_duplicates(filtered, 5)
        if is_kept
    }

    items = collect_rows(
        read_text_table(spark, text_dir, "benchmark"), "item_id", "text"
    )
    contamination_rows = plain.contamination(deduplicated, items)
    assert decontaminated == {
        doc_id: deduplicated[doc_id]
        for doc_id, *_, contaminated in contamination_rows
        if not contaminated
    }
    assert (
        corpus.count()
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        == len(masked)
    )

    ids_with_secrets = {
        doc_id for doc_id, text in decontaminated.items() if plain.secret_spans(text)
    }
    assert ids_with_secrets and ids_with_secrets == {
        doc_id for doc_id in decontaminated if masked[doc_id] != decontaminated[doc_id]
    }
    assert not any(map(plain.secret_spans, masked.values()))

    assert (
        encoded == masked and tokens.filter("NOT round_trip OR n_tokens = 0").isEmpty()
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, name):
    edge_case_rows = [(None, text, None, None) for text in EDGE_CASE_TEXTS[:-1]]
    docs = with_clashing_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, *edge_case_rows, *edge_case_rows])
    )
    result = STAGES[name](spark, docs, small_dir)
    assert result.columns[: len(docs.columns)] == docs.columns
    passthrough_columns = [
        column for column in docs.columns if column not in ("token_ids", "n_tokens")
    ]
    assert set(collect_rows(result, *passthrough_columns)) <= set(
        collect_rows(docs, *passthrough_columns)
    )
    assert name == "quality_classifier" or result.count() == docs.count()
    assert collect_rows(STAGES[name](spark, docs.limit(0), small_dir)) == []
