from __future__ import annotations

from pathlib import Path

import pytest

from custlens.llm.token_counts import (
    TokenLedger,
    WhitespaceTokenizer,
    count_tokens,
    deletion_delta,
    update_delta,
)
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, with_clashing_columns
from tests.support import collect_rows


def counts(spark, *records):
    return count_tokens(
        with_clashing_columns(make_documents(spark, records)), [WhitespaceTokenizer()]
    )


def totals(ledger):
    return collect_rows(ledger.totals(), "source", "lang", "n_documents", "n_tokens")


@pytest.fixture
def ledger(spark, output):
    return TokenLedger(spark, output)


def test_totals_are_grouped_by_tokenizer_version(spark, ledger, encoding):
    docs = make_documents(spark, ["Hello, world", None])
    ledger.commit("first", count_tokens(docs, [encoding, WhitespaceTokenizer()]))
    assert collect_rows(ledger.totals()) == [
        ("web", "en", encoding.version, 2, 3, 12),
        ("web", "en", WhitespaceTokenizer.version, 2, 2, 12),
    ]


def test_inserts_updates_and_deletes_match_full_recount(spark, ledger):
    original = (1, "a b", None, "web")
    updated = (1, "a b c", "en", "web")
    deleted = (2, "x", "de", "news")
    edge_case_rows = [(None, text, None, None) for text in EDGE_CASE_TEXTS * 2]
    ledger.commit("load", counts(spark, original, deleted, *edge_case_rows))
    ledger.commit("edit", update_delta(counts(spark, original), counts(spark, updated)))
    ledger.commit("take down / 2", deletion_delta(counts(spark, deleted)))
    assert totals(ledger) == [(None, None, 14, 2 * 60_006), ("web", "en", 1, 3)]


def test_commit_is_idempotent_for_repeated_and_late_batches(spark, ledger, output):
    batch = counts(spark, "a b")
    assert [ledger.commit(batch_id, batch) for batch_id in "aaba"] == [
        True,
        False,
        True,
        False,
    ]
    assert not TokenLedger(spark, output).commit("b", batch)
    assert totals(ledger) == [("web", "en", 2, 4)]


def test_incomplete_commit_is_ignored_and_can_be_retried(spark, ledger, output):
    for batch_id in "ab":
        ledger.commit(batch_id, counts(spark, "a b"))
    max(Path(output).rglob("_SUCCESS")).unlink()
    assert totals(ledger) == [("web", "en", 1, 2)]
    assert ledger.commit("c", counts(spark, "c")) and ledger.commit(
        "b", counts(spark, "a b")
    )
    assert totals(ledger) == [("web", "en", 3, 5)]


@pytest.mark.parametrize("wrong", ["a", "a b c", (0, "a b", "de")])
def test_deleting_unknown_record_raises_and_leaves_totals_unchanged(
    spark, ledger, wrong
):
    ledger.commit("load", counts(spark, "a b"))
    with pytest.raises(ValueError, match="never added"):
        ledger.commit("delete", deletion_delta(counts(spark, wrong)))
    assert totals(ledger) == [("web", "en", 1, 2)]


def test_empty_batch_produces_empty_totals(spark, ledger):
    assert ledger.commit("nothing", counts(spark)) and totals(ledger) == []
