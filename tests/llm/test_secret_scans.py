"""Tests for secret scanning and masking. All credentials in this module are fake."""

from __future__ import annotations

import random

import pytest

from custlens.llm import queries, reports
from custlens.llm.secret_scans import OwnershipConfig, mask_secrets, scan_secrets
from custlens.operators.joins import BROADCAST_BYTES_KEY
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, with_clashing_columns
from tests.support import collect_as_dict, physical_plan, collect_rows

HEX_DIGITS = "0123456789abcdef"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_TOKEN = "made1Up2For3The4Test5"


def test_corpus_secret_spans_match_reference(spark, text_dir, corpus):
    result = queries.secret_spans(spark, text_dir)
    texts = collect_as_dict(corpus, "doc_id", "text")
    rows = result.collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = plain.secret_spans(texts[row.doc_id], whole_match=True)
        assert row[1:4] == tuple(
            sum(s[0] == k for s in spans) for k in ("assign", "access", "hex")
        )
        assert row.base_sha256 == plain.sha256(
            ",".join("%s:%d:%d" % span for span in spans)
        )
    assert "Python" not in physical_plan(result)


def test_assignment_span_covers_full_match(spark):
    docs = make_documents(
        spark,
        [
            f"😀 Token = '{HEX_DIGITS}'",
            f"{FAKE_AWS_ACCESS_KEY}TOKEN={FAKE_AWS_ACCESS_KEY}",
            "token=short",
        ],
    )
    expected_spans = [
        "assign:2:27,hex:11:27",
        "access:0:25,assign:20:46,access:26:46",
        "",
    ]
    digests = reports.secret_digests(scan_secrets(docs))
    assert collect_rows(digests, "doc_id", "spans", "base_sha256") == [
        (doc_id, spans, plain.sha256(spans))
        for doc_id, spans in enumerate(expected_spans)
    ]


def test_edge_case_texts_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_key",
        "ſecret",
        "passwd",
        "=",
        ": ",
        "'",
        " ",
        "😀é",
        "\n",
        "AKIA",
        "ab12",
    ]
    fragments += [
        "token=",
        "SECRET = '",
        HEX_DIGITS,
        HEX_DIGITS[1:],
        FAKE_AWS_ACCESS_KEY,
        FAKE_AWS_ACCESS_KEY[:17],
        FAKE_TOKEN,
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"é{HEX_DIGITS} " * 5000,
        "token=secret: abcdefghijklmnop",
    ]
    secrets_by_doc = collect_as_dict(
        scan_secrets(make_documents(spark, texts)), "doc_id", "secrets"
    )
    for doc_id, text in enumerate(texts):
        assert [
            s[:3] for s in secrets_by_doc[doc_id] if s.kind != "opaque"
        ] == plain.secret_spans(text)


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_ownership_distinguishes_examples_from_live_credentials(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    multi_owner_rows = [
        (n, f"{FAKE_AWS_ACCESS_KEY} {FAKE_TOKEN}x", "en", f"owner{n % 3}")
        for n in range(6)
    ]
    single_owner_rows = [
        (n, f"{HEX_DIGITS} {FAKE_TOKEN}", "en", "owner0") for n in range(10, 20)
    ]
    docs = make_documents(
        spark,
        [
            *multi_owner_rows,
            *single_owner_rows,
            single_owner_rows[0],
            (20, "password=your_password_here"),
        ],
    )
    secrets = scan_secrets(docs).selectExpr("inline(secrets)")
    assert collect_rows(
        secrets.select("kind", "n_repositories", "n_owners", "verdict").distinct()
    ) == [
        ("access", 6, 3, "example"),
        ("assign", 1, 1, "placeholder"),
        ("hex", 10, 1, "live"),
        ("opaque", 10, 1, "live"),
    ]
    masked = mask_secrets(docs, live_only=True).filter("doc_id IN (0, 11)")
    assert collect_as_dict(masked, "doc_id", "text") == {
        0: multi_owner_rows[0][1],
        11: "[SECRET] [SECRET]",
    }
    assert (
        mask_secrets(docs).filter("doc_id = 0").first().text
        == f"[EXAMPLE] {FAKE_TOKEN}x"
    )
    by_language = scan_secrets(docs, OwnershipConfig(owner="lang", repository="source"))
    assert {s.verdict for s in by_language.filter("doc_id = 0").first().secrets} == {
        "live"
    }


def test_masking_replaces_only_secret_spans(spark):
    texts = [
        f"é token='x.{HEX_DIGITS}-{FAKE_AWS_ACCESS_KEY}' 😀 {HEX_DIGITS}",
        f"{HEX_DIGITS}!",
    ]
    rows_with_secrets = [(None, text, None, None) for text in texts]
    docs = with_clashing_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, *rows_with_secrets, rows_with_secrets[1]]
        )
    )
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert collect_rows(masked.filter("doc_id IS NOT NULL")) == collect_rows(
        docs.filter("doc_id IS NOT NULL")
    )
    assert collect_rows(masked.filter("doc_id IS NULL"), "text", "n_chars") == [
        ("[SECRET]!", 9),
        ("[SECRET]!", 9),
        ("é token='[SECRET]' 😀 [SECRET]", 29),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_docs = make_documents(spark, [])
    assert (
        collect_rows(scan_secrets(empty_docs))
        == collect_rows(mask_secrets(empty_docs))
        == []
    )
