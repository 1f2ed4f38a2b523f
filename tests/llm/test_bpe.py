"""Test BPE encoding and decoding against the Hugging Face tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from custlens.llm import queries
from custlens.llm.bpe import (
    DEFAULT_TOKENIZER_FILE,
    decode_documents,
    encode_documents,
    load_encoding,
)
from custlens.llm.bpe_merging import MergeTable, merge_pieces
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, with_clashing_columns
from tests.support import collect_as_dict, physical_plan, collect_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )


def encode_with_library(library, texts):
    encodings = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoded.ids for encoded in encodings]


def test_leftmost_lowest_rank_pair_merges_first():
    table = MergeTable.of([(1, 2, 10), (1, 1, 11), (11, 10, 12)])
    symbols = np.array([1, 1, 1, 1, 1, 1, 2, 1, 1, 2, 2])
    offsets = np.array([0, 3, 7, 10, 11])
    assert merge_pieces(symbols, offsets, table).to_pylist() == [
        [11, 1],
        [12],
        [1, 10],
        [2],
    ]


def test_contractions_whitespace_and_special_tokens_match_library(encoding, library):
    rng = random.Random(0)
    fragments = [
        "'",
        "'s",
        "'ll",
        "'r",
        "e",
        "l",
        "S",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "　",
        "\x1c",
    ]
    fragments += [
        "a",
        "é",
        "1",
        "²",
        "!",
        "中",
        "😀",
        "\0",
        "՘",
        "<|endoftext|>",
        "<|",
        "endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(10_000)
    ]
    texts += ["a" * 1025, " " * 512, "ab" * 700, "=" * 255]
    assert encoding.encode_batch(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_merging_very_long_pieces_matches_library(encoding, library):
    letters = "".join(random.Random(0).choices("acgtéh", k=20_000))
    texts = [
        "a" * 50_001,
        letters,
        letters[::-1],
        "7" * 4095,
        "7" * 4096,
        " " * 8191 + "x",
    ]
    assert encoding.encode_batch(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


@given(st.lists(st.text(), max_size=8))
@settings(deadline=None, database=None)
def test_arbitrary_text_matches_library_and_round_trips(encoding, library, texts):
    ids = encoding.encode_batch(pa.array(texts, pa.string()))
    assert ids.to_pylist() == encode_with_library(library, texts)
    assert encoding.decode_batch(ids).to_pylist() == texts


def test_decoding_invalid_sequences_matches_library(encoding, library):
    rng = random.Random(1)
    sequences = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=5) for _ in range(2000)
    ]
    expected = library.decode_batch(sequences, skip_special_tokens=False)
    decoded = encoding.decode_batch(
        pa.array([*sequences, None, [None, -1, 64]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [*expected, "", "a"]


def test_corpus_is_encoded_once_and_matches_library(spark, text_dir, corpus, library):
    texts = collect_as_dict(corpus, "doc_id", "text")
    result = queries.bpe_round_trip(spark, text_dir)
    expected = []
    for (doc_id, text), ids in zip(
        texts.items(), encode_with_library(library, texts.values())
    ):
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (doc_id, len(ids), hashlib.sha256(packed).hexdigest(), plain.sha256(text))
        )
    assert collect_rows(result) == sorted(expected)
    plan = physical_plan(result)
    assert plan.count("bpe_round_trip") == 1 and "Exchange" not in plan


def test_edge_case_rows_round_trip(spark, encoding, library):
    texts = [*EDGE_CASE_TEXTS, "x"]
    docs = with_clashing_columns(make_documents(spark, [*EDGE_CASE_TEXTS, (3, "x")]))
    decoded = decode_documents(encode_documents(docs, encoding), encoding)
    assert collect_rows(decoded, "decoded", "token_ids", "n_tokens") == sorted(
        (text or "", ids, len(ids))
        for text, ids in zip(texts, encode_with_library(library, texts))
    )
    assert collect_rows(encode_documents(make_documents(spark, []), encoding)) == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_encoding(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
