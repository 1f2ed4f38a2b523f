from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest

from custlens.llm import queries
from custlens.llm.context_trees import train_language_model
from custlens.llm.language_id import compute_code_lengths, identify_languages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    with_clashing_columns,
)
from tests.support import collect_as_dict, collect_rows

TRAINING_TEXTS = {
    "aa": ["abracadabra", "a", "cabaré é", "abracadabra"],
    "bb": [make_text(200), "zz"],
}
TEXTS = [
    "abracadabra",
    "",
    "b",
    "cadabré😀\0",
    make_text(30, "unseen"),
    make_text(10),
    "q" * 500,
]


def make_labelled_documents(spark, texts_by_language):
    records = [
        (None, text, lang)
        for lang, texts in texts_by_language.items()
        for text in texts
    ]
    return make_documents(spark, records)


def reference_code_length(training_texts, text, order):
    """Return the code length in bits using a naive, byte-by-byte PPM method C with exclusion."""
    counts_by_context = defaultdict(Counter)
    for sample in map(str.encode, training_texts):
        for position, byte in enumerate(sample):
            for length in range(min(position, order) + 1):
                counts_by_context[sample[position - length : position]][byte] += 1
    data, bits = text.encode(), 0.0
    for position, byte in enumerate(data):
        excluded = set()
        for length in range(min(position, order), -1, -1):
            if counts := counts_by_context.get(data[position - length : position]):
                total = len(counts) + sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                )
                bits -= math.log2((counts[byte] or len(counts)) / total)
                if byte in counts:
                    break
                excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def bits_of(spark, model, **options):
    code_lengths = compute_code_lengths(make_documents(spark, TEXTS), model, **options)
    return np.array([row.bits for row in sorted(code_lengths.collect())])


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    model = train_language_model(make_labelled_documents(spark, TRAINING_TEXTS), order)
    expected = [
        [
            reference_code_length(samples, t, order)
            for samples in TRAINING_TEXTS.values()
        ]
        for t in TEXTS
    ]
    assert bits_of(spark, model) == pytest.approx(np.array(expected))


def test_code_lengths_are_independent_of_broadcast_size_and_slice_count(
    spark, many_partitions
):
    model = train_language_model(make_labelled_documents(spark, TRAINING_TEXTS))
    assert (
        0
        < model.commonest_grams(100).count()
        <= 100
        < model.commonest_grams(10**6).count()
    )
    expected = bits_of(spark, model).tolist()
    for n_slices, broadcast_bytes in ((1, 2400), (16, 0)):
        sliced_model = replace(model, n_slices=[n_slices] * 256)
        assert (
            bits_of(spark, sliced_model, broadcast_bytes=broadcast_bytes).tolist()
            == expected
        )


def test_large_context_tree_branch_is_split_into_slices(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    spaced_text = " ".join(
        f"{first} {second}" for first in letters for second in letters
    )
    n_slices = train_language_model(
        make_labelled_documents(spark, {"aa": [spaced_text]}), order=2
    ).n_slices
    assert n_slices[ord(" ")] > 4 and n_slices[ord("a")] == 1


def test_probabilities_sum_to_one_for_each_context(spark):
    model = train_language_model(make_labelled_documents(spark, TRAINING_TEXTS))
    contexts = [
        int.from_bytes(b"\1" + context) for context in (b"", b"abra", b"a ba", b"?!")
    ]
    grams = [(context << 8 | byte,) for context in contexts for byte in range(256)]
    costs = sorted(model.costs(spark.createDataFrame(grams, "gram long")).collect())
    probabilities = np.exp2(-np.array([row.bits for row in costs])).reshape(
        len(contexts), 256, -1
    )
    assert probabilities.sum(axis=1) == pytest.approx(1)


def test_identifies_language_of_held_out_documents(spark, text_dir, corpus):
    languages = collect_as_dict(corpus, "doc_id", "lang")
    predictions = queries.language_predictions(spark, text_dir).collect()
    assert len(predictions) == len(languages) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        fmean(
            row.lang_pred == languages[row.doc_id]
            for row in predictions
            if row.held_out
        )
        > 0.97
    )


def test_handles_edge_case_rows_ties_and_empty_input(spark):
    training_docs = make_labelled_documents(
        spark, {"b": ["same"], "a": ["same"], None: ["x"], "c": [None, ""]}
    )
    model = train_language_model(with_clashing_columns(training_docs))
    docs = with_clashing_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, "12 + 3", (3, "x")])
    )
    assert collect_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    ) == [
        (n, "a", 0.5) if n in (3, 5, 6) else (n, "und", 0.0)
        for n in (0, 1, 2, 3, 3, 4, 5, 6, 7)
    ]
    empty_model = train_language_model(make_documents(spark, []))
    assert collect_rows(
        identify_languages(make_documents(spark, ["x"]), empty_model)
    ) == [(0, "und", 0.0, None)]
    assert collect_rows(identify_languages(make_documents(spark, []), model)) == []
