from __future__ import annotations

from statistics import fmean

import numpy as np
import pytest

from custlens.llm import quality, queries
from custlens.llm.tables import read_text_table
from custlens.llm.text_statistics import STATISTIC_NAMES, text_statistics
from custlens.operators.joins import BROADCAST_BYTES_KEY
from custlens.runtime import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    with_clashing_columns,
)
from tests.support import collect_as_dict, collect_rows

GOOD_TEXTS = [make_text(20 + 9 * n, n) for n in range(30)]
JUNK_TEXTS = [f"BUY{n}!! " * (20 + 9 * n) for n in range(30)]


def make_labels(spark, pairs):
    return create_local_dataframe(spark, pairs, "doc_id long, quality int")


def test_computes_statistics_for_short_text(spark):
    (row,) = (
        make_documents(spark, ["Go go go!\n12345678"])
        .select(text_statistics("text"))
        .first()
    )
    stats = dict(zip(STATISTIC_NAMES, row))
    log_stats = [stats.pop("log_words"), stats.pop("log_word_length")]
    assert np.expm1(log_stats) == pytest.approx([4, 3.75])
    byte_counts = dict(
        upper_case=1, digits=8, exclamations=1, white_space=3, line_breaks=1, letters=6
    )
    word_counts = dict(short_words=3, repeated_words=1, top_word=1, stutters=1)
    expected_ratios = {
        name: byte_counts.get(name, 0) / 18 + word_counts.get(name, 0) / 4
        for name in stats
    }
    assert {
        name: sqrt_ratio**2 for name, sqrt_ratio in stats.items()
    } == pytest.approx(expected_ratios)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 4))
    features = quality.RandomFourierFeatures.draw(
        np.ones(4), quality.KernelRidgeConfig(n_features=20_000)
    )(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / (2 * 4)), abs=0.04
    )


def test_distributed_fit_matches_ridge_solution_and_leave_one_out_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_TASK", 10)
    stats = np.random.default_rng(2).normal(size=(40, len(STATISTIC_NAMES)))
    labels = (stats[:, 0] + stats[:, 1] > 0).astype(int)
    schema = "doc_id long, statistics array<double>"
    stats_df = create_local_dataframe(spark, enumerate(stats.tolist()), schema)
    config = quality.KernelRidgeConfig(n_features=24)
    model = quality.fit_classifier(
        stats_df, make_labels(spark, enumerate(labels.tolist())), config
    )
    features = model.features(stats)
    centred_labels = labels - labels.mean()

    def solve_ridge(train_rows):
        gram = features[train_rows].T @ features[train_rows] + config.penalty * np.eye(
            24
        )
        return np.linalg.solve(
            gram, features[train_rows].T @ centred_labels[train_rows]
        )

    assert model.weights == pytest.approx(solve_ridge(slice(None)))
    loo_scores = [
        labels.mean() + features[n] @ solve_ridge(np.arange(40) != n) for n in range(40)
    ]
    assert model.knots[[0, -1]] == pytest.approx(
        [min(loo_scores), max(loo_scores)], abs=0.001
    )


def test_isotonic_regression_pools_violators_by_weight():
    knots, levels = quality.fit_isotonic_regression(
        [(0.3, 0, 2), (0.1, 0, 5), (0.2, 1, 2), (0.9, 3, 3)]
    )
    assert (list(knots), list(levels)) == ([0.1, 0.2, 0.3, 0.9], [0, 0.25, 0.25, 1])


def test_held_out_recall_is_high_for_both_classes(spark, text_dir):
    labels = collect_as_dict(
        read_text_table(spark, text_dir, "labels"), "doc_id", "quality"
    )
    scored = queries.quality_scores(spark, text_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert fmean(row.predicted == label for row in held_out_rows) >= 0.9


def test_edge_case_rows_are_scored_and_filtered_by_text_only(spark, configure):
    edge_case_rows = [
        (100 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_rows += [(None, GOOD_TEXTS[0]), (0, GOOD_TEXTS[0])]
    docs = with_clashing_columns(
        make_documents(spark, [*GOOD_TEXTS, *JUNK_TEXTS, *edge_case_rows])
    )
    labels = make_labels(
        spark, [*[(n, int(n < 30)) for n in range(60)], (0, 1), (1, None), (None, 0)]
    )
    scored = quality.score_documents(docs, labels).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert [row.score for row in scored if row.doc_id in (0, None)] == [1.0] * 3
    assert [row.score for row in scored if row.doc_id in (100, 101, 102)] == [0.0] * 3
    accepted_ids = {row.doc_id for row in scored if row.predicted}
    assert accepted_ids & set(range(60)) == set(range(30))
    filtered = quality.filter_by_quality(docs, labels)
    assert collect_rows(filtered) == [
        row for row in collect_rows(docs) if row[0] in accepted_ids
    ]
    configure(BROADCAST_BYTES_KEY, 0)
    assert collect_rows(quality.filter_by_quality(docs, labels)) == collect_rows(
        filtered
    )


@pytest.mark.parametrize(
    ("pairs", "score"), [([], 0.5), ([(0, 1)], 1.0), ([(0, 0), (1, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, pairs, score):
    scored = quality.score_documents(
        make_documents(spark, [GOOD_TEXTS[0], JUNK_TEXTS[0]]), make_labels(spark, pairs)
    )
    assert collect_rows(scored, "score") == [(score,)] * 2


def test_empty_input_returns_no_scores(spark):
    assert (
        collect_rows(
            quality.score_documents(
                make_documents(spark, []), make_labels(spark, [(0, 1)])
            )
        )
        == []
    )
