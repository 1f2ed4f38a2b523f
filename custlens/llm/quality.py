"""A document quality classifier: kernel ridge regression, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over text
statistics. Each partition computes partial sums of the normal equations and Spark aggregates them,
so only one fixed-size matrix is collected regardless of the number of examples. Isotonic regression
then maps ridge scores to probabilities. It is fitted on leave-one-out scores, which are as
uncertain as scores for unseen documents, so no held-out calibration set is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.llm.text_statistics import STATISTIC_NAMES, text_statistics
from custlens.operators.joins import fits_broadcast
from custlens.runtime import materialize

THRESHOLD = 0.3

_EXAMPLES_PER_TASK = 50_000
# Floor the standard deviation so a near-constant statistic does not inflate distances to new texts.
_LEAST_SPREAD = 0.05
# Ridge targets are 0 or 1. For calibration, scores are binned by this step and clipped to this range.
_SCORE_STEP = 0.001
_SCORE_RANGE = (-1.0, 2.0)


@dataclass(frozen=True)
class KernelRidgeConfig:
    """Kernel ridge hyperparameters. ``bandwidth`` is in standard deviations per statistic."""

    n_features: int = 384
    bandwidth: float = 1.0
    penalty: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class RandomFourierFeatures:
    """Maps statistics to random cosine features whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, settings: KernelRidgeConfig
    ) -> RandomFourierFeatures:
        """Sample a random feature map for statistics with the given standard deviations."""
        rng = np.random.default_rng(settings.seed)
        length_scales = (
            np.maximum(stddevs, _LEAST_SPREAD)
            * settings.bandwidth
            * math.sqrt(len(stddevs))
        )
        frequencies = (
            rng.normal(size=(len(stddevs), settings.n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * math.pi, settings.n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.cos(statistics @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, calibrated by linear interpolation over ``(knots, levels)``."""

    features: RandomFourierFeatures
    base_rate: float
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a text is high quality, or 0 if it has no words."""

        def quality_score(batch: pa.Array) -> pa.Array:
            matrix = _to_feature_matrix(batch)
            ridge_scores = self.base_rate + self.features(matrix) @ self.weights
            has_words = matrix[:, STATISTIC_NAMES.index("log_words")] > 0
            return pa.array(
                np.interp(ridge_scores, self.knots, self.levels) * has_words
            )

        return F.arrow_udf(quality_score, "double")(statistics)


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    settings: KernelRidgeConfig = KernelRidgeConfig(),
) -> DataFrame:
    """Train on ``labels`` and return ``doc_id, score, predicted`` for each row.

    The score depends only on the text, so identical texts score the same. Duplicate rows are
    preserved. Null or blank texts score 0. ``predicted`` is 1 when the score is at least
    ``threshold``. Other columns are ignored, and empty input produces empty output. See
    :func:`fit_classifier` for the label format.
    """
    doc_stats = materialize(_extract_statistics(docs))
    model = fit_classifier(doc_stats, labels, settings)
    scored = doc_stats.select("doc_id", model.score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    settings: KernelRidgeConfig = KernelRidgeConfig(),
) -> DataFrame:
    """Return the rows :func:`score_documents` accepts, with all columns and without a shuffle."""
    model = fit_classifier(
        _extract_statistics(_prefilter_labelled_docs(docs, labels)), labels, settings
    )
    return docs.filter(model.score(text_statistics("text")) >= threshold)


def fit_classifier(
    doc_stats: DataFrame,
    labels: DataFrame,
    settings: KernelRidgeConfig = KernelRidgeConfig(),
) -> QualityModel:
    """Fit on all ``doc_id, statistics`` rows that have a ``quality`` of 0 or 1 in ``labels``.

    Other label values, including null, are ignored, and labels are deduplicated. With only one
    class, every text is assigned that class; with no examples, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    examples = materialize(
        doc_stats.join(valid_labels, "doc_id").select(
            "statistics", F.col("quality").cast("double")
        )
    )
    n_examples, base_rate, *stddevs = examples.select(
        F.count("*"),
        F.coalesce(F.avg("quality"), F.lit(0.5)),
        *[
            F.zeroifnull(F.stddev_pop(F.col("statistics")[i]))
            for i in range(len(STATISTIC_NAMES))
        ],
    ).first()
    features = RandomFourierFeatures.draw(np.array(stddevs), settings)
    if n_examples == 0:
        prior = np.array([base_rate])
        return QualityModel(
            features, base_rate, np.zeros(settings.n_features), prior, prior
        )

    examples = examples.coalesce(math.ceil(n_examples / _EXAMPLES_PER_TASK))
    gram, moments = _normal_equations(examples, features, base_rate)
    inverse_gram = np.linalg.inv(gram + settings.penalty * np.eye(len(gram)))
    weights = inverse_gram @ moments
    score_bins = _leave_one_out_score_counts(
        examples, features, base_rate, weights, inverse_gram
    )
    return QualityModel(
        features, base_rate, weights, *fit_isotonic_regression(score_bins)
    )


def fit_isotonic_regression(
    points: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on ``(score, positives, examples)``; return knots and levels."""
    pools: list[tuple[float, float, float, int]] = []
    for score, positives, examples in sorted(points):
        low = score
        while pools and pools[-1][2] * examples >= positives * pools[-1][3]:
            low, _, prev_positives, prev_examples = pools.pop()
            positives = positives + prev_positives
            examples = examples + prev_examples
        pools.append((low, score, positives, examples))
    level_by_knot = {
        knot: n_pos / n for low, high, n_pos, n in pools for knot in (low, high)
    }
    return np.array(list(level_by_knot)), np.array(list(level_by_knot.values()))


def _prefilter_labelled_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop unlabelled documents early, unless that would shuffle texts instead of statistics."""
    ids = labels.select("doc_id")
    return (
        docs.join(F.broadcast(ids), "doc_id", "left_semi")
        if fits_broadcast(ids)
        else docs
    )


def _extract_statistics(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_statistics("text").alias("statistics"))


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))


def _normal_equations(
    examples: DataFrame, features: RandomFourierFeatures, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y`` for the feature matrix ``Z`` and the centred labels ``y``."""
    n_features = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features + 1, n_features))
        for batch in batches:
            z = features(_to_feature_matrix(batch["statistics"]))
            sums[:-1] += z.T @ z
            sums[-1] += (batch["quality"].to_numpy() - base_rate) @ z
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.mapInArrow(sum_partition, "cell long, value double")
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    sums = cells["value"].to_numpy().reshape(n_features + 1, n_features)
    return sums[:-1], sums[-1]


def _leave_one_out_score_counts(
    examples: DataFrame,
    features: RandomFourierFeatures,
    base_rate: float,
    weights: np.ndarray,
    inverse_gram: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Return ``(score, positives, examples)`` for each bin of leave-one-out ridge scores."""

    def leave_one_out_score(statistics: pa.Array, quality: pa.Array) -> pa.Array:
        z = features(_to_feature_matrix(statistics))
        leverage = ((z @ inverse_gram) * z).sum(axis=1)
        score = (base_rate + z @ weights - leverage * quality.to_numpy()) / (
            1 - leverage
        )
        return pa.array(
            np.round(np.clip(score, *_SCORE_RANGE) / _SCORE_STEP) * _SCORE_STEP
        )

    score_bin = F.arrow_udf(leave_one_out_score, "double")("statistics", "quality")
    bin_counts = (
        examples.withColumn("step", score_bin)
        .groupBy("step")
        .agg(F.sum("quality"), F.count("*"))
    )
    return [tuple(row) for row in bin_counts.collect()]
