"""Recency, frequency and monetary (RFM) customer metrics, scoring and segmentation."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.functions.binning import bin_label
from custlens.functions.dates import elapsed_full_days, time_literal
from custlens.functions.money import total
from custlens.functions.parsing import anchor_pattern
from custlens.operators.customers import FREQUENCY_COLUMNS
from custlens.operators.cut_points import CutPoint, find_cut_points
from custlens.operators.quantiles import (
    quantile_probabilities,
    order_statistics,
    weighted_order_statistics,
)
from custlens.operators.ranking import with_rank
from custlens.runtime import run_concurrently, create_local_dataframe

SCORES = (1, 2, 3, 4, 5)
MEASURES = ("recency", "frequency", "monetary")
SCORE_COLUMNS = ("r_score", "f_score", "m_score")

# The ten standard segments, keyed by a regex over the concatenated recency and frequency scores.
SEGMENT_GRID = {
    "[1-2][1-2]": "hibernating",
    "[1-2][3-4]": "at_risk",
    "[1-2]5": "cant_loose",
    "3[1-2]": "about_to_sleep",
    "33": "need_attention",
    "[3-4][4-5]": "loyal_customers",
    "41": "promising",
    "51": "new_customers",
    "[4-5][2-3]": "potential_loyalists",
    "5[4-5]": "champions",
}

# The four ascending quintile edges of each measure.
Edges = Mapping[str, Sequence[float | None]]


def rfm_metrics(
    totals: DataFrame,
    as_of: datetime | None,
    frequency: str = "invoices",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Derive recency in days, frequency (``invoices`` or ``lines``) and spend from customer totals.

    ``keep`` lists additional columns to pass through.
    """
    return totals.select(
        "customer_id",
        elapsed_full_days(F.col("last_ts"), time_literal(as_of)).alias("recency"),
        F.col(FREQUENCY_COLUMNS[frequency]).alias("frequency"),
        F.col("spend").alias("monetary"),
        *keep,
    )


def quintile_edges(metrics: DataFrame) -> Edges:
    """Compute the exact quintile edges of the three measures. Scans ``metrics`` several times."""
    stats_by_measure = order_statistics(
        metrics, MEASURES, quantile_probabilities(len(SCORES))
    )
    return {
        measure: stats.edges(len(SCORES)) for measure, stats in stats_by_measure.items()
    }


def estimated_quintile_edges(
    metrics: DataFrame, relative_error: float = 0.001
) -> Edges:
    """Approximate quintile edges in one pass, with relative rank error up to ``relative_error``."""
    probabilities = [float(p) for p in quantile_probabilities(len(SCORES))[1:-1]]
    estimates = metrics.approxQuantile(list(MEASURES), probabilities, relative_error)
    return {
        name: edges or [None] * len(probabilities)
        for name, edges in zip(MEASURES, estimates)
    }


def score_by_value(metrics: DataFrame, edges: Edges) -> DataFrame:
    """Add R, F and M scores from 1 to 5 and their ``rfm_code``. Equal values get the same score."""
    scored = metrics.withColumns(
        {
            "r_score": bin_label(F.col("recency"), edges["recency"], SCORES[::-1]),
            "f_score": bin_label(F.col("frequency"), edges["frequency"], SCORES),
            "m_score": bin_label(F.col("monetary"), edges["monetary"], SCORES),
        }
    )
    return scored.withColumn(
        "rfm_code", F.expr("string(r_score * 100 + f_score * 10 + m_score)")
    )


def score_by_rank(metrics: DataFrame, include_rank: bool = False) -> DataFrame:
    """Add ``r_score`` and ``f_score``. Scans ``metrics`` several times.

    So many customers have one or two invoices that binning by value would leave empty quintiles.
    Frequency is therefore scored by rank, with ties broken by customer ID. This needs only four cut
    points; a global sort runs only if ``include_rank`` is set, to add a ``frequency_rank`` column.
    """

    def with_frequency_score() -> DataFrame:
        if include_rank:
            ranked = with_rank(metrics, ["frequency", "customer_id"], "frequency_rank")
            f_score = rank_quintile("frequency_rank", f"{ranked.count()}L")
            return ranked.withColumn("f_score", f_score)
        return metrics.withColumn(
            "f_score", score_by_cut_points(frequency_cut_points(metrics)[0])
        )

    stats, scored = run_concurrently(
        metrics.sparkSession,
        lambda: order_statistics(
            metrics, ["recency"], quantile_probabilities(len(SCORES))
        ),
        with_frequency_score,
    )
    r_score = bin_label(
        F.col("recency"), stats["recency"].edges(len(SCORES)), SCORES[::-1]
    )
    return scored.select(
        *scored.drop("f_score").columns, r_score.alias("r_score"), "f_score"
    )


def frequency_cut_points(
    metrics: DataFrame, by: str | None = None
) -> dict[Any, list[CutPoint]]:
    """Return the frequency and ID of the last customer in each of the four lower rank quintiles."""
    ranks = [f"{i} * (n - 1) DIV {len(SCORES)} + 1" for i in range(1, len(SCORES))]
    return find_cut_points(metrics, "frequency", "customer_id", ranks, by)


def score_by_cut_points(
    cut_points: Sequence[tuple[int | str, int | str | None]],
) -> Column:
    """Score frequency against :func:`frequency_cut_points`, given as numbers or SQL expressions."""
    terms = ["1"]
    for frequency, key in cut_points:
        tiebreaker = (
            "customer_id IS NOT NULL" if key is None else f"customer_id > {key}"
        )
        terms.append(
            f"IF(frequency > {frequency} OR frequency = {frequency} AND {tiebreaker}, 1, 0)"
        )
    return F.expr(" + ".join(terms))


def rank_quintile(rank: str, n: str) -> Column:
    """Return the quintile of a one-based rank among ``n`` rows, both given as SQL expressions."""
    n_bins = len(SCORES)
    edges_below = (
        f"int({i} * ({n} - 1) DIV {n_bins} + 1 < {rank})" for i in range(1, n_bins)
    )
    return F.expr(f"1 + {' + '.join(edges_below)}")


def assign_segments(
    scored: DataFrame, grid: Mapping[str, str] = SEGMENT_GRID
) -> DataFrame:
    """Add ``rfm_segment`` from the first pattern matching the R and F scores, or null if none."""

    def match_segment(rf_code: str) -> str | None:
        return next(
            (grid[pattern] for pattern in grid if re.fullmatch(pattern, rf_code)), None
        )

    segments = F.lit([match_segment(f"{r}{f}") for r in SCORES for f in SCORES]).cast(
        "array<string>"
    )
    grid_index = F.expr(f"(r_score - 1) * {len(SCORES)} + f_score")
    return scored.withColumn("rfm_segment", F.element_at(segments, grid_index))


def apply_code_patterns(scored: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add the lowest ``rule_id`` whose ``code_pattern`` matches ``rfm_code``, and its segment name.

    A pattern has three tokens, each a digit or a range such as ``[2-4]``; malformed patterns match
    nothing. Patterns are evaluated against the 125 possible codes rather than per customer.
    """
    token_regex = r"[0-9]|\[[0-9]-[0-9]\]"
    tokens = F.regexp_extract_all("code_pattern", F.lit(token_regex), 0)
    codes = patterns.filter(
        F.col("code_pattern").rlike(anchor_pattern(f"(?:{token_regex}){{3}}"))
    )
    for index, score in enumerate(SCORE_COLUMNS):
        bounds = F.translate(tokens[index], "[-]", "")
        codes = codes.withColumn(score, F.explode(F.lit([str(s) for s in SCORES])))
        codes = codes.filter(
            F.col(score).between(F.left(bounds, F.lit(1)), F.right(bounds, F.lit(1)))
        )
    rule_lookup = codes.groupBy(F.concat(*SCORE_COLUMNS).alias("rfm_code")).agg(
        F.min("rule_id").alias("rule_id"),
        F.min_by("segment_name", "rule_id").alias("segment_name"),
    )
    segmented = scored.join(F.broadcast(rule_lookup), "rfm_code", "left")
    return segmented.select(*scored.columns, "rule_id", "segment_name")


def segment_members(
    segmented: DataFrame, segment: str | None = None, code: str | None = None
) -> DataFrame:
    """Filter customers by segment, RFM code or both. Return all customers if neither is given."""
    if segment is not None:
        segmented = segmented.filter(F.col("rfm_segment") == segment)
    if code is not None:
        segmented = segmented.filter(F.col("rfm_code") == code)
    return segmented


def segment_profile(segmented: DataFrame) -> DataFrame:
    """Return customer count, mean scores (rounded half to even) and mean measures per segment."""
    return segmented.groupBy("rfm_segment").agg(
        F.count("*").alias("n_customers"),
        *[F.rint(F.avg(score)).cast("int").alias(score) for score in SCORE_COLUMNS],
        *[F.avg(measure).alias(f"mean_{measure}") for measure in MEASURES],
    )


def segment_spend(segmented: DataFrame) -> DataFrame:
    """Return customer count, mean measures, and exact median and total spend per segment.

    A grid has at most 25 segments, so each is treated as a measure and all medians are computed
    together without shuffling customer rows. Scans ``segmented`` several times.
    """
    assigned = segmented.dropna(subset="rfm_segment")
    p50 = Fraction(1, 2)
    spend = assigned.selectExpr(
        "rfm_segment AS measure", "monetary AS value", "1L AS weight"
    )
    stats_by_segment = weighted_order_statistics(spend, [p50])
    medians = create_local_dataframe(
        segmented.sparkSession,
        [
            (segment, stats.percentile(p50))
            for segment, stats in stats_by_segment.items()
        ],
        "rfm_segment string, median_monetary double",
    )
    mean_columns = [f"mean_{measure}" for measure in MEASURES]
    summary = assigned.groupBy("rfm_segment").agg(
        F.count("*").alias("n_customers"),
        *[F.avg(measure).alias(name) for measure, name in zip(MEASURES, mean_columns)],
        total("monetary").alias("total_monetary"),
    )
    return summary.join(medians, "rfm_segment").select(
        "rfm_segment", "n_customers", *mean_columns, "median_monetary", "total_monetary"
    )


def score_grids(scored: DataFrame) -> DataFrame:
    """Return customer count and mean spend for each cell of the RF, RM and FM score grids."""
    cells = scored.selectExpr(
        "monetary",
        """stack(3, 'RF', r_score, f_score, 'RM', r_score, m_score, 'FM', f_score, m_score)
           AS (grid, first_score, second_score)""",
    )
    return cells.groupBy("grid", "first_score", "second_score").agg(
        F.count("*").alias("n_customers"),
        (total("monetary") / F.count("*")).alias("mean_monetary"),
    )
