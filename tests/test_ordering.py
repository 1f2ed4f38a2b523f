"""Tests that compare quantiles, ranks and running totals with NumPy and in-memory sorting."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from custlens.operators import quantiles, ranking
from custlens.operators.cut_points import find_cut_points
from custlens.operators.value import flag_top_fraction, with_quantile_tiers
from custlens.runtime import create_local_dataframe
from tests.support import collect_as_dict, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

QUANTILE_LEVELS = [
    Fraction(0),
    Fraction(1, 100),
    Fraction(1, 3),
    Fraction(1, 2),
    Fraction(99, 100),
    Fraction(1),
]
_rng = np.random.default_rng(0)
SAMPLE_COLUMNS = {
    "spread": _rng.lognormal(3, 2, 5000) * _rng.choice([-1, 1, 1], 5000),
    "tied": _rng.choice([0.0, -0.0, 1.0, 1.0, 2.0, 7.5], 5000),
    "narrow": 1e15 + _rng.permutation(5000),
    "nested": 1 + 2.0 ** -_rng.uniform(13, 52, 5000),
    "extreme": _rng.choice([-1, 1], 5000) * 10.0 ** _rng.uniform(-320, 300, 5000),
}


def test_order_statistics_are_exact_for_any_distribution(spark):
    df = spark.createDataFrame(pd.DataFrame(SAMPLE_COLUMNS))
    stats = quantiles.order_statistics(df, list(SAMPLE_COLUMNS), QUANTILE_LEVELS)
    for name, values in SAMPLE_COLUMNS.items():
        sorted_values = np.sort(values)
        for level in QUANTILE_LEVELS:
            assert stats[name].lower(level) == sorted_values[int(level * 4999)]
            expected = np.quantile(values, float(level))
            assert stats[name].percentile(level) == pytest.approx(
                expected, rel=1e-11, abs=0
            )


def test_order_statistics_ignore_nulls_and_nans(spark):
    df = create_local_dataframe(
        spark, [(None, None), (float("nan"), None), (4.0, None)], "a double, b int"
    )
    stats = quantiles.order_statistics(df, ["a", "b"], QUANTILE_LEVELS)
    assert (stats["a"].n, stats["a"].percentile(Fraction(1, 3))) == (1, 4.0)
    assert (stats["b"].n, stats["b"].edges(3)) == (0, [None, None])


@pytest.mark.parametrize("interpolate", [True, False])
def test_grouped_quantiles_apply_row_weights_across_partitions(spark, interpolate):
    groups = _rng.choice(["hot"] * 8 + ["b", "c"], 2000).tolist() + ["single"]
    values = _rng.normal(size=2001).round(2)
    weights = _rng.integers(1, 4, 2001)
    df = create_local_dataframe(
        spark, zip(groups, values, weights), "g string, x double, w bigint"
    )
    frequencies = quantiles.value_frequencies(df, ["x"], ["g"], "w")
    result = quantiles.grouped_quantiles(
        frequencies, ["g"], {"q": Fraction(1, 4)}, interpolate
    )
    expected = {}
    for group in set(groups):
        mask = np.array(groups) == group
        repeated = np.repeat(values[mask], weights[mask])
        expected[group] = np.quantile(
            repeated, 0.25, method="linear" if interpolate else "lower"
        )
    assert collect_as_dict(result, "g", "q") == pytest.approx(expected)


@pytest.mark.parametrize(
    ("values", "labels", "expected"),
    [
        ([1, 2, 2, 2, 3, 4, 5, 6, 7, 8], "1234", "1111233444"),
        ([1, 2, 3, 4], "123", "1123"),
        ([5, 5, 5, 5, 9], "1234", "11114"),
        ([5], "123", "1"),
    ],
)
def test_quantile_tiers_assign_ties_to_same_tier(spark, values, labels, expected):
    df = create_local_dataframe(spark, [(value,) for value in values], "x int")
    assert collect_rows(with_quantile_tiers(df, "x", labels)) == list(
        zip(values, expected)
    )


def test_strict_quantile_tiers_reject_duplicate_edges(spark):
    with pytest.raises(ValueError, match="too few different values"):
        with_quantile_tiers(
            spark.range(9).selectExpr("id DIV 8 AS x"), "x", "abc", strict=True
        )


def test_quantile_tiers_match_pandas_qcut(spark):
    values = pd.Series(SAMPLE_COLUMNS["spread"][:998].round(), name="x")
    tiered = with_quantile_tiers(spark.createDataFrame(values.to_frame()), "x", "abcde")
    assert collect_rows(tiered) == sorted(
        zip(values, pd.qcut(values, 5, labels=list("abcde")))
    )


def test_ranks_are_consecutive_across_partitions_with_ties(spark):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 1, id % 50) AS x")
    expected = sorted(df.collect(), key=lambda row: (-row.x, row.id))
    ranked = ranking.with_rank(df, [F.desc("x"), "id"])
    assert ranked.rdd.getNumPartitions() > 1
    assert collect_as_dict(ranked, "id", "rank") == {
        row.id: i for i, row in enumerate(expected, start=1)
    }


@pytest.mark.parametrize("n", [20, 3000])
def test_top_n_rows_are_ranked_in_order_even_with_fewer_rows_than_limit(spark, n):
    top_rows = ranking.top_n_rows(spark.range(n), [F.desc("id")], 50)
    assert collect_rows(top_rows) == [
        (rank, n - rank) for rank in range(1, min(n, 50) + 1)
    ]


def test_running_totals_are_exact_when_group_spans_partitions(spark):
    records = [
        ("hot" if i % 4 else f"g{i % 28}", i, Decimal(i * 37 % 101 - 20).scaleb(-8))
        for i in range(2000)
    ]
    df = create_local_dataframe(spark, records, "g string, i int, amount decimal(28,8)")
    expected = []
    for group in {record[0] for record in records}:
        group_records = [record for record in records if record[0] == group]
        cumulative_sums = list(accumulate(amount for *_, amount in group_records))
        expected += [
            (i, running_total, cumulative_sums[-1])
            for (_, i, _), running_total in zip(group_records, cumulative_sums)
        ]
    result = ranking.running_totals(df, ["g"], ["i"], amount=F.col("amount"))
    assert collect_rows(result, "i", "running_amount", "total_amount") == sorted(
        expected
    )


@pytest.mark.parametrize(("n", "flagged"), [(4, []), (14, [1, 3]), (15, [1, 3, 5])])
def test_flag_top_fraction_flags_at_most_20_percent(spark, n, flagged):
    result = flag_top_fraction(
        spark.range(n).selectExpr("id", "id % 2 AS x"), "x", "id"
    )
    assert collect_as_dict(result, "id", "top_flag") == {
        i: int(i in flagged) for i in range(n)
    }


@pytest.mark.parametrize(
    "first_key", [-3000, 2**62], ids=["around zero", "beyond doubles"]
)
def test_find_cut_points_matches_full_sort(spark, first_key):
    records = [
        (n % 2, n**2 % 7, first_key + n**2 * 7919 + n) for n in range(6000)
    ] + [(2, 5, 0)]
    df = create_local_dataframe(spark, records, "g int, x long, id long")
    expected = {}
    for group in range(3):
        sorted_rows = sorted(record[1:] for record in records if record[0] == group)
        expected[group] = [
            sorted_rows[0],
            sorted_rows[len(sorted_rows) // 3],
            sorted_rows[-1],
        ]
    assert find_cut_points(df, "x", "id", ["1L", "n DIV 3 + 1", "n"], "g") == expected
