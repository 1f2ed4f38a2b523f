from __future__ import annotations

import pandas as pd
import pytest

from custlens.operators import cleaning, profiling
from custlens.operators.census import LineStatistics
from custlens.plans.ingest import run_profile
from custlens.queries import sql
from custlens.queries.sales import approx_distinct_counts
from custlens.runtime import create_local_dataframe
from custlens.sources.outputs import read_report
from tests.support import collect_rows, run_sql


def make_numeric_df(spark, values):
    return create_local_dataframe(
        spark, [("g", value) for value in values], "g string, x double"
    )


def test_profile_supports_arbitrary_schemas(spark, output):
    records = [
        ("", 1, None, 5),
        ("NULL", 3, None, 5),
        (None, None, None, 5),
        ("x", None, None, 5),
    ]
    df = create_local_dataframe(
        spark, records, "`the name` string, value int, `a.b` double, weight int"
    )
    profile = run_profile(spark, df, output)
    assert collect_rows(
        profile, "column_name", "data_type", "n_rows", "n_null", "p0", "p50"
    ) == [
        ("a.b", "double", 4, 4, None, None),
        ("the name", "string", 4, 1, None, None),
        ("value", "int", 4, 2, 1.0, 2.0),
        ("weight", "int", 4, 0, 5.0, 5.0),
    ]
    assert read_report(spark, output, "sample_rows").count() == 3
    assert collect_rows(
        profiling.profile_table(df.select("the name")), "n_null", "p50"
    ) == [(1, None)]


def test_wide_table_profile_counts_nulls_in_every_column(spark):
    df = spark.range(50).selectExpr(
        *[f"IF(id >= {i}, 'x', NULL) AS c{i}" for i in range(40)]
    )
    expected = sorted((f"c{i}", "string", 50, i) for i in range(40))
    assert [
        record[:4] for record in collect_rows(profiling.profile_table(df))
    ] == expected
    assert collect_rows(profiling.null_counts(df)) == expected


def test_describe_numeric_matches_pandas_for_large_values_with_low_variance(spark):
    offsets = pd.Series([0.0, 1, 1, 2, 5, 9, 9, 9, 30])
    stats = profiling.describe_numeric(
        make_numeric_df(spark, offsets + 1e12), [25]
    ).first()
    assert stats.std == pytest.approx(offsets.std(), rel=1e-12)
    assert stats.mean - 1e12 == pytest.approx(offsets.mean(), abs=1e-3)
    assert (stats.n, stats.p25 - 1e12) == (9, offsets.quantile(0.25))


def test_histogram_counts_match_reported_bin_edges(spark):
    values = [step / 100 for step in range(71)] + [1.0]
    bins = profiling.histogram(make_numeric_df(spark, values), "x", [10, 50]).collect()
    assert len(bins) == 60
    for row in bins:
        in_bin = [
            v >= row.bin_low and (v < row.bin_high or row.bin == row.n_bins)
            for v in values
        ]
        assert row.n == sum(in_bin)


def test_histogram_of_constant_values_has_unit_range(spark):
    histogram = profiling.histogram(make_numeric_df(spark, [7.0, 7.0, None]), "x", [2])
    assert collect_rows(histogram) == [(2, 1, 6.5, 7.0, 0), (2, 2, 7.0, 7.5, 2)]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    assert 0.3 + 1.5 * (0.3 - 0.2) < 0.45
    df = make_numeric_df(spark, [0.04, 0.2, 0.25, 0.3, 0.45])
    assert collect_rows(profiling.box_stats(df, ["g"], ["x"])) == [
        ("g", "x", 5, 0.2, 0.25, 0.3, 0.2, 0.45, 1)
    ]


def test_single_value_has_mean_but_no_confidence_interval(spark):
    intervals = profiling.mean_intervals(
        make_numeric_df(spark, [4.0, None]), ["g"], ["x"]
    )
    assert collect_rows(intervals) == [("g", "x", 1, 4.0, None, None, None)]


def test_value_counts_breaks_ties_lexicographically(spark):
    df = create_local_dataframe(spark, [(9,), (10,), (7,), (7,), (None,)], "x int")
    counts = profiling.value_counts(df, ["x"])
    assert collect_rows(counts, "place", "value", "n") == [
        (1, "7", 2),
        (2, "10", 1),
        (3, "9", 1),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_tolerance_at_every_cube_level(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    exact_counts = run_sql(
        f"""SELECT country, {sql.month("invoice_ts")} AS sale_month, count(*),
                   count(DISTINCT customer_id), count(DISTINCT invoice), count(DISTINCT stock_code)
            FROM {sql.KEYED_LINES} WHERE country IS NOT NULL AND invoice_ts IS NOT NULL
            GROUP BY CUBE (country, sale_month)""",
        data_dir,
    )
    expected = {
        record[:2]: record[2:] for record in zip(*exact_counts.to_pydict().values())
    }
    estimates = approx_distinct_counts(spark, data_dir).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        assert row.n_lines == expected[row[:2]][0]
        assert row[3:] == pytest.approx(expected[row[:2]][1:], rel=0.03, abs=1)


def test_line_statistics_match_separate_cleaning_and_profiling(awkward_lines):
    stats = LineStatistics(awkward_lines)
    cleaned_df = cleaning.clean_lines(awkward_lines)
    assert collect_rows(stats.cleaned) == collect_rows(cleaned_df)
    assert collect_rows(stats.raw_profile()) == collect_rows(
        profiling.profile_table(awkward_lines)
    )
    assert collect_rows(stats.cleaned_profile()) == collect_rows(
        profiling.profile_table(cleaned_df)
    )
