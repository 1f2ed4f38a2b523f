from __future__ import annotations

import math

import pytest

from custlens.operators import cleaning
from custlens.queries.quality import approx_outlier_limits
from custlens.runtime import create_local_dataframe
from custlens.sources.tables import read_lines
from tests.support import make_line, make_lines, physical_plan, collect_rows


def test_each_recipe_filters_expected_lines(shop):
    assert collect_rows(cleaning.audit_recipes(shop)) == [
        ("basic", 2, 1, 1, 14, 0, 5, 240.0),
        ("capped", 2, 1, 1, 14, 0, 5, 240.0),
        ("keyed", 1, 1, 1, 15, 0, 5, 250.0),
        ("minimal", 2, 1, 0, 15, 0, 5, 240.0),
        ("raw", 0, 0, 0, 18, 0, 5, 245.0),
    ]
    row_counts = {
        name: cleaning.clean_lines(shop, r).count()
        for name, r in cleaning.RECIPES.items()
    }
    assert row_counts == {
        "raw": 18,
        "minimal": 15,
        "basic": 14,
        "keyed": 15,
        "capped": 14,
    }


def test_status_reports_first_failed_validation(spark):
    cases = [
        (make_line(invoice="C1", quantity=-1.0, country=None), "incomplete"),
        (make_line(price=math.nan), "incomplete"),
        (make_line(quantity=math.nan), "incomplete"),
        (make_line(invoice="1C", quantity=-1.0), "cancelled"),
        (make_line(quantity=0.0), "nonpositive"),
        (make_line(invoice="c1", description="", price=-1.0), "ok"),
    ]
    rows = cleaning.with_status(
        make_lines(spark, [record for record, _ in cases])
    ).collect()
    assert [row.status for row in rows] == [status for _, status in cases]
    assert [row.line_total for row in rows] == [None] * 5 + [-1.0]


def test_keyed_recipe_allows_nulls_except_in_customer_id_and_quantity(spark):
    lines = [
        make_line(invoice=None),
        make_line(price=math.nan),
        make_line(quantity=None),
        make_line(customer_id=None),
    ]
    cleaned_df = cleaning.clean_lines(make_lines(spark, lines), cleaning.KEYED)
    assert collect_rows(cleaned_df, "invoice", "price", "line_total") == [
        (None, 1.0, 1.0),
        ("1", None, None),
    ]


def test_only_upper_outliers_are_capped(spark):
    values = [1.0] * 100 + [2.0] * 100 + [1000.0, -1000.0, None]
    df = create_local_dataframe(spark, [(value,) for value in values], "x double")
    assert collect_rows(cleaning.outlier_report(df, ["x"])) == [
        ("x", 202, 1.0, 2.0, -0.5, 3.5, 1, 1)
    ]
    capped_df = cleaning.cap_outliers(df, ["x"]).distinct()
    assert collect_rows(capped_df) == [(None,), (-1000.0,), (1.0,), (2.0,), (3.5,)]


def test_filters_are_pushed_down_to_parquet_scan(awkward_lines, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)
    germany_df = cleaning.clean_lines(awkward_lines).where("country = 'Germany'")
    pushed_filters = physical_plan(germany_df).partition("PushedFilters")[2]
    assert (
        "GreaterThan(quantity,0.0)" in pushed_filters
        and "EqualTo(country,Germany)" in pushed_filters
    )


def test_approx_outlier_limits_are_within_rank_error_tolerance(spark, small_dir):
    valid_pdf = cleaning.clean_lines(
        read_lines(spark, small_dir), cleaning.BASIC
    ).toPandas()
    valid_pdf["line_total"] = valid_pdf.quantity * valid_pdf.price
    estimates = approx_outlier_limits(spark, small_dir).collect()
    assert [row.column_name for row in estimates] == ["quantity", "price", "line_total"]
    for row in estimates:
        sorted_values = sorted(valid_pdf[row.column_name])
        n = len(valid_pdf)
        assert row.n == n
        assert row.up_limit == pytest.approx(row.p99 + 1.5 * (row.p99 - row.p01))
        assert row.low_limit == pytest.approx(row.p01 - 1.5 * (row.p99 - row.p01))
        for quantile, estimate in [(0.01, row.p01), (0.99, row.p99)]:
            min_rank = math.floor((quantile - 0.001) * n)
            max_rank = math.ceil((quantile + 0.001) * n)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )
