"""Tests for per-segment product ranking when the customer table is too large to broadcast."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from custlens.operators.joins import BROADCAST_BYTES_KEY
from custlens.plans.concentration import segment_products
from custlens.queries.concentration import SHARED_CORE_REVENUE_SQL, shared_core_revenue
from tests.support import (
    assert_same_table,
    make_line,
    make_lines,
    collect_rows,
    run_sql,
    watching_plans,
)


def test_avoids_redundant_scans_and_prunes_timestamp_before_shuffle(
    spark, small_dir, configure
):
    configure(BROADCAST_BYTES_KEY, 3000)
    configure("spark.sql.maxMetadataStringLength", 2000)
    plans = []
    with watching_plans(spark, plans.append):
        result = shared_core_revenue(spark, small_dir).toArrow()
    assert_same_table(result, run_sql(SHARED_CORE_REVENUE_SQL, small_dir))
    plan = "\n".join(plans)
    assert len(re.findall(r"FileScan .*/invoice_lines\.parquet", plan)) == 3
    (shuffled_columns,) = re.findall(
        r"REPARTITION_BY_NUM.*\n.*Project (.*stock_code.*)", plan
    )
    assert "invoice_ts" not in shuffled_columns


@pytest.mark.parametrize("broadcast_bytes", [0, 100, 10**6])
def test_lines_after_as_of_count_only_overall_and_duplicates_are_kept(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    as_of = datetime(2011, 6, 1)
    later_ts = datetime(2011, 6, 2)
    lines = [
        make_line(),
        make_line(),
        make_line(invoice_ts=as_of),
        make_line(customer_id=2, stock_code=""),
    ]
    lines += [
        make_line(invoice_ts=later_ts),
        *[make_line(customer_id=3, invoice_ts=later_ts, stock_code="B")] * 5,
    ]
    lines += [
        make_line(customer_id=None),
        make_line(stock_code=None),
        make_line(invoice_ts=None),
    ]
    ranked_df = segment_products(make_lines(spark, lines), as_of)
    assert collect_rows(
        ranked_df, "scope", "stock_code", "n_lines", "revenue", "revenue_rank"
    ) == [
        ("all", "", 1, 1.0, 3),
        ("all", "A", 4, 4.0, 2),
        ("all", "B", 5, 5.0, 1),
        ("champions", "A", 3, 3.0, 1),
        ("hibernating", "", 1, 1.0, 1),
    ]
