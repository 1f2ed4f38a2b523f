"""Tests for the physical plans that jobs execute, including those of intermediate steps."""

from __future__ import annotations

import re

import pytest

from custlens.operators.strongest_rules import strongest_rules
from custlens.queries.catalog import all_queries
from custlens.runtime import materialize
from custlens.sources.outputs import write_table
from tests.support import make_line, make_lines, collect_rows, watching_plans


def test_plans_are_captured_for_materialize_and_write_table(spark, output):
    cross_joined = spark.range(2).toDF("a").join(spark.range(2).toDF("b"))
    plans = []
    with watching_plans(spark, plans.append):
        materialize(cross_joined)
        write_table(cross_joined, output, "pairs")
    assert ["BroadcastNestedLoopJoin" in plan for plan in plans] == [True, True]


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("customer_360", 2),
        ("recommend_products", 4),
        ("recommendation_backtest", 2),
        ("rfm_snapshot_backfill", 2),
        ("cohort_retention", 1),
    ],
)
def test_job_has_expected_number_of_invoice_file_scans(
    spark, small_dir, configure, name, scans
):
    configure("spark.sql.maxMetadataStringLength", 2000)
    plans = []
    with watching_plans(spark, plans.append):
        all_queries()[name](spark, small_dir).collect()
    assert (
        len(re.findall(r"FileScan .*/invoice_\w+\.parquet", "\n".join(plans))) == scans
    )


def test_strongest_rules_scales_partition_count_with_line_count(spark, monkeypatch):
    monkeypatch.setattr("custlens.operators.itemsets._LINES_PER_TASK", 2, raising=False)
    n_baskets = 3 * spark.sparkContext.defaultParallelism
    plans = []
    lines = [
        make_line(invoice=str(n), stock_code=code)
        for n in range(n_baskets)
        for code in "AB"
    ]
    with watching_plans(spark, plans.append):
        top_rules = strongest_rules(make_lines(spark, lines), 1, ["country"])
    assert collect_rows(top_rules, "antecedent", "consequent", "n_baskets") == [
        (["A"], ["B"], n_baskets)
    ]
    assert re.search(rf"hashpartitioning\(invoice#\d+, {n_baskets}\)", "\n".join(plans))


def test_strongest_rules_aggregates_baskets_without_extra_shuffle(spark):
    lines = [
        make_line(invoice=str(n), stock_code=code) for n in range(20) for code in "AB"
    ]
    plans = []
    with watching_plans(spark, plans.append):
        top_rules = strongest_rules(make_lines(spark, lines), 1, ["country"])
    assert collect_rows(top_rules, "antecedent", "consequent", "n_baskets") == [
        (["A"], ["B"], 20)
    ]
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)\), ENSURE_REQ", "\n".join(plans)
    )
    assert shuffle_keys and not [
        keys for keys in shuffle_keys if "min_count" in keys and "invoice" in keys
    ]
