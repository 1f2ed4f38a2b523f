"""Tests that results are invariant to certain input and Spark configuration changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from custlens.operators import cohorts, profiling, rfm, rules
from custlens.operators.cleaning import BASIC, clean_lines
from custlens.operators.joins import BROADCAST_BYTES_KEY
from custlens.plans import basket_rules, concentration, historical_value, rfm_reports
from custlens.plans.segmentation import build_customer_base
from custlens.runtime import run_concurrently
from tests.support import assert_same_rows, collect_rows


def run_exact_analyses(lines):
    """Run and collect the exact analyses that use quantiles, ranks, running totals and lookups."""
    valid_lines = clean_lines(lines, BASIC)

    def collect_box_stats():
        scored = rfm_reports.score_customers(lines)
        return collect_rows(profiling.box_stats(scored, ["rfm_segment"], rfm.MEASURES))

    return run_concurrently(
        lines.sparkSession,
        lambda: collect_rows(
            historical_value.segments_with_value(
                build_customer_base(clean_lines(lines))
            )
        ),
        lambda: collect_rows(concentration.segment_products(lines)),
        lambda: collect_rows(cohorts.assign_cohorts(lines)),
        lambda: collect_rows(
            rules.next_products(valid_lines, basket_rules.mine_rules(valid_lines))
        ),
        collect_box_stats,
    )


def test_results_are_identical_under_large_data_query_plans(awkward_lines, configure):
    expected = run_exact_analyses(awkward_lines)
    configure(BROADCAST_BYTES_KEY, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    repartitioned = awkward_lines.repartition(5).sortWithinPartitions(F.desc("price"))
    assert run_exact_analyses(repartitioned) == expected


def test_segment_profile_is_invariant_to_timestamp_shift(spark, awkward_lines, output):
    expected = collect_rows(
        rfm_reports.run_segment_profile(spark, awkward_lines, output)
    )
    shifted = awkward_lines.withColumn(
        "invoice_ts", F.expr("invoice_ts + INTERVAL 2407 HOURS")
    )
    assert_same_rows(
        collect_rows(rfm_reports.run_segment_profile(spark, shifted, output)), expected
    )


def test_scaled_cltv_and_tiers_are_invariant_to_doubling_prices(awkward_lines):
    doubled = awkward_lines.withColumn("price", F.col("price") * 2)
    before, after = (
        collect_rows(
            historical_value.assign_value_quartiles(lines),
            "customer_id",
            "scaled_cltv",
            "tier",
        )
        for lines in (awkward_lines, doubled)
    )
    assert_same_rows(after, before)


@pytest.mark.parametrize(
    "analyse", [cohorts.cohort_activity, basket_rules.top_rules_per_country]
)
def test_cohorts_and_rules_are_invariant_to_duplicate_lines(awkward_lines, analyse):
    assert collect_rows(analyse(awkward_lines.union(awkward_lines))) == collect_rows(
        analyse(awkward_lines)
    )
