"""Test RFM segments, historical value, product concentration and cohorts against known results."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from custlens.operators import cohorts, customers, pareto, rfm, rfm_history, sales
from custlens.operators.cleaning import BASIC, clean_lines
from custlens.plans import historical_value, segmentation
from custlens.runtime import create_local_dataframe
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    make_line,
    make_lines,
    collect_rows,
)


@pytest.fixture(scope="module")
def valid(shop):
    return clean_lines(shop, BASIC)


def test_segments_and_value_are_computed_as_of_two_days_after_last_sale(valid):
    base = segmentation.build_customer_base(valid)
    assert base.as_of == datetime(2011, 3, 22, 10)
    assert_same_rows(
        historical_value.segments_with_value(base).drop("cltv_c").collect(),
        [
            (1, 2, 3, 105.0, "champions", 183.75, "A"),
            (2, 49, 2, 70.0, "at_risk", 245 / 3, "A"),
            (3, 35, 1, 30.0, "hibernating", 15.0, "B"),
            (4, 20, 1, 20.0, "about_to_sleep", 20 / 3, "C"),
            (5, 6, 1, 15.0, "potential_loyalists", 3.75, "C"),
        ],
    )


def test_segment_by_lines_gives_tied_line_counts_the_same_score(valid):
    scored_df = segmentation.segment_by_lines(
        segmentation.build_customer_base(valid, frequency="lines")
    )
    expected = {1: "545", 2: "144", 3: "213", 4: "332", 5: "411"}
    assert collect_as_dict(scored_df, "customer_id", "rfm_code") == expected


def test_default_grid_covers_all_score_pairs_and_custom_grid_may_be_partial(spark):
    scores_df = create_local_dataframe(
        spark,
        [(r, f) for r in rfm.SCORES for f in rfm.SCORES],
        "r_score int, f_score int",
    )
    segment_counts = Counter(
        row.rfm_segment for row in rfm.assign_segments(scores_df).collect()
    )
    assert [segment_counts[name] for name in rfm.SEGMENT_GRID.values()] == [
        4,
        4,
        2,
        2,
        1,
        4,
        1,
        1,
        4,
        2,
    ]
    custom_rows = rfm.assign_segments(
        scores_df, {"55": "best", "5.": "recent"}
    ).collect()
    assert Counter(row.rfm_segment for row in custom_rows) == {
        "best": 1,
        "recent": 4,
        None: 20,
    }


def test_valid_matching_pattern_with_lowest_rule_id_takes_precedence(spark):
    codes = create_local_dataframe(
        spark, [("555",), ("455",), ("111",)], "rfm_code string"
    )
    patterns = create_local_dataframe(
        spark,
        [
            (9, "[4-5]5[1-5]", "good"),
            (8, "555", "best"),
            (1, "11", "short"),
            (2, "[2-1]11", "down"),
        ],
        "rule_id bigint, code_pattern string, segment_name string",
    )
    assert collect_rows(rfm.apply_code_patterns(codes, patterns)) == [
        ("111", None, None),
        ("455", 9, "good"),
        ("555", 8, "best"),
    ]


def test_mean_scores_round_half_to_even(spark):
    scored_df = create_local_dataframe(
        spark, [(2, 3, 1), (3, 4, 1)], "r_score int, f_score int, m_score int"
    )
    scored_df = scored_df.withColumns(
        {name: F.lit(1) for name in ("rfm_segment", *rfm.MEASURES)}
    )
    assert collect_rows(rfm.segment_profile(scored_df), *rfm.SCORE_COLUMNS) == [
        (2, 4, 1)
    ]


def test_repeat_rate_by_invoices_and_by_lines(valid):
    assert_same_rows(
        customers.repeat_rates(customers.customer_totals(valid)).collect(),
        [("invoices", 5, 2, 0.4, 0.6), ("lines", 5, 3, 0.6, 0.4)],
    )


def test_historical_value_is_null_when_churn_is_zero(spark):
    lines = make_lines(
        spark, [make_line(customer_id=1), make_line(customer_id=2, price=5.0)] * 2
    )
    tiered_df = historical_value.assign_value_quartiles(lines)
    assert (
        collect_rows(tiered_df, "cltv", "scaled_cltv", "tier")
        == [(None, None, None)] * 2
    )


def test_equal_absolute_spend_gets_same_tier_despite_floating_point_error(spark):
    prices = {1: [0.1, 0.2], 2: [0.3], 3: [-0.3], 4: [0.1], 5: [9.0]}
    lines = [
        make_line(customer_id=key, price=price)
        for key in prices
        for price in prices[key]
    ]
    tiers = collect_as_dict(
        historical_value.assign_value_quartiles(make_lines(spark, lines)),
        "customer_id",
        "tier",
    )
    assert tiers == {1: "D", 2: "D", 3: "D", 4: "D", 5: "A"}


@pytest.mark.parametrize("labelled", [[1, 1], [1, 99]], ids=["doubled", "invented"])
def test_reconciliation_fails_on_duplicate_or_unknown_customers(spark, valid, labelled):
    labels = create_local_dataframe(
        spark, zip(labelled, "AB"), "customer_id bigint, label string"
    )
    with pytest.raises(customers.ReconciliationError, match=r"tiers .* \+1 customers"):
        customers.reconcile(customers.customer_totals(valid), {"tiers": labels})


def test_pareto_core_excludes_product_crossing_eighty_percent(valid):
    ranked_df = pareto.compute_pareto_ranking(pareto.product_revenue(valid))
    assert_same_rows(
        collect_rows(
            ranked_df, "revenue_rank", "stock_code", "cumulative_pct", "in_core"
        ),
        [
            (1, "D", 80 / 2.4, True),
            (2, "A", 155 / 2.4, True),
            (3, "B", 93.75, False),
            (4, "POST", 100.0, False),
        ],
    )


def test_pareto_core_includes_exact_threshold_and_is_empty_for_negative_revenue(
    spark, many_partitions
):
    lines = [make_line(stock_code=f"{code:02}", price=0.7) for code in range(15)]
    lines.append(make_line(country="DE", price=-1.0))
    revenue = pareto.product_revenue(
        clean_lines(make_lines(spark, lines), BASIC), F.col("country")
    )
    summary = pareto.core_summary(pareto.compute_pareto_ranking(revenue))
    assert collect_rows(summary) == [
        ("DE", 1, 0, 0.0, 0.0, -1.0),
        ("UK", 15, 12, 0.8, 8.4, 10.5),
    ]


def test_cohort_periods_follow_calendar_month_boundaries(valid):
    retention_df = cohorts.compute_retention(cohorts.cohort_activity(valid))
    january, february, march = (date(2011, month, 1) for month in (1, 2, 3))
    assert collect_rows(cohorts.retention_matrix(retention_df)) == [
        (january, 2, [2, 1, 1], [1.0, 0.5, 0.5]),
        (february, 1, [1, None, None], [1.0, None, None]),
        (march, 2, [2, None, None], [1.0, None, None]),
    ]
    assert collect_rows(cohorts.retention_pivot(retention_df, "n_customers"))[0] == (
        january,
        2,
        2,
        1,
        1,
    )
    assert collect_rows(cohorts.cohort_sizes(valid)) == [
        (january, 2),
        (february, 1),
        (march, 2),
    ]


def test_null_customer_ids_are_not_assigned_a_cohort(shop):
    guest_df = cohorts.assign_cohorts(shop).filter("customer_id IS NULL")
    assert collect_rows(
        guest_df, "order_month", "first_ts", "cohort", "period_number"
    ) == [(date(2011, 3, 1), None, None, None)]


def test_cut_point_scoring_matches_rank_scoring(awkward_lines):
    base = segmentation.build_customer_base(clean_lines(awkward_lines, BASIC))
    ranked_df = segmentation.segment_by_invoices(base, show_rank=True)
    assert collect_rows(segmentation.segment_by_invoices(base)) == collect_rows(
        ranked_df.drop("frequency_rank")
    )


def test_segment_migration_covers_existing_and_new_customers(valid):
    migration_df = rfm_history.segment_migration(
        valid, datetime(2011, 2, 1), datetime(2011, 3, 22, 10)
    )
    assert collect_rows(migration_df) == [
        ("champions", "at_risk", 1, 10),
        ("hibernating", "champions", 1, 65),
        ("none", "about_to_sleep", 1, 20),
        ("none", "hibernating", 1, 30),
        ("none", "potential_loyalists", 1, 15),
    ]


def test_collapse_lines_merges_lines_with_same_product_and_total(spark):
    amounts = [(2.0, 3.0), (2.0, 3.0), (6.0, 1.0), (1.0, 3.0)]
    lines = clean_lines(
        make_lines(spark, [make_line(quantity=q, price=p) for q, p in amounts]), BASIC
    )
    assert collect_rows(sales.collapse_lines(lines)) == [
        ("1", "A", 3, 1, 3, 1),
        ("1", "A", 6, 6, 7, 3),
    ]


def test_assign_cohorts_does_not_shuffle_null_or_skewed_customer_ids(spark, configure):
    configure("spark.custlens.broadcastBytes", 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lines = spark.range(0, 400, numPartitions=4).selectExpr(
        "IF(id % 2 = 0, nullif(id % 10, 0), id) AS customer_id",
        "make_timestamp_ntz(2011, int(id DIV 100) + 1, 5, 0, 0, 0) AS invoice_ts",
    )
    cohort_rows = (
        cohorts.assign_cohorts(lines)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert len(cohort_rows) == 400
    for row in cohort_rows:
        source_partition = row.order_month.month - 1
        if row.customer_id is None:
            assert (row.task, row.period_number) == (source_partition, None)
        elif row.customer_id % 2 == 0:
            assert (row.task, row.period_number) == (source_partition, source_partition)
        else:
            assert row.period_number == 0
