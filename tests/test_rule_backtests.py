from __future__ import annotations

from datetime import datetime

import pytest

from custlens.operators.joins import BROADCAST_BYTES_KEY
from custlens.operators.rules import recommend_bestsellers
from custlens.plans.rule_backtests import run_offer_backtest, split_baskets_at_cutoff
from tests.support import make_line, make_lines, physical_plan, collect_rows


def test_cutoff_split_keeps_baskets_intact_without_shuffling_lines(spark, configure):
    configure(BROADCAST_BYTES_KEY, 500)
    cutoff = datetime(2011, 6, 1)
    after_cutoff = datetime(2011, 6, 2)
    spanning_lines = [
        make_line(invoice_ts=cutoff),
        make_line(stock_code="B", invoice_ts=after_cutoff),
    ]
    holdout_lines = [
        make_line(invoice=str(invoice_id), invoice_ts=after_cutoff)
        for invoice_id in range(2, 52)
    ]
    invalid_line = make_line(invoice="2", invoice_ts=cutoff, quantity=0.0)
    split_df = split_baskets_at_cutoff(
        make_lines(spark, [*spanning_lines, *holdout_lines, invalid_line]), cutoff
    )
    assert collect_rows(split_df.filter("NOT is_later"), "invoice", "stock_code") == [
        ("1", "A"),
        ("1", "B"),
    ]
    assert split_df.filter("is_later").count() == 50
    plan = physical_plan(split_df)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("broadcast_bytes", [10**6, 100])
def test_bestseller_recommendations_skip_purchased_products(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    lines = [
        make_line(invoice=str(customer_id), customer_id=customer_id, stock_code=code)
        for customer_id, basket in enumerate(["ABDEF", "ABDE", "AAD", "B"])
        for code in basket
    ]
    assert collect_rows(recommend_bestsellers(make_lines(spark, lines))) == [
        (customer_id, rank, code)
        for customer_id, offers in enumerate(["", "F", "BEF", "ADE"])
        for rank, code in enumerate(offers, 1)
    ]


@pytest.mark.parametrize("broadcast_bytes", [10**6, 100])
def test_duplicate_and_invalid_lines_do_not_affect_offers_or_hits(
    spark, output, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    cutoff = datetime(2011, 6, 1)
    after_cutoff = datetime(2011, 6, 2)
    baskets = [
        (1, "AB", cutoff),
        (2, "AB", cutoff),
        (3, "A", cutoff),
        (3, "A", cutoff),
        (4, "C", cutoff),
    ]
    baskets += [
        (2, "A", after_cutoff),
        (3, "ABD", after_cutoff),
        (4, "B", after_cutoff),
        (5, "A", after_cutoff),
    ]
    baskets += [
        (None, "AC", cutoff),
        (None, "B", after_cutoff),
        (3, [None], after_cutoff),
        (1, "C", None),
    ]
    lines = [
        make_line(
            invoice=str(invoice_id),
            customer_id=customer_id,
            stock_code=code,
            invoice_ts=ts,
        )
        for invoice_id, (customer_id, codes, ts) in enumerate(baskets)
        for code in codes
    ]
    lines.append(make_line(invoice=None, customer_id=3, stock_code="B"))
    for quantity in (0.0, -1.0, None, float("nan")):
        lines.append(
            make_line(invoice="2", customer_id=3, stock_code="B", quantity=quantity)
        )
    summary = run_offer_backtest(spark, make_lines(spark, lines * 2), output, cutoff)
    assert collect_rows(summary.drop("hit_rate", "recall")) == [
        ("bestsellers", 1, 3, 3, 3, 1, 3),
        ("bestsellers", 2, 3, 3, 5, 2, 3),
        ("bestsellers", 3, 3, 3, 5, 2, 3),
        *[("rules", k, 3, 1, 1, 1, 3) for k in (1, 2, 3)],
    ]
