from __future__ import annotations

import random
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from custlens.operators import baskets, rules
from custlens.operators.cleaning import BASIC, clean_lines
from custlens.operators.itemsets import (
    count_itemsets,
    eligible_items,
    frequent_itemsets,
)
from custlens.operators.joins import BROADCAST_BYTES_KEY
from custlens.operators.strongest_rules import strongest_rules
from custlens.plans.basket_rules import mine_rules
from tests import brute_force
from tests.support import make_line, make_lines, collect_rows


def make_basket_lines(transactions, **overrides):
    return [
        make_line(invoice=str(invoice_id), stock_code=code, **overrides)
        for invoice_id, basket in enumerate(transactions)
        for code in basket
    ]


def counts(itemsets_df):
    return {tuple(row.products): row.n_baskets for row in itemsets_df.collect()}


@pytest.fixture(scope="module")
def shop_rules(shop):
    return mine_rules(clean_lines(shop, BASIC), 0.25)


def test_baskets_exclude_fully_returned_products(spark):
    lines = [
        make_line(stock_code=code, quantity=n)
        for code, n in [("b", 1), ("B", 2), ("A", 1), ("A", -1)]
    ]
    assert collect_rows(baskets.build_baskets(make_lines(spark, lines))) == [
        ("1", ["B", "b"], 2)
    ]


def test_min_support_threshold_is_inclusive(spark):
    lines_df = make_lines(spark, make_basket_lines(["AB"] * 7 + ["X"] * 6 + ["Z"] * 87))
    assert counts(frequent_itemsets(lines_df, 0.07)) == {
        ("A",): 7,
        ("B",): 7,
        ("A", "B"): 7,
        ("Z",): 87,
    }


@pytest.mark.parametrize(
    "n_copies", [1, 30_000], ids=["short invoices", "a very long invoice"]
)
def test_mining_nets_returns_and_aggregates_lines_of_large_invoices(spark, n_copies):
    returns = [
        make_line(stock_code="B", quantity=-1.0),
        make_line(stock_code="C", quantity=None),
    ]
    lines_df = make_lines(
        spark, make_basket_lines(["AB", "AB"]) + returns + [make_line()] * n_copies
    )
    assert counts(frequent_itemsets(lines_df)) == {("A",): 2, ("B",): 1, ("A", "B"): 1}
    assert eligible_items(lines_df, 0.01, (), 1).count() < 10


def test_duplicate_lines_do_not_inflate_support(spark):
    lines_df = make_lines(spark, make_basket_lines(["A" * 50, "B", "C", "D"]))
    assert counts(frequent_itemsets(lines_df, 0.5)) == {}


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_frequent_itemsets_match_brute_force(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    rng = random.Random(0)
    markets = {
        country: [
            rng.choices("abcdefghijkl", range(1, 13), k=rng.randint(1, 7))
            for _ in range(n)
        ]
        for country, n in [("large", 6000), ("medium", 1800), ("tiny", 3)]
    }
    lines = [
        line
        for name in markets
        for line in make_basket_lines(markets[name], country=name)
    ]
    itemsets_df = frequent_itemsets(make_lines(spark, lines), 0.03, ["country"])
    assert {(r.country, tuple(r.products)): r[2:] for r in itemsets_df.collect()} == {
        (country, codes): (n, len(transactions))
        for country, transactions in markets.items()
        for codes, n in brute_force.frequent_sets(
            transactions, Fraction(3, 100)
        ).items()
    }


def test_single_large_basket_avoids_combinatorial_explosion(spark):
    codes = [f"P{i}" for i in range(60)]
    lines_df = make_lines(
        spark, make_basket_lines([codes] + [[code] for code in codes] * 4)
    )
    assert counts(frequent_itemsets(lines_df)) == {(code,): 5 for code in codes}


def test_frequent_itemsets_respect_min_baskets_and_max_size(spark):
    lines_df = make_lines(spark, make_basket_lines(["ABC", "ABC", "D"]))
    itemsets_df = frequent_itemsets(lines_df, min_baskets=2, max_size=2)
    assert sorted(map("".join, counts(itemsets_df))) == [
        "A",
        "AB",
        "AC",
        "B",
        "BC",
        "C",
    ]


def test_generates_rule_for_every_itemset_split(shop_rules):
    rule_lookup = {
        ("".join(r.antecedent), "".join(r.consequent)): r for r in shop_rules.collect()
    }
    assert len(rule_lookup) == 12
    rule = rule_lookup["D", "AB"]
    metrics = rule.support, rule.confidence, rule.lift, rule.leverage, rule.conviction
    assert metrics == pytest.approx((1 / 4, 2 / 3, 16 / 9, 7 / 64, 15 / 8))
    assert (rule_lookup["AD", "B"].confidence, rule_lookup["AD", "B"].conviction) == (
        1,
        None,
    )


def test_tie_between_rule_and_reverse_is_broken_by_antecedent_order(shop_rules):
    top_rules_df = rules.top_rules(shop_rules, 3)
    assert collect_rows(top_rules_df, "place", "antecedent", "consequent") == [
        (1, ["A", "D"], ["B"]),
        (2, ["B"], ["A", "D"]),
        (3, ["A", "B"], ["D"]),
    ]
    assert collect_rows(rules.best_products(top_rules_df), "stock_code") == [("B",)]


def test_strongest_rules_match_brute_force_across_market_sizes(spark):
    rng = random.Random(1)
    markets = {
        str(index): [rng.sample("abcdefghi", rng.randint(1, 7)) for _ in range(size)]
        for index, size in enumerate([*range(1, 30), 200, 1500])
    }
    lines = [
        line
        for name in markets
        for line in make_basket_lines(markets[name], country=name)
    ]
    rules_df = strongest_rules(make_lines(spark, lines), 7, ["country"], 0.1)
    assert collect_rows(
        rules_df, "country", "place", "antecedent", "consequent", "n_baskets"
    ) == sorted(
        (name, rank, *rule)
        for name, transactions in markets.items()
        for rank, rule in enumerate(
            brute_force.ranked_association_rules(transactions, Fraction(1, 10))[:7], 1
        )
    )


def test_strongest_rules_handle_large_recurring_order_in_small_market(spark):
    order = [f"P{i:02}" for i in range(60)]
    lines_df = make_lines(
        spark, make_basket_lines([order] * 5 + [order[:-1]] * 5 + [["other"]] * 10)
    )
    assert collect_rows(
        strongest_rules(lines_df, 2, min_baskets=5), "antecedent", "consequent", "lift"
    ) == [
        (["P00"], ["P01"], 2.0),
        (["P00"], ["P01", "P02"], 2.0),
    ]


@pytest.mark.parametrize("n_baskets", [20_000, 20_001, 30_000])
def test_strongest_rules_handle_recurring_order_in_large_market(spark, n_baskets):
    order_expr = "transform(sequence(10, 27), n -> 'P' || n)"
    lines_df = spark.range(n_baskets).selectExpr(
        "string(id) AS invoice",
        f"explode(IF(id < 300, {order_expr}, array(hex(id)))) AS stock_code",
        "1D AS quantity",
    )
    assert collect_rows(
        strongest_rules(lines_df, 2), "antecedent", "consequent", "lift"
    ) == [
        (["P10"], ["P11"], n_baskets / 300),
        (["P10"], ["P11", "P12"], n_baskets / 300),
    ]


def test_rule_ranking_matches_brute_force_for_interleaved_bundles(spark):
    rng, markets = random.Random(2), {}
    for name in map(str, range(40)):
        codes = rng.sample("abcdefg", 7)
        bundles = [codes[:3], codes[3:5], codes[5:6], codes[6:]]
        markets[name] = [
            sum(rng.sample(bundles, rng.randint(1, 4)), []) for _ in range(5)
        ]
    lines = [
        line
        for name in markets
        for line in make_basket_lines(markets[name], country=name)
    ]
    rules_df = strongest_rules(make_lines(spark, lines), 60, ["country"], 0.2)
    assert collect_rows(
        rules_df, "country", "place", "antecedent", "consequent", "n_baskets"
    ) == sorted(
        (name, rank, *rule)
        for name, transactions in markets.items()
        for rank, rule in enumerate(
            brute_force.ranked_association_rules(transactions, Fraction(1, 5))[:60], 1
        )
    )


def test_spark_ranks_half_a_million_rules_from_correlated_items(spark):
    item_mask = np.random.default_rng(0).random((2000, 12)) < 0.9
    codes = np.array(list("abcdefghijkl"))
    transactions = [codes[row].tolist() for row in item_mask] + [
        [f"x{n}"] for n in range(18_000)
    ]
    support_counts = {
        subset: int(item_mask[:, np.isin(codes, subset)].all(axis=1).sum())
        for subset in brute_force.nonempty_subsets(codes.tolist())
    }

    def rule_sort_key(sides):
        lhs, rhs = (
            tuple(c for c, s in zip("abcdefghijkl", sides) if s == n) for n in (1, 2)
        )
        if not lhs or not rhs:
            return (2000,)
        joint_count = support_counts[tuple(sorted(lhs + rhs))]
        return (
            support_counts[lhs] * support_counts[rhs] / joint_count,
            -joint_count,
            list(lhs),
            list(rhs),
        )

    rules_df = strongest_rules(make_lines(spark, make_basket_lines(transactions)), 1)
    best_key = min(map(rule_sort_key, product(range(3), repeat=12)))
    assert collect_rows(rules_df, "antecedent", "consequent") == [best_key[2:]]


def test_mining_accepts_non_nullable_stock_code(spark):
    lines_df = spark.range(6).selectExpr(
        "string(id DIV 2) AS invoice", "string(id & 1) AS stock_code", "1D AS quantity"
    )
    assert not lines_df.schema["stock_code"].nullable
    assert counts(frequent_itemsets(lines_df)) == {("0",): 3, ("1",): 3, ("0", "1"): 3}
    assert collect_rows(strongest_rules(lines_df, 1), "antecedent", "consequent") == [
        (["0"], ["1"])
    ]


def test_count_itemsets_computes_support_on_new_baskets(spark):
    itemsets_df = frequent_itemsets(make_lines(spark, make_basket_lines(["ABC"])))
    support_counts = counts(
        count_itemsets(
            make_lines(spark, make_basket_lines(["ABB", "ABX", "BC"])), itemsets_df
        )
    )
    counts_by_name = {"".join(codes): n for codes, n in support_counts.items()}
    assert counts_by_name == {
        "A": 2,
        "B": 3,
        "C": 1,
        "AB": 2,
        "AC": 0,
        "BC": 1,
        "ABC": 0,
    }


def test_recommend_bestsellers_excludes_purchased_products(spark):
    purchased = {1: "ABCDEF", 2: "ABD", 3: "AC", 4: "F"}
    lines = [
        make_line(invoice=str(k), stock_code=c, customer_id=k)
        for k in purchased
        for c in purchased[k]
    ]
    recommendations = collect_rows(
        rules.recommend_bestsellers(make_lines(spark, lines))
    )
    assert recommendations == [
        (customer_id, rank, code)
        for customer_id, codes in {2: "CFE", 3: "BDF", 4: "ABC"}.items()
        for rank, code in enumerate(codes, 1)
    ]


def test_next_products_combines_invoices_and_excludes_purchased_products(
    spark, shop_rules
):
    purchased = {1: "ABD", 2: "AD", 3: "B", 4: "X"}
    lines = [
        line
        for key in purchased
        for line in make_basket_lines(purchased[key], customer_id=key)
    ]
    recommendations_df = rules.next_products(make_lines(spark, lines), shop_rules)
    assert collect_rows(recommendations_df) == [
        (2, 1, "B", 2.0),
        (3, 1, "D", 4 / 3),
        (3, 2, "A", 1.2),
    ]


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(
        "custlens.operators.itemsets._LINES_PER_TASK", 100, raising=False
    )
    lines_df = make_lines(spark, make_basket_lines(["AB"] * 2000))
    partition_ids_df = eligible_items(lines_df, 0.01, ["country"], 1).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size for _, size in collect_rows(partition_ids_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 200


def test_bundle_support_counts_identical_baskets_but_not_duplicate_lines(spark):
    transactions = ["ABC"] * 4 + ["AB"] * 2 + ["DE"] * 6 + ["C" + "XY" * 20, "Z" * 20]
    rules_df = strongest_rules(
        make_lines(spark, make_basket_lines(transactions)), 20, min_support=0.25
    )
    assert collect_rows(rules_df, "place", "antecedent", "consequent", "n_baskets") == [
        (rank, *rule)
        for rank, rule in enumerate(
            brute_force.ranked_association_rules(transactions, Fraction(1, 4)), 1
        )
    ]
