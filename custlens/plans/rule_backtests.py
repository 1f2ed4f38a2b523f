"""Backtest association rules and rule-based recommendations on holdout invoices."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import time_literal
from custlens.operators.cleaning import BASIC, clean_lines
from custlens.operators.itemsets import (
    DEFAULT_SUPPORT,
    count_itemsets,
    frequent_itemsets,
)
from custlens.operators.joins import lookup_join
from custlens.operators.rules import (
    association_rules,
    recommend_bestsellers,
    next_products,
)
from custlens.plans.basket_rules import mine_rules
from custlens.runtime import run_concurrently, create_local_dataframe, materialize
from custlens.sources.inputs import Source, load
from custlens.sources.outputs import write_table

RECOMMENDATIONS_PER_CUSTOMER = 3


def split_baskets_at_cutoff(lines: DataFrame, cut: datetime) -> DataFrame:
    """Return each valid line's invoice, customer, product, quantity and ``is_later`` holdout flag.

    Invoices are assigned by their earliest valid line, so no basket is split. Only invoices that
    span ``cut`` need a lookup; all other lines are assigned by their own timestamp.
    """
    valid_lines = clean_lines(lines, BASIC).withColumn(
        "is_past", F.col("invoice_ts") > time_literal(cut)
    )
    spans_cut = F.expr("bool_or(is_past) AND NOT bool_and(is_past) AS spans_cut")
    spanning_invoices = materialize(
        valid_lines.groupBy("invoice").agg(spans_cut).filter("spans_cut")
    )
    is_later = F.expr("is_past AND spans_cut IS NULL AS is_later")
    flagged_lines = lookup_join(valid_lines, spanning_invoices, ["invoice"], "left")
    return flagged_lines.select(
        "invoice", "customer_id", "stock_code", "quantity", is_later
    )


def run_rule_holdout(
    spark: SparkSession,
    lines: Source,
    output: str,
    cut: datetime,
    min_support: float = DEFAULT_SUPPORT,
) -> DataFrame:
    """Mine rules on baskets started at or before ``cut``, and evaluate them on later baskets.

    Writes and returns the ``rule_holdout`` table. Rules are kept regardless of holdout support.
    """
    items = split_baskets_at_cutoff(load(spark, lines, output), cut)
    train_items = items.filter("NOT is_later")
    holdout_items = items.filter("is_later")
    itemsets, n_holdout_baskets = run_concurrently(
        spark,
        lambda: materialize(frequent_itemsets(train_items, min_support)),
        lambda: holdout_items.select("invoice").distinct().count(),
    )
    holdout_counts = materialize(count_itemsets(holdout_items, itemsets))
    rule_itemset = F.sort_array(F.concat("antecedent", "consequent"))
    rules = association_rules(itemsets).withColumn("baskets", rule_itemset)
    for join_key in ("antecedent", "consequent", "baskets"):
        rules = rules.join(
            holdout_counts.toDF(join_key, f"later_n_{join_key}"), join_key
        )
    rule_metrics = rules.selectExpr(
        "antecedent",
        "consequent",
        "n_baskets",
        "support",
        "confidence",
        "lift",
        "later_n_antecedent",
        "later_n_consequent",
        "later_n_baskets",
        f"try_divide(later_n_baskets, {n_holdout_baskets}) AS later_support",
        "try_divide(later_n_baskets, later_n_antecedent) AS later_confidence",
        f"""try_divide(later_n_baskets * {n_holdout_baskets}D,
                       double(later_n_antecedent) * later_n_consequent) AS later_lift""",
    )
    return write_table(rule_metrics, output, "rule_holdout")


def run_offer_backtest(
    spark: SparkSession,
    lines: Source,
    output: str,
    cut: datetime,
    min_support: float = DEFAULT_SUPPORT,
) -> DataFrame:
    """Backtest rule-based and bestseller recommendations as of ``cut`` against later purchases.

    Evaluates all customers with baskets both before and after the cutoff. Writes and returns the
    ``offer_backtest`` table, with top-k metrics per method for k = 1, 2 and 3. Both methods reuse
    the split lines and the customer-product table, and are evaluated in a single pass.
    """
    # Quantity can be dropped: baskets only need it to be positive, which holds for valid lines.
    items = materialize(
        split_baskets_at_cutoff(load(spark, lines, output), cut).drop("quantity")
    )
    train_items = items.filter("NOT is_later").withColumn("quantity", F.lit(1))
    customer_products = materialize(
        items.groupBy("customer_id", "stock_code").agg(
            F.bool_and("is_later").alias("is_new"),
            F.bool_or("is_later").alias("is_later"),
        )
    )
    eval_customers = materialize(
        customer_products.groupBy("customer_id")
        .agg(
            F.count_if("is_new").alias("n_new"),
            F.expr("bool_or(is_later) AND NOT bool_and(is_new) AS on_both_sides"),
        )
        .filter("on_both_sides")
    )
    prior_purchases = customer_products.filter("NOT is_new")
    new_purchases = customer_products.filter("is_new")
    rule_recs, bestseller_recs, (n_customers, n_new_products) = run_concurrently(
        spark,
        lambda: next_products(
            prior_purchases,
            mine_rules(train_items, min_support),
            RECOMMENDATIONS_PER_CUSTOMER,
        ),
        lambda: recommend_bestsellers(
            train_items, RECOMMENDATIONS_PER_CUSTOMER, prior_purchases
        ),
        lambda: eval_customers.selectExpr(
            "count(*)", "coalesce(sum(n_new), 0)"
        ).first(),
    )
    counts_by_method = _count_recommendation_hits(
        {"rules": rule_recs, "bestsellers": bestseller_recs},
        eval_customers,
        new_purchases,
    )
    rows = [
        (
            method,
            k,
            n_customers,
            sum(n_offers for rank, n_offers, _ in rank_counts if rank == 1),
            sum(n_offers for rank, n_offers, _ in rank_counts if rank <= k),
            sum(n_hits for rank, _, n_hits in rank_counts if rank <= k),
            n_new_products,
        )
        for method, rank_counts in counts_by_method.items()
        for k in range(1, RECOMMENDATIONS_PER_CUSTOMER + 1)
    ]
    schema = """method string, k int, n_customers bigint, n_served bigint, n_offers bigint,
        n_hits bigint, n_new_products bigint"""
    summary = create_local_dataframe(spark, rows, schema).selectExpr(
        "*",
        "try_divide(n_hits, n_offers) AS hit_rate",
        "try_divide(n_hits, n_new_products) AS recall",
    )
    return write_table(summary, output, "offer_backtest")


def _count_recommendation_hits(
    recs_by_method: Mapping[str, DataFrame],
    eval_customers: DataFrame,
    new_purchases: DataFrame,
) -> dict[str, list[tuple[int, int, int]]]:
    """Return ``(rank, n_offers, n_hits)`` tuples per method, counting only ``eval_customers``."""
    method_dfs = [
        recs.select(F.lit(method).alias("method"), "customer_id", "place", "stock_code")
        for method, recs in recs_by_method.items()
    ]
    eval_recs = reduce(DataFrame.union, method_dfs).join(
        eval_customers, "customer_id", "left_semi"
    )
    recs_with_hits = eval_recs.join(
        new_purchases, ["customer_id", "stock_code"], "left"
    )
    counts = (
        recs_with_hits.groupBy("method", "place")
        .agg(F.count("*"), F.count("is_new"))
        .collect()
    )
    return {
        method: [row[1:] for row in counts if row.method == method]
        for method in recs_by_method
    }
