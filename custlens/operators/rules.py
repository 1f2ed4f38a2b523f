"""Association rules from frequent itemsets, and product recommendations based on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions.fractions import fraction_sort_key
from custlens.operators.baskets import basket_items
from custlens.operators.joins import lookup_join, partial_broadcast_join
from custlens.operators.ranking import top_n_rows, with_rank
from custlens.runtime import materialize

# Public output columns. The antecedent and consequent basket counts are only kept for sorting.
RULE_COLUMNS = (
    "antecedent",
    "consequent",
    "n_baskets",
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "leverage",
    "conviction",
)

_MASKS_PER_BLOCK = 1024


def association_rules(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Generate all association rules and their metrics from frequent itemsets.

    An itemset of ``k`` products yields ``2**k - 2`` rules; no minimum confidence is applied.
    Conviction is null when confidence is 1. Reads ``itemsets`` three times.
    """
    return compute_rule_metrics(enumerate_splits(itemsets), itemsets, by)


def enumerate_splits(itemsets: DataFrame) -> DataFrame:
    """Return one row per ``mask`` that splits ``products`` into two non-empty rule sides.

    Bitmasks are repartitioned in blocks to spread the work for a large itemset across all tasks.
    """
    max_mask = "shiftleft(1L, size(products)) - 2"
    block_size = _MASKS_PER_BLOCK
    n_partitions = int(itemsets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        itemsets.filter("size(products) > 1")
        .selectExpr("*", f"explode(sequence(1L, {max_mask}, {block_size})) AS start")
        .repartition(n_partitions, "products", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {block_size - 1}, {max_mask}))) mask",
        )
        .selectExpr(
            "*",
            "filter(products, (code, i) -> getbit(mask, i) = 1) AS antecedent",
            "filter(products, (code, i) -> getbit(mask, i) = 0) AS consequent",
        )
    )


def compute_rule_metrics(
    splits: DataFrame, itemsets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute rule metrics from the itemset, antecedent, consequent and total basket counts."""
    with_counts = splits
    for side in ("antecedent", "consequent"):
        side_counts = itemsets.selectExpr(
            *by, f"products AS {side}", f"n_baskets AS n_{side}"
        )
        with_counts = with_counts.join(side_counts, [*by, side])
    return with_counts.withColumn(
        "total", F.col("total_baskets").cast("double")
    ).selectExpr(
        *by,
        "antecedent",
        "consequent",
        "n_baskets",
        "n_antecedent / total AS antecedent_support",
        "n_consequent / total AS consequent_support",
        "n_baskets / total AS support",
        "n_baskets / n_antecedent AS confidence",
        "n_baskets * total / (double(n_antecedent) * n_consequent) AS lift",
        "(n_baskets * total - double(n_antecedent) * n_consequent) / total / total AS leverage",
        """try_divide((total - n_consequent) * n_antecedent, total * (n_antecedent - n_baskets))
           AS conviction""",
        "n_antecedent",
        "n_consequent",
    )


def _lift_descending_order() -> Column:
    """Return a descending sort key on a basket count ratio proportional to lift within a group."""
    return fraction_sort_key("n_baskets", "n_antecedent", "n_consequent").desc()


def rule_strength_order() -> list[Column]:
    """Return sort keys for a group's rules: descending lift, then support. Ties are common."""
    return [_lift_descending_order(), F.desc("n_baskets")]


def top_rules(rules: DataFrame, count: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``count`` rules per group, with their rank in ``place``.

    Rules are ordered by lift as an exact fraction, then by support, then by their products.
    """
    sort_keys = [*rule_strength_order(), "antecedent", "consequent"]
    if not by:
        return top_n_rows(rules, sort_keys, count).select("place", *RULE_COLUMNS)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*sort_keys))
    return rules.select(*by, rank.alias("place"), *RULE_COLUMNS).filter(
        f"place <= {count}"
    )


def best_products(ranked_rules: DataFrame) -> DataFrame:
    """Return each group's first :func:`top_rules` row, adding a recommended ``stock_code``.

    The recommended product is the smallest stock code in the rule's consequent.
    """
    return ranked_rules.filter("place = 1").withColumn(
        "stock_code", F.array_min("consequent")
    )


def next_products(lines: DataFrame, rules: DataFrame, count: int = 3) -> DataFrame:
    """Recommend up to ``count`` unpurchased products per customer, by descending lift.

    A single-consequent rule applies to customers who bought its entire antecedent, across any
    invoices. Customers are joined to rules on the first antecedent product, and only products
    that occur in rules are collected per customer, so rows stay small even for the largest buyers.
    """
    single_rules = rules.filter("size(consequent) = 1").withColumn(
        "offer", F.col("consequent")[0]
    )
    ranked = with_rank(
        single_rules, [_lift_descending_order(), "offer", "antecedent"], "strength"
    )
    offers = ranked.selectExpr(
        "antecedent[0] AS cue", "antecedent", "offer", "lift", "strength"
    )
    rule_products = offers.selectExpr(
        "explode(array_append(antecedent, offer)) AS stock_code"
    )

    purchases = lines.filter("customer_id IS NOT NULL").select(
        "customer_id", "stock_code"
    )
    purchased = (
        lookup_join(
            purchases,
            materialize(rule_products.distinct()),
            ["stock_code"],
            "left_semi",
        )
        .groupBy("customer_id")
        .agg(F.collect_set("stock_code").alias("owned"))
    )
    candidates = (
        lookup_join(purchased.withColumn("cue", F.explode("owned")), offers, ["cue"])
        .filter("NOT array_contains(owned, offer)")
        .filter("forall(antecedent, code -> array_contains(owned, code))")
        .groupBy("customer_id", F.col("offer").alias("stock_code"))
        .agg(F.min("strength").alias("strength"), F.max("lift").alias("lift"))
    )
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("strength"))
    recommendations = candidates.select(
        "customer_id", rank.alias("place"), "stock_code", "lift"
    )
    return recommendations.filter(F.col("place") <= count)


def recommend_bestsellers(
    lines: DataFrame, count: int = 3, purchased: DataFrame | None = None
) -> DataFrame:
    """Recommend each customer's top ``count`` unpurchased products, by basket count.

    The bestseller rank of a customer's ``k``-th recommendation is ``k`` plus the number of their
    purchased products ranked above it, which avoids a customer-product cross join. If already
    available, pass the distinct ``customer_id`` and ``stock_code`` of ``lines`` as ``purchased``.
    """
    basket_counts = materialize(basket_items(lines).groupBy("stock_code").count())
    ranks = with_rank(basket_counts, [F.desc("count"), "stock_code"]).select(
        "stock_code", "rank"
    )
    if purchased is None:
        purchased = lines.select("customer_id", "stock_code").distinct()
    purchases = purchased.filter("customer_id IS NOT NULL").select(
        "customer_id", "stock_code"
    )
    purchased_ranks = partial_broadcast_join(purchases, ranks, "stock_code").select(
        "customer_id", "rank"
    )
    n_purchased = F.row_number().over(Window.partitionBy("customer_id").orderBy("rank"))
    rank_exprs = [
        k + F.count_if(F.col("unowned_before") < k) for k in range(1, count + 1)
    ]
    recommended_ranks = materialize(
        purchased_ranks.withColumn("unowned_before", F.col("rank") - n_purchased)
        .groupBy("customer_id")
        .agg(F.array(*rank_exprs).alias("offered"))
    ).select("customer_id", F.posexplode("offered").alias("index", "rank"))
    recommendations = partial_broadcast_join(recommended_ranks, ranks, "rank")
    return recommendations.selectExpr("customer_id", "index + 1 AS place", "stock_code")
