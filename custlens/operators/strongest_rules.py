"""Top-k association rules per group, without enumerating every rule in large recurring orders.

One recurring order is enough to make a large basket frequent, and a frequent itemset of 30 products
contains 2e14 rules. Nearly all of them tie, because a rule's metrics depend only on which baskets
contain each side. Products that occur in exactly the same baskets are therefore merged into a
bundle, Spark mines and ranks bundle-level rules, and only the top rules are expanded back to
product level. The result is exact, and the same algorithm is used for groups of every size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.operators.itemsets import (
    DEFAULT_SUPPORT,
    GROUP_STAT_COLUMNS,
    eligible_baskets,
    mine_itemsets,
)
from custlens.operators.joins import lookup_join
from custlens.operators.rules import (
    compute_rule_metrics,
    enumerate_splits,
    rule_strength_order,
    top_rules,
)
from custlens.runtime import materialize

Bundle = list[str]

_RULE_SIDES_TYPE = pa.struct(
    {"antecedent": pa.list_(pa.string()), "consequent": pa.list_(pa.string())}
)


def strongest_rules(
    lines: DataFrame,
    count: int = 5,
    by: Sequence[str] = (),
    min_support: float = DEFAULT_SUPPORT,
    min_baskets: int = 1,
) -> DataFrame:
    """Return the top ``count`` association rules per group.

    Equivalent to applying :func:`custlens.operators.rules.top_rules` to all rules mined from
    ``lines``. Reads ``lines`` twice.
    """
    baskets = eligible_baskets(lines, min_support, by, min_baskets)
    bundles = materialize(_build_bundles(baskets, by))
    itemsets = mine_itemsets(_keep_bundle_representatives(baskets, bundles, by), by)
    bundle_itemsets = materialize(_expand_representatives(itemsets, bundles, by))
    rules = compute_rule_metrics(
        _enumerate_bundle_splits(bundle_itemsets), bundle_itemsets, by
    )
    # Each bundle rule expands to at least one product rule. Keep ties, as products break them.
    rank = F.rank().over(Window.partitionBy(*by).orderBy(*rule_strength_order()))
    top_bundle_rules = rules.withColumn("standing", rank).filter(
        F.col("standing") <= count
    )
    expanded = top_bundle_rules.withColumn(
        "sides", F.explode_outer(_expand_top_product_rules(count))
    )
    return top_rules(
        expanded.withColumns({s: F.col("sides")[s] for s in _RULE_SIDES_TYPE.names}),
        count,
        by,
    )


def _build_bundles(baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Group products that occur in the same baskets into a ``bundle``, with its ``n_baskets``.

    Basket sets are compared by size and by a 128-bit hash of their distinct baskets.
    """
    group_cols = [*by, *GROUP_STAT_COLUMNS]
    hash_cols = ["first_half", "second_half"]
    return (
        baskets.withColumns(
            {name: F.xxhash64(F.lit(name), "rest") for name in hash_cols}
        )
        .withColumn("stock_code", F.explode("rest"))
        .groupBy(*group_cols, "stock_code")
        .agg(
            F.sum("copies").alias("n_baskets"),
            *[F.bit_xor(name).alias(name) for name in hash_cols],
        )
        .groupBy(*group_cols, "n_baskets", *hash_cols)
        .agg(F.sort_array(F.collect_list("stock_code")).alias("bundle"))
        .drop(*hash_cols)
    )


def _keep_bundle_representatives(
    baskets: DataFrame, bundles: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Filter each basket to one representative (the first product) per frequent bundle.

    A group's eligible product count is bounded by its mean lines per basket divided by the minimum
    support, so the excluded products fit in one array and baskets need not be re-aggregated.
    """
    group_cols = [*by, *GROUP_STAT_COLUMNS]
    excluded = F.expr(
        "IF(n_baskets >= min_count, slice(bundle, 2, size(bundle)), bundle)"
    )
    exclusions = bundles.groupBy(*group_cols).agg(
        F.flatten(F.collect_list(excluded)).alias("spare")
    )
    joined = lookup_join(baskets, exclusions, group_cols)
    return joined.withColumn("rest", F.array_except("rest", "spare")).drop("spare")


def _expand_representatives(
    itemsets: DataFrame, bundles: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Replace each representative in an itemset's ``products`` with its full bundle."""
    bundle_lookup = bundles.selectExpr(*by, "bundle[0] AS stock_code", "bundle")
    exploded = itemsets.withColumn("stock_code", F.explode("products"))
    return (
        lookup_join(exploded, bundle_lookup, [*by, "stock_code"])
        .groupBy(*itemsets.columns)
        .agg(F.sort_array(F.collect_list("bundle")).alias("bundles"))
        .selectExpr(*by, "bundles AS products", "n_baskets", "total_baskets")
    )


def _enumerate_bundle_splits(bundle_itemsets: DataFrame) -> DataFrame:
    """Enumerate all splits, allowing a multi-product bundle to appear on both sides of a rule.

    Such bundles are duplicated before splitting. Two symmetric masks put a bundle on both sides,
    so one of them is filtered out.
    """
    repeat_sql = "flatten(transform(products, bundle -> array_repeat(bundle, least(size(bundle), 2))))"
    duplicate_mask_sql = """aggregate(
        transform(products, (bundle, i) -> IF(bundle = get(products, i + 1), shiftleft(1L, i), 0)),
        0L, (bits, bit) -> bits | bit)"""
    repeated = bundle_itemsets.withColumn("products", F.expr(repeat_sql)).withColumn(
        "twins", F.expr(duplicate_mask_sql)
    )
    splits = enumerate_splits(repeated).filter(
        "twins & ~mask & shiftright(mask, 1) = 0"
    )
    return splits.withColumns(
        {side: F.array_distinct(side) for side in _RULE_SIDES_TYPE.names}
    )


def _expand_top_product_rules(count: int) -> Column:
    """Expand a bundle rule into its first ``count`` product rules, in lexicographic order."""

    def expand_batch(antecedents: pa.Array, consequents: pa.Array) -> pa.Array:
        rule_iters = map(
            _iter_product_rules, antecedents.to_pylist(), consequents.to_pylist()
        )
        return pa.array(
            [list(islice(rules, count)) for rules in rule_iters],
            pa.list_(_RULE_SIDES_TYPE),
        )

    return_type = "array<struct<antecedent:array<string>,consequent:array<string>>>"
    return F.arrow_udf(expand_batch, return_type)("antecedent", "consequent")


def _iter_product_rules(
    left: list[Bundle], right: list[Bundle]
) -> Iterator[tuple[list, list]]:
    for antecedent in _iter_product_combinations(
        left, [len(bundle) - (bundle in right) for bundle in left]
    ):
        unused = [sorted(set(bundle).difference(antecedent)) for bundle in right]
        for consequent in _iter_product_combinations(
            unused, [len(bundle) for bundle in unused]
        ):
            yield antecedent, consequent


def _iter_product_combinations(
    bundles: list[Bundle], max_counts: list[int]
) -> Iterator[list[str]]:
    """Yield sorted lists of 1 to ``max_counts[i]`` products per bundle, in lexicographic order."""
    codes = sorted(
        (code, bundle_idx)
        for bundle_idx, bundle in enumerate(bundles)
        for code in bundle
    )
    last_pos = {bundle_idx: pos for pos, (_, bundle_idx) in enumerate(codes)}
    stack, counts, pos = [], [0] * len(bundles), 0
    while True:
        # Backtrack once past the last product of a bundle that has no product selected yet.
        pos_limits = (
            last_pos[bundle_idx] for bundle_idx, n in enumerate(counts) if n == 0
        )
        if pos > min(pos_limits, default=len(codes) - 1):
            if not stack:
                return
            pos = stack.pop()
            counts[codes[pos][1]] -= 1
        elif counts[bundle_idx := codes[pos][1]] < max_counts[bundle_idx]:
            stack.append(pos)
            counts[bundle_idx] += 1
            if all(counts):
                yield [codes[i][0] for i in stack]
        pos += 1
