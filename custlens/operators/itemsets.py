"""Frequent itemset mining for itemsets of any size, across multiple groups (e.g. markets or tiers).

Mining is level-wise, extending itemsets by one product per pass. Each projection row represents
identical baskets containing a frequent itemset, and lists the products that follow that itemset.
Exploding the list generates candidates, a partial aggregation counts them, and infrequent ones are
pruned. Only counts are shuffled, as long as the frequent itemsets are small enough to broadcast.

MLlib's FP-growth would require one run per group, and builds each product's entire conditional
tree in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.operators.baskets import basket_items
from custlens.operators.joins import lookup_join
from custlens.runtime import materialize, repartition_for_parallelism

DEFAULT_SUPPORT = 0.01

GROUP_STAT_COLUMNS = ("total_baskets", "min_count")

_LINES_PER_TASK = 250_000


def frequent_itemsets(
    lines: DataFrame,
    min_support: float = DEFAULT_SUPPORT,
    by: Sequence[str] = (),
    min_baskets: int = 1,
    max_size: int | None = None,
) -> DataFrame:
    """Find all itemsets that meet ``min_support`` within their group, with exact counts.

    Returns the ``by`` columns, ``products`` in ascending order, ``n_baskets`` containing the
    itemset, and the group's ``total_baskets``. In a group of ``1 / min_support`` baskets or fewer,
    every subset of every basket is frequent; use ``min_baskets`` and ``max_size`` to limit the
    output for such groups. Scans ``lines`` twice.
    """
    return mine_itemsets(
        eligible_baskets(lines, min_support, by, min_baskets), by, max_size
    )


def eligible_items(
    lines: DataFrame, min_support: float, by: Sequence[str], min_baskets: int
) -> DataFrame:
    """Return the basket items of potentially frequent products, with ``GROUP_STAT_COLUMNS``.

    Nearly every line is a distinct item, so map-side aggregation would only waste memory. Lines
    are repartitioned by invoice first, with a partition count that scales with the line count.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, not {min_support}"
        )
    group_cols = list(by) or ["_group"]
    lines = lines.dropna(subset=[*by, "invoice", "stock_code"]).select(
        *(by or [F.lit(0).alias("_group")]), "invoice", "stock_code", "quantity"
    )
    counts = materialize(_count_lines_and_baskets(lines, group_cols))
    eligible_products = _eligible_products(counts, group_cols, min_support, min_baskets)
    eligible_lines = lookup_join(
        lines, eligible_products.drop("_group", "n_lines"), [*by, "stock_code"]
    )
    (n_lines,) = eligible_products.selectExpr("coalesce(sum(n_lines), 0)").first()
    n_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism, n_lines // _LINES_PER_TASK
    )
    return basket_items(
        eligible_lines.repartition(n_partitions, "invoice"), [*by, *GROUP_STAT_COLUMNS]
    )


def eligible_baskets(
    lines: DataFrame, min_support: float, by: Sequence[str], min_baskets: int
) -> DataFrame:
    """Group :func:`eligible_items` into distinct baskets: a sorted ``rest`` array and a ``copies`` count.

    Building the baskets reuses the existing partitioning by invoice. The result is materialized.
    """
    items = eligible_items(lines, min_support, by, min_baskets)
    return _distinct_baskets(items, [*by, *GROUP_STAT_COLUMNS])


def mine_itemsets(
    baskets: DataFrame, by: Sequence[str], max_size: int | None = None
) -> DataFrame:
    """Compute :func:`frequent_itemsets` from the output of :func:`eligible_baskets`."""
    group_cols = [*by, *GROUP_STAT_COLUMNS]

    def find_frequent(projections: DataFrame) -> DataFrame:
        counts = projections.groupBy(*group_cols, "products").agg(
            F.sum("copies").alias("n_baskets")
        )
        frequent_counts = counts.filter("n_baskets >= min_count")
        return frequent_counts.select(*by, "products", "n_baskets", "total_baskets")

    projections = _extend_itemsets(baskets)
    levels = [find_frequent(projections)]
    while len(levels) != max_size:
        projections = _extend_itemsets(projections)
        levels.append(frequent := materialize(find_frequent(projections)))
        # Apriori property: a frequent (k + 1)-itemset requires k + 1 frequent k-itemsets.
        if len(frequent.take(len(levels) + 1)) <= len(levels):
            break
        extensible = projections.filter("taken < size(rest)")
        projections = _trim_and_materialize(
            lookup_join(extensible, frequent, [*by, "products"], "left_semi")
        )
    return reduce(DataFrame.union, levels)


def count_itemsets(lines: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Count the baskets in ``lines`` that contain each frequent itemset mined from another dataset.

    Scans ``lines`` once and ``itemsets`` multiple times.
    """
    targets = itemsets.select("products")
    stock_codes = targets.filter("size(products) = 1").selectExpr(
        "products[0] AS stock_code"
    )
    items = basket_items(lookup_join(lines, stock_codes, ["stock_code"], "left_semi"))
    projections = _distinct_baskets(items, [])
    counts = targets.withColumn("copies", F.lit(0))
    (max_size,) = targets.selectExpr("coalesce(max(size(products)), 0)").first()
    for _ in range(max_size):
        projections = _trim_and_materialize(
            lookup_join(
                _extend_itemsets(projections), targets, ["products"], "left_semi"
            )
        )
        counts = counts.union(projections.select("products", "copies"))
    return counts.groupBy("products").agg(F.sum("copies").alias("n_baskets"))


def _distinct_baskets(items: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Deduplicate baskets into projections of the empty itemset, with their count in ``copies``.

    A projection has an itemset ``products`` and an array ``rest``, whose first ``taken`` elements
    have already been consumed.
    """
    sorted_products = F.sort_array(F.collect_list("stock_code")).alias("rest")
    baskets = items.groupBy(*group_cols, "invoice").agg(sorted_products)
    deduplicated = baskets.groupBy(*group_cols, "rest").agg(
        F.count("*").alias("copies")
    )
    return repartition_for_parallelism(materialize(deduplicated)).selectExpr(
        "*", "slice(rest, 1, 0) products", "0 taken"
    )


def _extend_itemsets(projections: DataFrame) -> DataFrame:
    """Generate candidates by extending each itemset with each subsequent product in its basket."""
    exploded = projections.selectExpr(
        "*", "posexplode(slice(rest, taken + 1, size(rest)))"
    )
    extended_columns = {
        "products": F.expr("concat(products, array(col))"),
        "taken": F.expr("taken + pos + 1"),
    }
    return exploded.withColumns(extended_columns).drop("pos", "col")


def _trim_and_materialize(projections: DataFrame) -> DataFrame:
    trimmed_columns = {
        "rest": F.expr("slice(rest, taken + 1, size(rest))"),
        "taken": F.lit(0),
    }
    return materialize(projections.withColumns(trimmed_columns))


def _count_lines_and_baskets(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count lines per product and baskets per group in a single scan."""
    by_invoice = [*group_cols, "invoice"]
    by_product = [*group_cols, "stock_code"]
    counts = lines.groupingSets(
        [by_invoice, by_product], *group_cols, "invoice", "stock_code"
    ).count()
    return counts.groupBy(*by_product).agg(
        F.sum("count").alias("n_lines"), F.count("invoice").alias("total_baskets")
    )


def _eligible_products(
    counts: DataFrame, group_cols: Sequence[str], min_support: float, min_baskets: int
) -> DataFrame:
    """Return products with enough lines to be frequent, with their group's size and threshold.

    A product's line count is a much cheaper upper bound on its basket count, so no frequent product
    is pruned. This also bounds basket length to the mean lines per basket over ``min_support``.
    """
    support = Fraction(min_support).limit_denominator(10**9)
    numerator_expr = f"CAST(total_baskets AS DECIMAL(20, 0)) * {support.numerator}"
    ceil_div_expr = (
        f"({numerator_expr} + {support.denominator - 1}) DIV {support.denominator}"
    )
    group_stats = counts.filter("stock_code IS NULL").selectExpr(
        *group_cols,
        "total_baskets",
        f"greatest({ceil_div_expr}, {min_baskets}) AS min_count",
    )
    products = counts.filter("stock_code IS NOT NULL").drop("total_baskets")
    return materialize(
        lookup_join(products, group_stats, group_cols).filter("n_lines >= min_count")
    )


def with_support(itemsets: DataFrame) -> DataFrame:
    """Add itemset size and support to :func:`frequent_itemsets` output, dropping ``total_baskets``."""
    by = [
        c
        for c in itemsets.columns
        if c not in ("products", "n_baskets", "total_baskets")
    ]
    return itemsets.selectExpr(
        *by,
        "products",
        "size(products) AS n_products",
        "n_baskets",
        "n_baskets / total_baskets AS support",
    )
