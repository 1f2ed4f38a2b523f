"""Association rule mining: overall, for one country, or grouped by country or tier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import baskets
from custlens.operators.cleaning import BASIC, clean_lines
from custlens.operators.itemsets import DEFAULT_SUPPORT, frequent_itemsets, with_support
from custlens.operators.profiling import profile_table
from custlens.operators.rules import RULE_COLUMNS, association_rules, top_rules
from custlens.operators.strongest_rules import strongest_rules
from custlens.runtime import materialize
from custlens.sources.inputs import Source, load
from custlens.sources.outputs import SideOutputs, write_table

# Relative support is unreliable in small markets, so itemsets also need this minimum basket count.
MIN_MARKET_BASKETS = 5


def mine_rules(
    cleaned: DataFrame, min_support: float = DEFAULT_SUPPORT, by: Sequence[str] = ()
) -> DataFrame:
    """Mine all association rules per group, with support relative to the group's basket count."""
    return association_rules(
        materialize(frequent_itemsets(cleaned, min_support, by)), by
    )


def top_rules_per_country(
    lines: DataFrame, count: int = 5, min_support: float = DEFAULT_SUPPORT
) -> DataFrame:
    """Return each country's top rules by lift, mining all countries together from raw lines."""
    cleaned = clean_lines(lines, BASIC)
    return strongest_rules(cleaned, count, ["country"], min_support, MIN_MARKET_BASKETS)


def run_rules(
    spark: SparkSession,
    lines: Source,
    output: str,
    min_support: float = DEFAULT_SUPPORT,
    country: str | None = None,
) -> DataFrame:
    """Mine all association rules, optionally filtering the input to one country.

    Table: ``rules``. Reports: ``cleaned_profile`` of the mined lines, and the five ``top_rules``.
    """
    cleaned = _get_country_lines(load(spark, lines, output), country)
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.report("cleaned_profile", lambda: profile_table(cleaned))
        rules = write_table(mine_rules(cleaned, min_support), output, "rules")
        side_outputs.report("top_rules", lambda: top_rules(rules))
    return rules.select(*RULE_COLUMNS)


def run_market_study(
    spark: SparkSession,
    lines: Source,
    output: str,
    country: str = "Germany",
    min_support: float = DEFAULT_SUPPORT,
) -> DataFrame:
    """Mine all association rules for one country, and report the intermediate results.

    Table: ``rules``. Reports: ``basket_sizes``, ``product_basket_counts``, ``frequent_itemsets``
    by descending support, and the five ``top_rules`` by lift.
    """
    country_lines = _get_country_lines(load(spark, lines, output), country)
    # Materialize three columns for this country to avoid scanning the full input four times.
    cleaned = materialize(country_lines.select("invoice", "stock_code", "quantity"))
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.report("basket_sizes", lambda: baskets.basket_sizes(cleaned))
        side_outputs.report(
            "product_basket_counts", lambda: baskets.product_basket_counts(cleaned)
        )
        itemsets = materialize(frequent_itemsets(cleaned, min_support))
        side_outputs.report(
            "frequent_itemsets",
            lambda: with_support(itemsets).orderBy(F.desc("support"), "products"),
        )
        rules = write_table(association_rules(itemsets), output, "rules")
        side_outputs.report("top_rules", lambda: top_rules(rules))
    return rules.select(*RULE_COLUMNS)


def _get_country_lines(lines: DataFrame, country: str | None) -> DataFrame:
    cleaned = clean_lines(lines, BASIC)
    return cleaned if country is None else cleaned.filter(F.col("country") == country)
