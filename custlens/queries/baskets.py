"""Queries for market basket analysis, association rules and product recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlens.operators import baskets as basket_operators
from custlens.operators import itemsets, rules
from custlens.operators.cleaning import BASIC, clean_lines
from custlens.operators.strongest_rules import strongest_rules
from custlens.plans import basket_rules, recommendations, rule_backtests
from custlens.plans.predicted_value import assign_tiers_from_models
from custlens.plans.segmentation import label_lines
from custlens.queries import sql
from custlens.queries.sales import PRODUCT_DESCRIPTION_SQL
from custlens.queries.scoring import CLTV_PREDICTED_SQL, lifetime_features
from custlens.queries.standard import (
    AS_OF,
    HOLDOUT_CUTOFF,
    STORED_PURCHASE_MODEL,
    STORED_SPEND_MODEL,
    TARGET_MARKET,
)
from custlens.runtime import materialize, new_scratch_path
from custlens.sources.tables import read_lines


def _load_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(read_lines(spark, data_dir), BASIC)


def _itemsets_sql(scope: str, lines: str, min_baskets: int = 1) -> str:
    """Build recursive SQL that mines frequent itemsets per scope, adding one product per step."""
    is_frequent = f"100 * count(*) >= total AND count(*) >= {min_baskets}"
    return f"""(
WITH RECURSIVE items AS (
    SELECT *, count(DISTINCT invoice) OVER (PARTITION BY scope) AS total
    FROM (SELECT DISTINCT {scope} AS scope, invoice, stock_code FROM {lines})
),
sets AS (
    SELECT scope, total, [stock_code] AS products, list(invoice) AS invoices
    FROM items GROUP BY scope, total, stock_code HAVING {is_frequent}
    UNION ALL
    SELECT scope, total, products || [stock_code], list(invoice)
    FROM (SELECT scope, products, unnest(invoices) AS invoice FROM sets)
    JOIN items USING (scope, invoice) WHERE stock_code > products[-1]
    GROUP BY scope, total, products, stock_code HAVING {is_frequent}
)
SELECT scope, total, products, len(invoices) AS n FROM sets
)"""


def _rules_sql(scope: str, lines: str, min_baskets: int = 1) -> str:
    return f"""(
WITH frequent AS {_itemsets_sql(scope, lines, min_baskets)}
SELECT whole.scope, a.products AS antecedent, c.products AS consequent, whole.n AS n_baskets,
       a.n / whole.total AS antecedent_support, c.n / whole.total AS consequent_support,
       whole.n / whole.total AS support, whole.n / a.n AS confidence,
       (whole.n * whole.total) / (a.n * c.n) AS lift,
       support - antecedent_support * consequent_support AS leverage,
       (1 - consequent_support) / nullif(1 - confidence, 0) AS conviction
FROM frequent AS whole
JOIN frequent AS a ON a.scope = whole.scope AND list_has_all(whole.products, a.products)
JOIN frequent AS c ON c.scope = whole.scope
    AND c.products = [code FOR code IN whole.products IF NOT list_contains(a.products, code)]
)"""


_PLACE = """(row_number() OVER (
    PARTITION BY scope ORDER BY lift DESC, n_baskets DESC, antecedent, consequent))::INT"""


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products and product count for each invoice."""
    return basket_operators.build_baskets(_load_valid_lines(spark, data_dir))


BASKETS_SQL = f"""
SELECT invoice, list_sort(list(DISTINCT stock_code)) AS products, len(products)::INT AS n_products
FROM {sql.VALID_LINES} GROUP BY invoice
"""


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count baskets by number of distinct products."""
    sizes = basket_operators.basket_sizes(_load_valid_lines(spark, data_dir))
    return sizes.groupBy("n_products").count().withColumnRenamed("count", "n_baskets")


BASKET_SIZES_SQL = f"""
SELECT n_products::BIGINT AS n_products, count(*) AS n_baskets FROM ({BASKETS_SQL}) GROUP BY ALL
"""


def product_basket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baskets containing each product, and add a grand total row."""
    return basket_operators.product_basket_counts(_load_valid_lines(spark, data_dir))


PRODUCT_BASKET_COUNTS_SQL = f"""
WITH items AS (SELECT DISTINCT invoice, stock_code FROM {sql.VALID_LINES})
SELECT stock_code IS NULL AS is_total, stock_code, count(*) AS n_baskets,
       n_baskets / (SELECT nullif(count(DISTINCT invoice), 0) FROM items) AS per_basket
FROM items GROUP BY ROLLUP (stock_code)
"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itemsets, of any size, with at least 1% support."""
    return itemsets.with_support(
        itemsets.frequent_itemsets(_load_valid_lines(spark, data_dir))
    )


FREQUENT_ITEMSETS_SQL = f"""
SELECT products, len(products)::INT AS n_products, n AS n_baskets, n / total AS support
FROM {_itemsets_sql("0", sql.VALID_LINES)}
"""


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all association rules with at least 1% support, along with their metrics."""
    return basket_rules.run_rules(
        spark, read_lines(spark, data_dir), new_scratch_path(spark, "rules")
    )


ASSOCIATION_RULES_SQL = (
    f"SELECT * EXCLUDE (scope) FROM {_rules_sql('0', sql.VALID_LINES)}"
)


def country_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for the target market, with support relative to its baskets."""
    output = new_scratch_path(spark, "market-study")
    return basket_rules.run_market_study(
        spark, read_lines(spark, data_dir), output, TARGET_MARKET
    )


COUNTRY_RULES_SQL = f"""
SELECT * EXCLUDE (scope) FROM {_rules_sql("0", f"{sql.VALID_LINES} WHERE country = 'Germany'")}
"""


def top_rules_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five association rules by lift for each country."""
    top_rules = basket_rules.top_rules_per_country(read_lines(spark, data_dir))
    return top_rules.drop(
        "antecedent_support", "consequent_support", "leverage", "conviction"
    )


TOP_RULES_PER_COUNTRY_SQL = f"""
SELECT scope AS country, {_PLACE} AS place, antecedent, consequent, n_baskets, support,
       confidence, lift
FROM {_rules_sql("country", sql.VALID_LINES, min_baskets=5)} QUALIFY place <= 5
"""


def _load_tiered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    features = lifetime_features(spark, data_dir)
    tiers = assign_tiers_from_models(
        features, STORED_PURCHASE_MODEL, STORED_SPEND_MODEL
    )
    return label_lines(_load_valid_lines(spark, data_dir), tiers, "tier")


_TIER_RULES = _rules_sql(
    "tier",
    f"""{sql.VALID_LINES} JOIN (
            SELECT customer_id, {sql.tier("clv_6", "CBA")} AS tier FROM ({CLTV_PREDICTED_SQL})
        ) USING (customer_id)""",
)


def segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for each predicted-value tier, using the stored models."""
    tier_rules = basket_rules.mine_rules(
        _load_tiered_lines(spark, data_dir), by=["tier"]
    )
    return tier_rules.select("tier", *rules.RULE_COLUMNS)


SEGMENT_RULES_SQL = f"SELECT scope AS tier, * EXCLUDE (scope) FROM {_TIER_RULES}"


def segment_best_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top product to promote in each predicted-value tier, with its supporting rule."""
    top_rules = strongest_rules(
        _load_tiered_lines(spark, data_dir), count=1, by=["tier"]
    )
    top_products = materialize(rules.best_products(top_rules))
    return recommendations.add_product_descriptions(
        top_products, _load_valid_lines(spark, data_dir)
    ).select(
        "tier",
        "stock_code",
        "description",
        "antecedent",
        "consequent",
        "support",
        "lift",
    )


SEGMENT_BEST_PRODUCT_SQL = f"""
SELECT scope AS tier, stock_code, description, antecedent, consequent, support, lift
FROM {_TIER_RULES} JOIN ({PRODUCT_DESCRIPTION_SQL}) ON stock_code = list_min(consequent)
QUALIFY {_PLACE} = 1
"""


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier repeat customers with refitted models and recommend a product in the target market."""
    lines = read_lines(spark, data_dir)
    output = new_scratch_path(spark, "recommendations")
    offers = recommendations.run_recommendations(
        spark, lines, output, AS_OF, TARGET_MARKET
    )
    return offers.withColumnRenamed("in_market", "in_germany")


def customer_next_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three products for each customer based on their purchase history."""
    valid_lines = _load_valid_lines(spark, data_dir)
    return rules.next_products(valid_lines, basket_rules.mine_rules(valid_lines))


def _recommendations_sql(lines: str) -> str:
    return f"""
WITH owners AS (SELECT customer_id, list(DISTINCT stock_code) AS owned FROM {lines} GROUP BY ALL),
candidates AS (
    SELECT customer_id, consequent[1] AS stock_code, max(lift) AS lift
    FROM owners JOIN {_rules_sql("0", lines)} ON list_has_all(owned, antecedent)
    WHERE len(consequent) = 1 AND NOT list_has_any(owned, consequent) GROUP BY ALL
)
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY lift DESC, stock_code))::INT AS place,
       stock_code, lift
FROM candidates QUALIFY place <= 3
"""


CUSTOMER_NEXT_PRODUCT_SQL = _recommendations_sql(sql.VALID_LINES)

_BEGUN_BY_CUT = "min(invoice_ts) OVER (PARTITION BY invoice) <= TIMESTAMP '2011-09-18'"
_SPLIT_LINES = f"""earlier AS (SELECT * FROM {sql.VALID_LINES} QUALIFY {_BEGUN_BY_CUT}),
later AS (SELECT * FROM {sql.VALID_LINES} QUALIFY NOT {_BEGUN_BY_CUT})"""


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules before the cutoff and evaluate confidence and lift on the 12-week holdout."""
    lines = read_lines(spark, data_dir)
    output = new_scratch_path(spark, "rule-holdout")
    return rule_backtests.run_rule_holdout(spark, lines, output, HOLDOUT_CUTOFF)


RULE_HOLDOUT_CHECK_SQL = f"""
WITH {_SPLIT_LINES},
unseen AS (SELECT list(stock_code) AS held FROM later GROUP BY invoice),
counted AS (
    SELECT antecedent, consequent, n_baskets, support, confidence, lift,
        (SELECT count(*) FROM unseen WHERE list_has_all(held, antecedent)) AS later_n_antecedent,
        (SELECT count(*) FROM unseen WHERE list_has_all(held, consequent)) AS later_n_consequent,
        (SELECT count(*) FROM unseen WHERE list_has_all(held, antecedent || consequent))
            AS later_n_baskets,
        (SELECT count(*) FROM unseen) AS m
    FROM {_rules_sql("0", "earlier")}
)
SELECT * EXCLUDE (m), later_n_baskets / nullif(m, 0) AS later_support,
       later_n_baskets / nullif(later_n_antecedent, 0) AS later_confidence,
       later_n_baskets * m / nullif(later_n_antecedent * later_n_consequent, 0) AS later_lift
FROM counted
"""


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout hit rate and recall for rule-based and bestseller recommendations."""
    lines = read_lines(spark, data_dir)
    output = new_scratch_path(spark, "offer-backtest")
    return rule_backtests.run_offer_backtest(spark, lines, output, HOLDOUT_CUTOFF)


RECOMMENDATION_BACKTEST_SQL = f"""
WITH {_SPLIT_LINES},
judged AS (
    SELECT customer_id, owned, [code FOR code IN bought IF NOT list_contains(owned, code)] AS fresh
    FROM (SELECT customer_id, list(DISTINCT stock_code) AS owned FROM earlier GROUP BY ALL)
    JOIN (SELECT customer_id, list(DISTINCT stock_code) AS bought FROM later GROUP BY ALL)
    USING (customer_id)
),
sellers AS (
    SELECT stock_code, row_number() OVER (ORDER BY count(DISTINCT invoice) DESC, stock_code) AS pos
    FROM earlier GROUP BY stock_code
),
offers AS (
    SELECT 'rules' AS method, customer_id, place, stock_code FROM ({_recommendations_sql("earlier")})
    UNION ALL
    SELECT 'bestsellers', customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY pos),
           stock_code
    FROM judged JOIN sellers ON pos <= len(owned) + 3 AND NOT list_contains(owned, stock_code)
),
cases AS (SELECT method, unnest([1, 2, 3]) AS k FROM unnest(['rules', 'bestsellers']) t (method)),
counted AS (
    SELECT cases.method, k, (SELECT count(*) FROM judged) AS n_customers,
           count(DISTINCT customer_id) AS n_served, count(stock_code) AS n_offers,
           count(*) FILTER (list_contains(fresh, stock_code)) AS n_hits,
           (SELECT coalesce(sum(len(fresh)), 0)::BIGINT FROM judged) AS n_new_products
    FROM cases LEFT JOIN (offers JOIN judged USING (customer_id))
      ON cases.method = offers.method AND place <= k
    GROUP BY cases.method, k
)
SELECT *, n_hits / nullif(n_offers, 0) AS hit_rate, n_hits / nullif(n_new_products, 0) AS recall
FROM counted
"""
