"""Queries for the demographic personas of app users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlens.operators import personas
from custlens.plans import persona_tiers
from custlens.queries import sql
from custlens.runtime import new_scratch_path
from custlens.sources.tables import read_table

# Example personas looked up by the quartile and price tier jobs.
YOUNG_IOS_USER = "TUR_IOS_F_0_18"
ADULT_ANDROID_USER = "TUR_AND_F_25_30"


def _load_purchases_and_users(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "app_purchases"), read_table(
        spark, data_dir, "app_users"
    )


def _with_persona_sql(users: str) -> str:
    return f"""(
    SELECT *, CASE WHEN age >= 52 THEN '51+' WHEN age >= 31 THEN '31_50' WHEN age >= 25 THEN '25_30'
                   WHEN age >= 19 THEN '19_24' WHEN age >= 1 THEN '0_18' END AS age_band,
           country || '_' || upper(device) || '_' || gender || '_' || age_band AS persona
    FROM {users}
)"""


PURCHASES_WITH_PERSONA_SQL = (
    f"app_purchases JOIN {_with_persona_sql('app_users')} USING (uid)"
)
SIGNUPS_WITH_PERSONA_SQL = _with_persona_sql("(SELECT DISTINCT * FROM app_signups)")


def persona_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age band and persona of each registered user."""
    users = read_table(spark, data_dir, "app_users")
    return personas.with_persona(users).select("uid", "age_band", "persona")


PERSONA_KEYS_SQL = (
    f"SELECT uid, age_band, persona FROM {_with_persona_sql('app_users')}"
)


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user count, buyer count and conversion rate for each age band."""
    return personas.conversion(
        *_load_purchases_and_users(spark, data_dir), by="age_band"
    )


AGE_BANDS_SQL = f"""
SELECT age_band, count(*) AS n_users,
       count(*) FILTER (uid IN (SELECT uid FROM app_purchases)) AS n_buyers,
       n_buyers / n_users AS buyer_share
FROM {_with_persona_sql("app_users")} WHERE age_band IS NOT NULL GROUP BY age_band
"""


def persona_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each persona's revenue across its single-year age groups and assign quartiles."""
    purchases, users = _load_purchases_and_users(spark, data_dir)
    output = new_scratch_path(spark, "persona-quartiles")
    return persona_tiers.run_persona_quartiles(
        spark, users, purchases, output, YOUNG_IOS_USER
    )


PERSONA_QUARTILES_SQL = f"""
SELECT *, {sql.tier("round(price, 9)", "DCBA")} AS tier FROM (
    SELECT persona, count(*) AS n_groups, avg(revenue) AS price FROM (
        SELECT persona, coalesce(sum(price::DECIMAL(19, 8)), 0) AS revenue
        FROM {PURCHASES_WITH_PERSONA_SQL} WHERE persona IS NOT NULL
        GROUP BY persona, country, device, gender, age
    ) GROUP BY persona
)
"""


def persona_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each persona's mean purchase price and assign tiers using fixed thresholds."""
    purchases, users = _load_purchases_and_users(spark, data_dir)
    output = new_scratch_path(spark, "persona-prices")
    return persona_tiers.run_persona_price_tiers(
        spark, users, purchases, output, ADULT_ANDROID_USER
    )


PERSONA_PRICE_TIERS_SQL = f"""
SELECT *, CASE WHEN price <= 350 THEN 'D' WHEN price <= 400 THEN 'C' WHEN price <= 450 THEN 'B'
               ELSE 'A' END AS tier
FROM (
    SELECT persona, count(*) AS n_purchases, avg(price::DECIMAL(19, 8)) AS price
    FROM {PURCHASES_WITH_PERSONA_SQL} WHERE persona NOT NULL AND price NOT NULL GROUP BY persona
)
"""


def classify_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each new user's value from demographics alone."""
    signups = read_table(spark, data_dir, "app_signups")
    return persona_tiers.classify_new_users(
        signups, *_load_purchases_and_users(spark, data_dir)
    )


CLASSIFY_NEW_USERS_SQL = f"""
SELECT uid, persona, p.price AS expected_price, p.tier AS price_tier, q.price AS persona_value,
       q.tier AS value_tier
FROM {SIGNUPS_WITH_PERSONA_SQL}
LEFT JOIN ({PERSONA_PRICE_TIERS_SQL}) AS p USING (persona)
LEFT JOIN ({PERSONA_QUARTILES_SQL}) AS q USING (persona)
"""


def price_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean purchase price by country, drilling down by device, gender and age band."""
    return personas.price_drilldown(
        personas.buyers(*_load_purchases_and_users(spark, data_dir))
    )


PRICE_DRILLDOWN_SQL = " UNION ALL ".join(f"""
SELECT {depth} AS depth, country, IF({depth} > 1, device, NULL) AS device,
       IF({depth} > 2, gender, NULL) AS gender, IF({depth} > 3, age_band, NULL) AS age_band,
       count(*) AS n_purchases, avg(price) AS mean_price
FROM {PURCHASES_WITH_PERSONA_SQL}
WHERE price IS NOT NULL AND list_count([country, device, gender, age_band][:{depth}]) = {depth}
GROUP BY ALL""" for depth in (1, 2, 3, 4))


def purchase_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per buyer and per buyer attribute value, ranked by descending count."""
    return personas.purchase_value_counts(
        personas.buyers(*_load_purchases_and_users(spark, data_dir))
    )


PURCHASE_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{attribute}' AS attribute, {attribute}::VARCHAR AS value, count(*) AS n_purchases,
       row_number() OVER (ORDER BY n_purchases DESC, value) AS place
FROM {PURCHASES_WITH_PERSONA_SQL} WHERE {attribute} IS NOT NULL GROUP BY {attribute}"""
    for attribute in ("uid", "country", "device", "gender", "age", "age_band")
)


def purchase_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for price and buyer age, grouped by each buyer attribute."""
    return personas.purchase_box_stats(*_load_purchases_and_users(spark, data_dir))


_LABELLED_PURCHASES = f"""
SELECT price, age, unnest(['all', 'country', 'device', 'gender', 'age_band']) AS attribute,
       unnest(['all', country, device, gender, age_band]) AS value
FROM {PURCHASES_WITH_PERSONA_SQL}
"""
PURCHASE_BOX_STATS_SQL = sql.box_stats(
    sql.unpivot_measures(_LABELLED_PURCHASES, "attribute, value", "price", "age"),
    "attribute, value, measure",
)


def persona_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram of mean price per persona, used to choose tier thresholds."""
    return persona_tiers.price_distribution(*_load_purchases_and_users(spark, data_dir))


PERSONA_PRICE_DISTRIBUTION_SQL = f"""
WITH prices AS (SELECT price AS x FROM ({PERSONA_PRICE_TIERS_SQL})),
bins AS (
    SELECT unnest(range(1, 11))::INT AS bin, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM prices HAVING count(*) > 0
),
edges AS (
    SELECT *, IF(min_value = max_value, 0.5, 0) AS pad, (max_value - min_value + 2 * pad) / 10 step,
           min_value - pad + step * (bin - 1) AS bin_low, min_value - pad + step * bin AS bin_high
    FROM bins
)
SELECT bin, bin_low, bin_high, count(x) AS n_personas, n, mean, std, min_value, q1, median, q3,
       max_value
FROM edges LEFT JOIN prices
  ON round(x, 8) >= round(bin_low, 8) AND (round(x, 8) < round(bin_high, 8) OR bin = 10)
GROUP BY ALL
"""
