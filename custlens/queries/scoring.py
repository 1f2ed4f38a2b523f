"""Queries that score repeat customers with pre-fitted models.

Each model is passed either as a model object or as the path to a saved model directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlens.models import store
from custlens.models.purchases import PurchaseModel
from custlens.models.spend import SpendModel
from custlens.operators import forecast
from custlens.operators.cleaning import cap_outliers
from custlens.operators.customers import top_customers
from custlens.operators.profiling import histogram
from custlens.plans.predicted_value import (
    assign_capped_quartiles,
    future_value_by_segment,
)
from custlens.queries import sql
from custlens.queries.historical_value import CLTV_HISTORICAL_TIERS_SQL
from custlens.queries.standard import (
    STORED_PURCHASE_MODEL,
    STORED_SPEND_MODEL,
    load_capped_customer_base,
)
from custlens.runtime import materialize

LEADERBOARD_SIZE = 50

_VALUES = ("clv_1", "clv_6", "clv_12")
_SPEND = ("frequency", "monetary_avg", "expected_average_profit")


def lifetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat customer's frequency, recency, tenure and mean invoice value."""
    return forecast.lifetime_features(*load_capped_customer_base(spark, data_dir))


LIFETIME_FEATURES_SQL = f"""
SELECT customer_id, count(DISTINCT invoice) AS frequency,
       sum(amount)::DOUBLE / frequency AS monetary_avg,
       {sql.days("min(invoice_ts)", "max(invoice_ts)")} AS recency_days,
       {sql.days("min(invoice_ts)", sql.AS_OF)} AS tenure_days,
       {sql.days("max(invoice_ts)", sql.AS_OF)} AS idle_days,
       recency_days / 7 AS recency_weeks, tenure_days / 7 AS tenure_weeks
FROM {sql.CAPPED_LINES} WHERE invoice_ts <= {sql.AS_OF}
GROUP BY customer_id HAVING frequency > 1 AND sum(amount) > 0
"""


def _expected_purchases_sql(steps: str, weeks_per_step: float) -> str:
    """Build a subquery of cumulative expected ``purchases`` per ``customer_id`` and ``step``.

    A recursive CTE evaluates the BG/NBD hypergeometric series term by term.
    """
    return f"""(
WITH RECURSIVE cases AS (
    SELECT customer_id, frequency AS x, recency_weeks AS tx, tenure_weeks AS age, step,
           0.243::DOUBLE AS r, 4.414::DOUBLE AS alpha, 0.793::DOUBLE AS a, 2.426::DOUBLE AS b,
           step * {weeks_per_step} / (alpha + age + step * {weeks_per_step}) AS z
    FROM (SELECT *, unnest({steps}) AS step FROM ({LIFETIME_FEATURES_SQL}))
),
terms AS (
    SELECT *, 0 AS j, 1::DOUBLE AS term FROM cases
    UNION ALL
    SELECT * REPLACE (
        j + 1 AS j,
        term * (a + b - 1 - r + j) * (a - 1 + j) / (a + b + x - 1 + j) / (j + 1) * z AS term
    ) FROM terms WHERE abs(term) > 1e-18
)
SELECT customer_id, step,
       (a + b + x - 1) / (a - 1) * (1 - pow(1 - z, a - 1) * fsum(term))
       / (1 + a / (b + x - 1) * exp(least(700, (r + x) * ln((alpha + age) / (alpha + tx)))))
       AS purchases
FROM terms GROUP BY customer_id, step, x, tx, age, r, alpha, a, b, z
)"""


def _zero_if_negligible_sql(value: str) -> str:
    return f"IF({value} < 1e-9, 0, {value})"


def purchase_forecast(
    spark: SparkSession,
    data_dir: str,
    purchases: PurchaseModel | str = STORED_PURCHASE_MODEL,
) -> DataFrame:
    """Forecast each repeat customer's purchases over the next 1, 4, 12, 24 and 48 weeks."""
    model = store.resolve_purchase_model(spark, purchases)
    return forecast.purchase_forecast(lifetime_features(spark, data_dir), model)


_WEEKLY_COLUMNS = ", ".join(
    f"{_zero_if_negligible_sql(f'max(purchases) FILTER (step = {weeks})')} AS weeks_{weeks}"
    for weeks in (1, 4, 12, 24, 48)
)
PURCHASE_FORECAST_SQL = f"""
SELECT customer_id, {_WEEKLY_COLUMNS}
FROM {_expected_purchases_sql("[1, 4, 12, 24, 48]", 1)} GROUP BY customer_id
"""


def expected_order_value(
    spark: SparkSession, data_dir: str, spend: SpendModel | str = STORED_SPEND_MODEL
) -> DataFrame:
    """Return each repeat customer's expected order value and historical mean order value."""
    expected_col = store.resolve_spend_model(spark, spend).expected_order_value()
    scored_df = lifetime_features(spark, data_dir).withColumn(
        "expected_average_profit", expected_col
    )
    return scored_df.select("customer_id", *_SPEND)


EXPECTED_ORDER_VALUE_SQL = f"""
SELECT customer_id, frequency, monetary_avg,
       6.25 * (15.44 + frequency * monetary_avg) / (6.25 * frequency + 3.74 - 1)
       AS expected_average_profit
FROM ({LIFETIME_FEATURES_SQL})
"""


def _predict_customer_values(
    spark: SparkSession,
    data_dir: str,
    purchases: PurchaseModel | str,
    spend: SpendModel | str,
) -> DataFrame:
    models = store.resolve_purchase_model(spark, purchases), store.resolve_spend_model(
        spark, spend
    )
    return forecast.with_lifetime_value(lifetime_features(spark, data_dir), *models)


def cltv_predicted(
    spark: SparkSession,
    data_dir: str,
    purchases: PurchaseModel | str = STORED_PURCHASE_MODEL,
    spend: SpendModel | str = STORED_SPEND_MODEL,
) -> DataFrame:
    """Predict each repeat customer's discounted CLTV over the next 1, 6 and 12 months."""
    return _predict_customer_values(spark, data_dir, purchases, spend).select(
        "customer_id", *_VALUES
    )


_VALUE_COLUMNS = ", ".join(
    f"{_zero_if_negligible_sql(f'sum(worth ORDER BY step) FILTER (step <= {months})')} AS clv_{months}"
    for months in (1, 6, 12)
)
CLTV_PREDICTED_SQL = f"""
SELECT customer_id, {_VALUE_COLUMNS}
FROM (
    SELECT customer_id, step, expected_average_profit / pow(1.01, step)
           * (purchases - lag(purchases, 1, 0) OVER (PARTITION BY customer_id ORDER BY step)) worth
    FROM {_expected_purchases_sql("range(1, 13)", 4.345)}
    JOIN ({EXPECTED_ORDER_VALUE_SQL}) USING (customer_id)
)
GROUP BY customer_id
"""


def cltv_leaderboard(
    spark: SparkSession,
    data_dir: str,
    purchases: PurchaseModel | str = STORED_PURCHASE_MODEL,
    spend: SpendModel | str = STORED_SPEND_MODEL,
) -> DataFrame:
    """Return the top 50 customers by predicted 12-month CLTV."""
    cltv_df = _predict_customer_values(spark, data_dir, purchases, spend)
    return top_customers(
        cltv_df.select("customer_id", *_VALUES, *_SPEND), "clv_12", LEADERBOARD_SIZE
    )


CLTV_LEADERBOARD_SQL = f"""
SELECT (row_number() OVER (ORDER BY clv_12 DESC, customer_id))::INT AS place, *
FROM ({CLTV_PREDICTED_SQL}) JOIN ({EXPECTED_ORDER_VALUE_SQL}) USING (customer_id)
QUALIFY place <= 50
"""


def predicted_value_histogram(
    spark: SparkSession,
    data_dir: str,
    purchases: PurchaseModel | str = STORED_PURCHASE_MODEL,
    spend: SpendModel | str = STORED_SPEND_MODEL,
) -> DataFrame:
    """Count repeat customers in 50 equal-width bins of 6-month CLTV, after capping outliers."""
    cltv_df = materialize(
        _predict_customer_values(spark, data_dir, purchases, spend).select("clv_6")
    )
    histogram_df = histogram(cap_outliers(cltv_df, ["clv_6"]), "clv_6", [50])
    return histogram_df.withColumnRenamed("n", "n_customers")


_CAPPED_VALUE = """least(clv_6, round(2.5 * quantile_cont(clv_6, 0.99) OVER ()
                                    - 1.5 * quantile_cont(clv_6, 0.01) OVER (), 8))"""
PREDICTED_VALUE_HISTOGRAM_SQL = sql.histogram(
    f"(SELECT {_CAPPED_VALUE} AS x FROM ({CLTV_PREDICTED_SQL}))", "[50]"
)


def cltv_capped_quartiles(
    spark: SparkSession,
    data_dir: str,
    purchases: PurchaseModel | str = STORED_PURCHASE_MODEL,
    spend: SpendModel | str = STORED_SPEND_MODEL,
) -> DataFrame:
    """Return each repeat customer's capped 6-month CLTV, quartile and top-20% flag."""
    models = store.resolve_purchase_model(spark, purchases), store.resolve_spend_model(
        spark, spend
    )
    tiered_df = assign_capped_quartiles(lifetime_features(spark, data_dir), *models)
    return tiered_df.select("customer_id", "clv_6", "clv_6_capped", "tier", "top_flag")


CLTV_CAPPED_QUARTILES_SQL = f"""
SELECT *, {sql.tier("clv_6_capped", "DCBA")} AS tier,
       (5 * row_number() OVER (ORDER BY clv_6_capped DESC, customer_id) <= count(*) OVER ())::INT
       AS top_flag
FROM (SELECT customer_id, clv_6, {_CAPPED_VALUE} AS clv_6_capped FROM ({CLTV_PREDICTED_SQL}))
"""


def segment_future_value(
    spark: SparkSession,
    data_dir: str,
    purchases: PurchaseModel | str = STORED_PURCHASE_MODEL,
    spend: SpendModel | str = STORED_SPEND_MODEL,
) -> DataFrame:
    """Aggregate past spend and predicted 6-month CLTV by RFM segment and historical tier."""
    models = store.resolve_purchase_model(spark, purchases), store.resolve_spend_model(
        spark, spend
    )
    return future_value_by_segment(load_capped_customer_base(spark, data_dir), *models)


SEGMENT_FUTURE_VALUE_SQL = f"""
SELECT rfm_segment, cltv_c_segment, count(*) AS n_customers, count(clv_6) AS n_predicted,
       sum(monetary) AS monetary, sum(clv_6) AS total_clv_6, avg(clv_6) AS mean_clv_6
FROM ({CLTV_HISTORICAL_TIERS_SQL}) LEFT JOIN ({CLTV_PREDICTED_SQL}) USING (customer_id)
GROUP BY rfm_segment, cltv_c_segment
"""
