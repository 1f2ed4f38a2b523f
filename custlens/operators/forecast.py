"""Feature engineering, forecasting and evaluation for customer lifetime value (CLV) models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.functions.dates import elapsed_full_days, time_literal
from custlens.functions.money import total
from custlens.models.purchases import PurchaseModel
from custlens.models.spend import SpendModel
from custlens.operators.customers import filter_lines_between

DAYS_PER_WEEK = 7
WEEKS_PER_MONTH = 4.345
MONTHLY_DISCOUNT_RATE = 0.01
FORECAST_WEEKS = (1, 4, 12, 24, 48)
CLV_HORIZON_MONTHS = (1, 6, 12)

# Purchase counts at or above this value are reported in a single bucket.
MAX_FREQUENCY_BUCKET = 7

# Forecasts below this threshold, typical of almost certainly churned customers, are reported as 0.
EPSILON = 1e-9

# Columns that can be used as the purchase model's recency input. Only "span" (days from first to
# last purchase) matches the model's definition. "idle" uses days since the last purchase, and
# "tenure" assumes every customer purchased on the as-of date, which implies no churn.
RECENCY_COLUMNS = {"span": "span_days", "idle": "idle_days", "tenure": "tenure_days"}


def lifetime_features(
    totals: DataFrame,
    as_of: datetime | None,
    recency: str = "span",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build features for repeat customers with positive spend. Frequency counts all invoices."""
    repeat_customers = totals.filter("n_invoices > 1 AND spend > 0")
    return _build_features(
        repeat_customers, as_of, "n_invoices", RECENCY_COLUMNS[recency], keep
    )


def repeat_purchase_features(totals: DataFrame, as_of: datetime | None) -> DataFrame:
    """Build features for all customers with positive spend. Frequency excludes the first invoice."""
    recency_expr = "IF(n_invoices > 1, span_days, 0)"
    return _build_features(
        totals.filter("spend > 0"), as_of, "n_invoices - 1", recency_expr, ()
    )


def _build_features(
    totals: DataFrame,
    as_of: datetime | None,
    frequency_expr: str,
    recency_expr: str,
    keep: Sequence[str],
) -> DataFrame:
    first_ts = F.col("first_ts")
    last_ts = F.col("last_ts")
    as_of_ts = time_literal(as_of)
    duration_columns = {
        "span_days": elapsed_full_days(first_ts, last_ts),
        "tenure_days": elapsed_full_days(first_ts, as_of_ts),
        "idle_days": elapsed_full_days(last_ts, as_of_ts),
    }
    return totals.withColumns(duration_columns).selectExpr(
        *keep,
        "customer_id",
        f"{frequency_expr} AS frequency",
        "spend / n_invoices AS monetary_avg",
        f"{recency_expr} AS recency_days",
        "tenure_days",
        "idle_days",
        f"{recency_expr} / {DAYS_PER_WEEK} AS recency_weeks",
        f"tenure_days / {DAYS_PER_WEEK} AS tenure_weeks",
    )


def _zero_if_negligible(expression: str) -> Column:
    return F.expr(f"IF({expression} < {EPSILON}, 0, {expression})")


def with_expected_purchases(
    features: DataFrame, model: PurchaseModel, weeks: Mapping[str, float]
) -> DataFrame:
    """Add a column of expected purchases for each named horizon."""
    scored = features.withColumns(
        {
            "_alive": model.chance_alive(),
            "_if_alive": model.purchases_if_alive(list(weeks.values())),
        }
    )
    forecasts = {
        name: _zero_if_negligible(f"_alive * _if_alive[{index}]")
        for index, name in enumerate(weeks)
    }
    return scored.withColumns(forecasts).drop("_alive", "_if_alive")


def with_lifetime_value(
    features: DataFrame,
    purchase_model: PurchaseModel,
    spend_model: SpendModel,
    months: Sequence[int] = CLV_HORIZON_MONTHS,
    discount_rate: float = MONTHLY_DISCOUNT_RATE,
    weeks_per_month: float = WEEKS_PER_MONTH,
) -> DataFrame:
    """Add ``expected_average_profit`` and ``clv_<k>``, the discounted CLV over the next k months.

    Each month's expected purchases are multiplied by the expected order value, with no profit
    margin applied, and discounted from the end of that month.
    """
    month_ends = [weeks_per_month * month for month in range(max(months) + 1)]
    scored = features.withColumns(
        {
            "expected_average_profit": spend_model.expected_order_value(),
            "_alive": purchase_model.chance_alive(),
            "_if_alive": purchase_model.purchases_if_alive(month_ends),
        }
    )

    def compute_clv(horizon: int) -> Column:
        discounted_purchases = " + ".join(
            f"greatest(_if_alive[{month}] - _if_alive[{month - 1}], 0) / {(1 + discount_rate) ** month}D"
            for month in range(1, horizon + 1)
        )
        return _zero_if_negligible(
            f"expected_average_profit * _alive * ({discounted_purchases})"
        )

    clv_columns = {f"clv_{horizon}": compute_clv(horizon) for horizon in months}
    return scored.withColumns(clv_columns).drop("_alive", "_if_alive")


def purchase_forecast(
    features: DataFrame, model: PurchaseModel, weeks: Sequence[int] = FORECAST_WEEKS
) -> DataFrame:
    """Return expected purchases per customer, with one ``weeks_<n>`` column per horizon."""
    horizons = {f"weeks_{horizon}": horizon for horizon in weeks}
    return with_expected_purchases(features, model, horizons).select(
        "customer_id", *horizons
    )


def total_purchase_forecast(
    features: DataFrame, model: PurchaseModel, weeks: Sequence[int] = FORECAST_WEEKS
) -> DataFrame:
    """Return total expected purchases across all customers, with one row per horizon."""
    sum_exprs = [f"sum(weeks_{horizon}) AS weeks_{horizon}" for horizon in weeks]
    stack_args = ", ".join(f"{horizon}, n, weeks_{horizon}" for horizon in weeks)
    return (
        purchase_forecast(features, model, weeks)
        .selectExpr("count(*) AS n", *sum_exprs)
        .filter("n > 0")
        .selectExpr(
            f"stack({len(weeks)}, {stack_args}) AS (horizon_weeks, n_customers, expected_purchases)"
        )
    )


def frequency_calibration(
    features: DataFrame, model: PurchaseModel, max_frequency: int = MAX_FREQUENCY_BUCKET
) -> DataFrame:
    """Compare observed and expected customer counts by frequency, capped at ``max_frequency``.

    A customer has k purchases if they either remain active and make exactly k, or would have made
    at least k but churn at the k-th. Both probabilities are linear in per-customer terms, so a
    single aggregation suffices.
    """
    frequencies = range(max_frequency)
    aggregates = features.agg(
        F.count("*").alias("n"),
        F.count_if(F.col("frequency") >= max_frequency).alias(f"seen_{max_frequency}"),
        *[F.expr(f"count_if(frequency = {k}) AS seen_{k}") for k in frequencies],
        *[
            F.sum(model.steady_count_chance(k)).alias(f"steady_{k}")
            for k in frequencies
        ],
    ).fillna(0)

    def tail_count_expr(k: int) -> str:
        return f"greatest({' - '.join(['n', *[f'steady_{j}' for j in range(k)]])}, 0)"

    def expected_count_expr(k: int) -> str:
        p_alive_before = model.staying_chance(k - 1)
        p_alive_after = model.staying_chance(k)
        if k == max_frequency:
            return f"{p_alive_before}D * {tail_count_expr(k)}"
        return f"{p_alive_after}D * steady_{k} + {p_alive_before - p_alive_after}D * {tail_count_expr(k)}"

    stack_args = ", ".join(
        f"{k}, seen_{k}, {expected_count_expr(k)}" for k in range(max_frequency + 1)
    )
    return aggregates.selectExpr(
        f"stack({max_frequency + 1}, {stack_args}) AS (purchases, observed, expected)"
    )


def holdout_errors(
    features: DataFrame,
    model: PurchaseModel,
    holdout_lines: DataFrame,
    weeks: float,
    max_frequency: int = MAX_FREQUENCY_BUCKET,
) -> DataFrame:
    """Compare purchase forecasts over ``weeks`` with holdout invoice counts, by historical frequency."""
    actual = holdout_lines.groupBy("customer_id").agg(
        F.count_distinct("invoice").alias("actual")
    )
    return (
        with_expected_purchases(features, model, {"predicted": weeks})
        .join(actual, "customer_id", "left")
        .fillna({"actual": 0})
        .groupBy(F.expr(f"int(least(frequency, {max_frequency})) AS frequency_group"))
        .agg(
            F.count("*").alias("n_customers"),
            F.avg("actual").alias("mean_actual"),
            F.avg("predicted").alias("mean_predicted"),
            F.expr("avg(abs(predicted - actual)) AS mean_abs_error"),
        )
    )


def spend_errors(
    features: DataFrame,
    model: SpendModel,
    holdout_lines: DataFrame,
    max_frequency: int = MAX_FREQUENCY_BUCKET,
) -> DataFrame:
    """Compare predicted order values with those in ``holdout_lines``, by historical frequency.

    The baseline predicts each customer's historical mean. Metrics are averaged only over
    customers with both a predicted and an actual value.
    """
    avg_order_value = total("line_total") / F.count_distinct("invoice")
    actual = holdout_lines.groupBy("customer_id").agg(avg_order_value.alias("actual"))
    metrics = {
        "mean_actual": "actual",
        "mean_predicted": "predicted",
        "mean_abs_error": "abs(predicted - actual)",
        "baseline_abs_error": "abs(monetary_avg - actual)",
    }
    return (
        features.withColumn("predicted", model.expected_order_value())
        .join(actual, "customer_id", "left")
        .withColumn("compared", F.expr("predicted IS NOT NULL AND actual IS NOT NULL"))
        .groupBy(F.expr(f"int(least(frequency, {max_frequency})) AS frequency_group"))
        .agg(
            F.count("*").alias("n_customers"),
            F.count_if("compared").alias("n_compared"),
            *[
                F.expr(f"avg({expr}) FILTER (WHERE compared) AS {name}")
                for name, expr in metrics.items()
            ],
        )
    )


def realised_value(lines: DataFrame, start: datetime, months: int) -> DataFrame:
    """Compute each customer's invoice count and actual CLV over the ``months`` after ``start``.

    Revenue is discounted monthly so that it is comparable with the predicted ``clv_<k>``.
    """
    month_duration = timedelta(weeks=WEEKS_PER_MONTH)
    elapsed_micros = F.timestamp_diff("MICROSECOND", time_literal(start), "invoice_ts")
    month_number = F.ceil(
        elapsed_micros / (month_duration // timedelta(microseconds=1))
    )
    discounted_revenue = F.col("line_total") / F.pow(
        F.lit(1 + MONTHLY_DISCOUNT_RATE), month_number
    )
    return (
        filter_lines_between(lines, start, start + months * month_duration)
        .groupBy("customer_id")
        .agg(
            F.count_distinct("invoice").alias("later_invoices"),
            F.sum(discounted_revenue).alias(f"realised_{months}"),
        )
    )
