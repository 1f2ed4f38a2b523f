"""Historical customer lifetime value, and the scaling and tiering shared by all value metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.functions.binning import bin_label, min_max_scale
from custlens.operators.cut_points import find_cut_points
from custlens.operators.quantiles import quantile_probabilities, order_statistics

# Profit margin as a fraction of spend.
DEFAULT_MARGIN = 0.05


def historical_value(
    customers: DataFrame, spend: str, frequency: str, margin: float = DEFAULT_MARGIN
) -> DataFrame:
    """Add historical customer lifetime value (``cltv``) and its four component metrics.

    CLTV is average order value times purchase frequency times profit, divided by the churn rate
    (the fraction of customers with a single purchase). It is computed in the simplified form
    ``margin * spend**2 / n_churned`` so that equal spend gives exactly equal CLTV, and is null if
    no customer churned. Reads ``customers`` twice.
    """
    amount = F.col(spend)
    n_purchases = F.col(frequency)
    n_customers, n_churned = customers.select(
        F.count("*"), F.count_if(n_purchases == 1)
    ).first()
    return customers.withColumns(
        {
            "avg_order_value": F.try_divide(amount, n_purchases),
            "purchase_frequency": F.try_divide(n_purchases, F.lit(n_customers)),
            "profit_margin": amount * margin,
            "customer_value": F.try_divide(amount, F.lit(n_customers)),
            "cltv": F.try_divide(amount * amount * margin, F.lit(n_churned)),
        }
    )


def with_min_max_scaled(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add ``value_col`` min-max scaled to [1, 100] as ``output_col``. Reads ``df`` twice."""
    min_value, max_value = df.select(F.min(value_col), F.max(value_col)).first()
    return df.withColumn(
        output_col, min_max_scale(F.col(value_col), min_value, max_value)
    )


def with_quantile_tiers(
    df: DataFrame,
    value_col: str,
    labels: Sequence[str],
    output_col: str = "tier",
    scaled: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add a tier by exact quantiles of ``value_col``, with ``labels`` from lowest to highest.

    Equal values share a tier, so a very common value can leave a tier empty; ``strict`` raises on
    duplicate bin edges instead. If ``scaled`` is given, a column of that name gets the value
    min-max scaled to [1, 100] without an extra scan. Reads ``df`` several times.
    """
    stats = order_statistics(df, [value_col], quantile_probabilities(len(labels)))[
        value_col
    ]
    edges = stats.edges(len(labels))
    if strict and len(set(edges)) < len(edges):
        raise ValueError(
            f"{value_col} has too few different values for {len(labels)} tiers: {edges}"
        )
    if scaled is not None:
        bounds = stats.lower(Fraction(0)), stats.lower(Fraction(1))
        df = df.withColumn(scaled, min_max_scale(F.col(value_col), *bounds))
    return df.withColumn(output_col, bin_label(F.col(value_col), edges, labels))


def flag_top_fraction(
    df: DataFrame,
    value_col: str,
    key_col: str,
    fraction: float = 0.2,
    output_col: str = "top_flag",
) -> DataFrame:
    """Flag exactly the top ``floor(fraction * n)`` rows with 1, breaking ties by ascending key.

    Only the cutoff row is located, which avoids a global sort. ``key_col`` must hold unique
    integers. Rows with a missing value are neither counted nor flagged. Reads ``df`` several times.
    """
    n = df.dropna(subset=value_col).count()
    if not (n_top := math.floor(Fraction(str(fraction)) * n)):
        return df.withColumn(output_col, F.lit(0))
    probability = Fraction(n - n_top, max(n - 1, 1))
    cutoff = order_statistics(df, [value_col], [probability])[value_col].lower(
        probability
    )
    is_above = F.col(value_col) > cutoff
    is_tied = F.col(value_col) == cutoff
    n_above, n_tied = df.select(F.count_if(is_above), F.count_if(is_tied)).first()
    if n_above + n_tied > n_top:
        ((_, cutoff_key),) = find_cut_points(
            df.filter(is_tied), value_col, key_col, [f"{n_top - n_above}L"]
        )[0]
        is_tied &= F.col(key_col) <= cutoff_key
    return df.withColumn(output_col, F.when(is_above | is_tied, 1).otherwise(0))
