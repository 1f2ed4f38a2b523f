"""Invoice line filtering and outlier capping for quantities and prices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.functions.money import DECIMALS, nan_to_null, rounded_product, total
from custlens.operators.quantiles import (
    percent,
    value_frequencies,
    weighted_order_statistics,
)
from custlens.runtime import materialize
from custlens.schemas import INVOICE_LINES, require_schema

CANCELLATION_PREFIX = "C"
CAPPED_COLUMNS = ("quantity", "price")

# A value is an outlier if it is more than 1.5 * (p99 - p01) below the 1st percentile or above
# the 99th percentile.
LOW_SHARE, HIGH_SHARE = percent(1), percent(99)
OUTLIER_RANGE_MULTIPLIER = 1.5


@dataclass(frozen=True)
class CleaningRecipe:
    """Configuration for filtering invoice lines and optionally capping outliers."""

    required: tuple[str, ...] = ()
    drop_cancelled: bool = False
    drop_nonpositive: bool = False
    cap: bool = False

    def tests(self) -> dict[str, str]:
        """Return the SQL validation predicates in evaluation order, keyed by failure status."""
        not_null_checks = [f"{name} IS NOT NULL" for name in self.required]
        not_null_checks += [
            f"NOT isnan({name})" for name in CAPPED_COLUMNS if name in self.required
        ]
        not_cancelled = (
            f"(invoice IS NULL OR NOT contains(invoice, '{CANCELLATION_PREFIX}'))"
        )
        positive_quantity = "quantity > 0 AND NOT isnan(quantity)"
        return {
            "incomplete": " AND ".join(not_null_checks) or "true",
            "cancelled": not_cancelled if self.drop_cancelled else "true",
            "nonpositive": positive_quantity if self.drop_nonpositive else "true",
        }

    def accepts(self) -> Column:
        """Return a predicate combining all checks, suitable for Parquet predicate pushdown."""
        return F.expr(" AND ".join(self.tests().values()))

    def status(self) -> Column:
        """Return the status of the first failed check, or ``ok`` if all checks pass."""
        cases = (
            f"WHEN ({predicate}) IS NOT TRUE THEN '{name}'"
            for name, predicate in self.tests().items()
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE 'ok' END")


_ALL_COLUMNS = tuple(INVOICE_LINES.names)

RAW = CleaningRecipe()
COMPLETE = CleaningRecipe(_ALL_COLUMNS)
MINIMAL = CleaningRecipe(_ALL_COLUMNS, drop_cancelled=True)
BASIC = CleaningRecipe(_ALL_COLUMNS, drop_cancelled=True, drop_nonpositive=True)
KEYED = CleaningRecipe(("customer_id",), drop_cancelled=True, drop_nonpositive=True)
CAPPED = CleaningRecipe(
    _ALL_COLUMNS, drop_cancelled=True, drop_nonpositive=True, cap=True
)

RECIPES = {
    "raw": RAW,
    "minimal": MINIMAL,
    "basic": BASIC,
    "keyed": KEYED,
    "capped": CAPPED,
}


class OutlierLimits(NamedTuple):
    """Percentiles and outlier limits for a column. All fields are None if it has no values."""

    p01: float | None = None
    p99: float | None = None
    low_limit: float | None = None
    up_limit: float | None = None


def clean_lines(
    lines: DataFrame,
    recipe: CleaningRecipe = CAPPED,
    limits: Mapping[str, OutlierLimits] | None = None,
) -> DataFrame:
    """Filter lines according to ``recipe``, optionally cap outliers, and add ``line_total``.

    Duplicates and non-positive prices are retained, and NaN is treated as null. If ``limits`` is
    omitted, caps are computed from the filtered lines, which costs one extra scan.
    """
    valid_lines = _replace_nan_with_null(
        require_schema(lines, INVOICE_LINES).filter(recipe.accepts())
    )
    if recipe.cap:
        valid_lines = apply_caps(
            valid_lines, limits or outlier_limits(valid_lines, CAPPED_COLUMNS)
        )
    return with_line_total(valid_lines)


def with_line_total(lines: DataFrame) -> DataFrame:
    """Add ``line_total``, the rounded product of quantity and price."""
    return lines.withColumn("line_total", rounded_product("quantity", "price"))


def with_status(lines: DataFrame, recipe: CleaningRecipe = BASIC) -> DataFrame:
    """Add ``status`` to every line and an uncapped ``line_total`` to ``ok`` lines, without filtering."""
    labelled = require_schema(lines, INVOICE_LINES).withColumn(
        "status", recipe.status()
    )
    line_total = F.when(F.col("status") == "ok", rounded_product("quantity", "price"))
    return labelled.withColumn("line_total", line_total)


def _replace_nan_with_null(lines: DataFrame) -> DataFrame:
    return lines.withColumns({name: nan_to_null(name) for name in CAPPED_COLUMNS})


def outlier_limits(df: DataFrame, columns: Sequence[str]) -> dict[str, OutlierLimits]:
    """Compute exact outlier limits for multiple columns in a single scan."""
    return limits_from_frequencies(materialize(value_frequencies(df, columns)), columns)


def limits_from_frequencies(
    frequencies: DataFrame, columns: Sequence[str]
) -> dict[str, OutlierLimits]:
    """Compute exact outlier limits from value counts. Scans ``frequencies`` multiple times."""
    limits = dict.fromkeys(columns, OutlierLimits())
    for name, statistics in weighted_order_statistics(
        frequencies, [LOW_SHARE, HIGH_SHARE]
    ).items():
        low = statistics.percentile(LOW_SHARE)
        high = statistics.percentile(HIGH_SHARE)
        margin = OUTLIER_RANGE_MULTIPLIER * (high - low)
        bounds = round(low - margin, DECIMALS), round(high + margin, DECIMALS)
        limits[name] = OutlierLimits(low, high, *bounds)
    return limits


def cap_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cap each column at its upper outlier limit. Low outliers and nulls are unchanged."""
    return apply_caps(df, outlier_limits(df, columns))


def apply_caps(df: DataFrame, limits: Mapping[str, OutlierLimits]) -> DataFrame:
    """Cap columns as in :func:`cap_outliers`, using precomputed limits."""
    return df.withColumns({name: _cap_column(name, limits[name]) for name in limits})


def _cap_column(column: str, limits: OutlierLimits) -> Column:
    upper_limit = F.lit(limits.up_limit)
    return F.when(F.col(column) > upper_limit, upper_limit).otherwise(F.col(column))


def outlier_report(df: DataFrame, columns: Sequence[str] = CAPPED_COLUMNS) -> DataFrame:
    """Return one row per column with its exact limits and counts of values strictly outside them."""
    frequencies = materialize(value_frequencies(df, columns))

    def build_report_row(name: str, limits: OutlierLimits) -> Column:
        def count_where(condition: Column) -> Column:
            matching_weight = F.when(
                (F.col("measure") == name) & condition, F.col("weight")
            )
            return F.coalesce(F.sum(matching_weight), F.lit(0))

        return F.struct(
            F.lit(name).alias("column_name"),
            count_where(F.lit(True)).alias("n"),
            *[
                F.lit(value).cast("double").alias(key)
                for key, value in limits._asdict().items()
            ],
            count_where(F.col("value") < F.lit(limits.low_limit)).alias("n_below"),
            count_where(F.col("value") > F.lit(limits.up_limit)).alias("n_above"),
        )

    rows = [
        build_report_row(*entry)
        for entry in limits_from_frequencies(frequencies, columns).items()
    ]
    return frequencies.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def approximate_outlier_limits(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0002
) -> DataFrame:
    """Estimate outlier limits with fixed-size quantile sketches, in one scan with no row shuffle.

    ``rank_error`` is the maximum rank error of each percentile, as a fraction of the row count.
    """
    quantiles = f"array({float(LOW_SHARE)}, {float(HIGH_SHARE)})"
    sketches = ", ".join(
        f"""struct('{name}' AS column_name, count(`{name}`) AS n,
                   approx_percentile(double(`{name}`), {quantiles}, {round(1 / rank_error)}) AS p)"""
        for name in columns
    )
    return (
        df.selectExpr(f"array({sketches}) AS rows")
        .selectExpr("inline(rows)")
        .selectExpr(
            "column_name",
            "n",
            "p[0] AS p01",
            "p[1] AS p99",
            f"p[0] - {OUTLIER_RANGE_MULTIPLIER} * (p[1] - p[0]) AS low_limit",
            f"p[1] + {OUTLIER_RANGE_MULTIPLIER} * (p[1] - p[0]) AS up_limit",
        )
    )


def audit_recipes(
    lines: DataFrame, recipes: Mapping[str, CleaningRecipe] = RECIPES
) -> DataFrame:
    """Return one row per recipe with dropped line counts by reason, and retained customers and revenue.

    All recipes are evaluated in the same scan, using columns suffixed with the recipe index.
    """
    audited_lines = _replace_nan_with_null(require_schema(lines, INVOICE_LINES))
    customer_aggs, recipe_aggs = [], []
    for i, (name, recipe) in enumerate(recipes.items()):
        audited_lines = _with_audit_columns(audited_lines, recipe, i)
        conditions = {
            "n_missing": f"status_{i} = 'incomplete'",
            "n_cancelled": f"status_{i} = 'cancelled'",
            "n_nonpositive": f"status_{i} = 'nonpositive'",
            "n_kept": f"status_{i} = 'ok'",
            "n_capped": f"status_{i} = 'ok' AND lowered_{i}",
        }
        customer_aggs += [
            F.expr(f"count_if({predicate}) AS {metric}_{i}")
            for metric, predicate in conditions.items()
        ]
        customer_aggs.append(total(f"revenue_{i}").alias(f"revenue_{i}"))
        recipe_aggs.append(
            F.struct(
                F.lit(name).alias("recipe"),
                *[
                    F.expr(f"coalesce(sum({metric}_{i}), 0) AS {metric}")
                    for metric in conditions
                ],
                F.expr(
                    f"count_if(n_kept_{i} > 0 AND customer_id IS NOT NULL) AS n_customers"
                ),
                total(f"revenue_{i}").alias("revenue"),
            )
        )
    customers = audited_lines.groupBy("customer_id").agg(*customer_aggs)
    return customers.agg(F.array(*recipe_aggs).alias("rows")).select(F.inline("rows"))


def _with_audit_columns(
    lines: DataFrame, recipe: CleaningRecipe, suffix: int
) -> DataFrame:
    """Add each line's status, capped flag and retained revenue under ``recipe``."""
    limits = dict.fromkeys(CAPPED_COLUMNS, OutlierLimits())
    if recipe.cap:
        limits = outlier_limits(lines.filter(recipe.accepts()), CAPPED_COLUMNS)
    capped_columns = {
        f"capped_{name}": _cap_column(name, limits[name]) for name in CAPPED_COLUMNS
    }
    audit_columns = {
        f"status_{suffix}": recipe.status(),
        f"lowered_{suffix}": F.expr(
            "capped_quantity < quantity OR capped_price < price"
        ),
        f"revenue_{suffix}": F.when(recipe.accepts(), rounded_product(*capped_columns)),
    }
    return (
        lines.withColumns(capped_columns)
        .withColumns(audit_columns)
        .drop(*capped_columns)
    )
