"""Monetary arithmetic that is exact to eight decimal places.

Floating-point sums depend on summation order, and therefore on partitioning. The error is enough
to put two customers with equal totals in different tiers, so amounts are summed exactly instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 8
MONEY_TYPE = f"decimal(28,{DECIMALS})"


def rounded_product(left_col: str, right_col: str) -> Column:
    """Multiply two columns and round to eight decimal places, half away from zero.

    Uses floating-point arithmetic because the built-in ``round`` allocates a decimal per row.
    Magnitudes of 9e7 or more are not rounded, as a double has no precision past eight places there.
    """
    product = f"(`{left_col}` * `{right_col}`)"
    scaled_product = f"CAST({product} * 1e8 + signum({product}) * 0.5 AS BIGINT)"
    return F.expr(f"IF(abs({product}) < 9e7, {scaled_product} / 1e8, {product})")


def _sum_parts_sql(amount_col: str) -> tuple[str, str]:
    """Build SQL for a column's exact sum, as whole units and a remainder in multiples of 1e-8.

    Each amount is split into whole units, multiples of 1e-4 and multiples of 1e-8. These integer
    parts sum exactly for up to 9e15 units and 1e15 rows, and twice as fast as decimals.
    """
    units = f"rint(`{amount_col}`)"
    scaled_fraction = f"bigint(rint((`{amount_col}` - {units}) * 1e8))"
    high_sum = f"sum({scaled_fraction} DIV 10000)"
    low_sum = f"sum({scaled_fraction} % 10000)"
    return (
        f"(sum({units}) + {high_sum} DIV 10000 + {low_sum} DIV 100000000)",
        f"({high_sum} % 10000 * 10000 + {low_sum} % 100000000)",
    )


def exact_sum(amount_col: str) -> Column:
    """Return the exact decimal sum of a double column, or null if it has no non-null values."""
    units, scaled_fraction = _sum_parts_sql(amount_col)
    return F.expr(
        f"CAST(CAST({units} AS DECIMAL(20, 0)) + {scaled_fraction} * 0.00000001 AS {MONEY_TYPE})"
    )


def total(amount_col: str) -> Column:
    """Return the double nearest to a column's exact sum, or 0 if it has no non-null values."""
    units, scaled_fraction = _sum_parts_sql(amount_col)
    return F.expr(f"""IF(abs({units}) < 9e7, ({units} * 1e8 + {scaled_fraction}) / 1e8,
               coalesce({units} + {scaled_fraction} / 1e8, 0))""")


def exact_mean(exact_total: Column, count: Column) -> Column:
    """Divide a decimal total by a count so that equal fractions give the same double."""
    return F.try_divide(exact_total.cast(MONEY_TYPE), count).cast("double")


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Otherwise NaN compares greater than 0 and propagates through sums."""
    return F.expr(f"nanvl(`{column}`, NULL)")
