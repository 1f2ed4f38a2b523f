"""Scalable exact quantiles.

Spark's exact ``percentile`` collects every distinct value of a group in one task. This module
computes global quantiles by iterative histogram refinement instead: count the values in narrow
bins, keep the bins that contain a target position, and split them until its value is known. Each
pass is an ordinary aggregation over a bounded number of bins, two or three passes suffice for a
billion values, and heavy duplication adds no cost. Grouped quantiles use running totals.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from custlens.operators.ranking import running_totals
from custlens.runtime import create_local_dataframe

# The value range is unknown on the first pass, so it uses log bins, each 0.1% wider than the last.
# The offset keeps the logarithm of the smallest double positive. Later passes use equal-width bins.
_LOGARITHMIC_BIN = (
    "IF(value = 0, 0, floor(signum(value) * 1000 * (ln(abs(value)) + 746)))"
)
_LINEAR_BIN = "floor((value - low) / (high - low) * 4096)"


@dataclass
class OrderStatistics:
    """A column's value count and requested values, keyed by zero-based ascending position."""

    n: int = 0
    values: dict[int, float] = field(default_factory=dict)

    def lower(self, probability: Fraction) -> float | None:
        """Return the value at position ``floor(probability * (n - 1))``."""
        return self.values[math.floor(probability * (self.n - 1))] if self.n else None

    def percentile(self, probability: Fraction) -> float | None:
        """Return the linearly interpolated value at position ``probability * (n - 1)``."""
        if not self.n:
            return None
        position = probability * (self.n - 1)
        lower = self.values[math.floor(position)]
        upper = self.values[math.ceil(position)]
        return lower + float(position % 1) * (upper - lower)

    def edges(self, n_bins: int) -> list[float | None]:
        """Return the inner edges of ``n_bins`` equal-frequency bins."""
        return [self.lower(p) for p in quantile_probabilities(n_bins)[1:-1]]


def quantile_probabilities(n_bins: int) -> list[Fraction]:
    """Return the probabilities that bound ``n_bins`` equal-frequency bins, including 0 and 1."""
    return [Fraction(i, n_bins) for i in range(n_bins + 1)]


def percent(percentage: int) -> Fraction:
    """Convert a percentage to an exact fraction."""
    return Fraction(percentage, 100)


def stack_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Unpivot finite values of ``columns`` to rows of ``by``, ``weight``, ``measure``, ``value``."""
    stack_args = [
        arg for name in columns for arg in (F.lit(name), F.expr(f"double(`{name}`)"))
    ]
    stacked = F.stack(F.lit(len(columns)), *stack_args).alias("measure", "value")
    unpivoted = df.select(*by, F.expr(f"bigint({weight or 1}) AS weight"), stacked)
    return unpivoted.filter("abs(value) < double('Infinity')")


def value_frequencies(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Unpivot with :func:`stack_values` and sum the weights per group, measure and value."""
    stacked = stack_values(df, columns, by, weight)
    return stacked.groupBy(*by, "measure", "value").agg(F.sum("weight").alias("weight"))


def order_statistics(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, OrderStatistics]:
    """Find each column's values bracketing the given quantiles. Scans ``df`` several times."""
    stats = weighted_order_statistics(stack_values(df, columns), probabilities)
    return {column: stats[column] for column in columns}


class _SearchRange(NamedTuple):
    """A value range of one measure that contains unresolved target positions."""

    measure: str
    low: float
    high: float
    first_position: int
    size: int
    positions: list[int]


def weighted_order_statistics(
    values: DataFrame, probabilities: Sequence[Fraction]
) -> dict[str, OrderStatistics]:
    """Compute :func:`order_statistics` from the unpivoted values or frequencies of a few measures.

    Looking up a measure that has no values returns empty statistics.
    """
    stats = defaultdict(OrderStatistics)
    binned = values.selectExpr(
        "measure AS series", f"{_LOGARITHMIC_BIN} AS bin", "value", "weight"
    )
    search_ranges = []
    for row in _collect_candidate_bins(binned, _sql_array(probabilities)):
        stats[row.series].n = row.total
        exact_positions = [p * (row.total - 1) for p in probabilities]
        positions = sorted(
            {*map(math.floor, exact_positions), *map(math.ceil, exact_positions)}
        )
        search_ranges += _resolve_positions(
            stats, row.series, row, row.before, positions
        )
    while search_ranges:
        search_ranges = _refine_search_ranges(values, search_ranges, stats)
    return stats


def _refine_search_ranges(
    values: DataFrame,
    search_ranges: list[_SearchRange],
    stats: dict[str, OrderStatistics],
) -> list[_SearchRange]:
    """Split each range into equal-width bins, update ``stats`` and return unresolved subranges."""
    ranges_df = create_local_dataframe(
        values.sparkSession,
        [(index, r.measure, r.low, r.high) for index, r in enumerate(search_ranges)],
        "series int, measure string, low double, high double",
    )
    # Safe to broadcast: at most two ranges per quantile and measure, regardless of table size.
    binned = (
        values.join(F.broadcast(ranges_df), "measure")
        .filter("value BETWEEN low AND high")
        .selectExpr("series", f"{_LINEAR_BIN} AS bin", "value", "weight")
    )
    probabilities_sql = ", ".join(
        _sql_array([(p - r.first_position) / (r.size - 1) for p in r.positions])
        for r in search_ranges
    )
    subranges = []
    for row in _collect_candidate_bins(binned, f"array({probabilities_sql})[series]"):
        parent = search_ranges[row.series]
        first_position = parent.first_position + row.before
        subranges += _resolve_positions(
            stats, parent.measure, row, first_position, parent.positions
        )
    return subranges


def _collect_candidate_bins(binned: DataFrame, probabilities_sql: str) -> list[Row]:
    """Collect the few bins of each series that lie within two positions of a target quantile."""
    series_window = Window.partitionBy("series")
    return (
        binned.groupBy("series", "bin")
        .agg(
            *map(
                F.expr,
                ["sum(weight) AS size", "min(value) AS low", "max(value) AS high"],
            )
        )
        .withColumns(
            {
                "before": F.sum("size").over(series_window.orderBy("bin"))
                - F.col("size"),
                "total": F.sum("size").over(series_window),
            }
        )
        .filter(
            f"exists({probabilities_sql}, s -> abs(s * (total - 1) - before - size / 2) <= size / 2 + 2)"
        )
        .collect()
    )


def _resolve_positions(
    stats: dict[str, OrderStatistics],
    measure: str,
    row: Row,
    first: int,
    positions: list[int],
) -> list[_SearchRange]:
    """Record positions resolved by a bin's min or max; return a search range for its others."""
    last = first + row.size - 1
    unresolved = []
    for position in positions:
        if position == last:
            stats[measure].values[position] = row.high
        elif position == first or (first < position < last and row.low == row.high):
            stats[measure].values[position] = row.low
        elif first < position < last:
            unresolved.append(position)
    return (
        [_SearchRange(measure, row.low, row.high, first, row.size, unresolved)]
        if unresolved
        else []
    )


def _sql_array(values: Sequence[Fraction | float]) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def grouped_quantiles(
    frequencies: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, Fraction],
    interpolate: bool = True,
) -> DataFrame:
    """Return ``n`` and one column per named quantile for each group of :func:`value_frequencies`.

    If ``interpolate`` is false, the lower of the two bracketing values is used, as for bin edges.
    """
    cumulative = running_totals(frequencies, by, ["value"], weight=F.col("weight"))

    def value_at(position: str) -> str:
        condition = (
            f"running_weight - weight <= {position} AND {position} < running_weight"
        )
        return f"max(IF({condition}, value, NULL))"

    def quantile_sql(probability: Fraction) -> str:
        denominator = probability.denominator
        numerator = f"{probability.numerator} * (total_weight - 1)"
        lower = value_at(f"({numerator}) DIV {denominator}")
        if not interpolate:
            return lower
        upper = value_at(f"({numerator} + {denominator - 1}) DIV {denominator}")
        return f"{lower} + max(({numerator}) % {denominator}) / {denominator} * ({upper} - {lower})"

    return cumulative.groupBy(*by).agg(
        F.max("total_weight").alias("n"),
        *[F.expr(f"{quantile_sql(p)} AS {name}") for name, p in probabilities.items()],
    )
