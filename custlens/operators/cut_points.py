"""Histogram-based selection of rows at exact ranks, without a global sort.

Rows are ordered by a value and then by a unique integer key. As in the quantiles module, bounded
histograms are refined iteratively, but here on integer keys, which could lose precision as doubles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from custlens.runtime import create_local_dataframe

CutPoint = tuple[Any, int]

# First-pass bin widths grow by 0.1% per bin. Later passes split a range into about 2**12 bins.
_LOGARITHMIC_BIN = "floor(signum(key) * 1000 * ln(1 + abs(double(key))))"
_BITS_PER_PASS = 12


def find_cut_points(
    df: DataFrame,
    value_col: str,
    key_col: str,
    ranks: Sequence[str],
    by: str | None = None,
) -> dict[Any, list[CutPoint]]:
    """Return the ``(value, key)`` pairs at ``ranks``, keyed by ``by`` group (0 if ungrouped).

    Ranks are 1-based SQL expressions in which ``n`` is the group size. The group and value columns
    must have low cardinality, e.g. months or purchase counts. Scans ``df`` multiple times.
    """
    rows = df.selectExpr(
        f"{by or 0} AS series", f"{value_col} AS value", f"bigint({key_col}) AS key"
    )
    dtypes = dict(rows.dtypes)
    search_schema = f"""series {dtypes["series"]}, value {dtypes["value"]}, number int, rank bigint,
        first bigint, last bigint, shift int"""
    target_ranks = F.expr(f"posexplode(array({', '.join(ranks)}))").alias(
        "number", "rank"
    )
    bins = _build_histogram(rows, ["series"], F.expr(_LOGARITHMIC_BIN))
    bins_with_total = bins.withColumn(
        "n", F.sum("size").over(Window.partitionBy("series"))
    )
    rank_bins = _collect_rank_bins(bins_with_total.select("*", target_ranks))
    resolved = {}
    while True:
        searches = []
        for series, rank_index, value, rank, size, low, high in rank_bins:
            if rank in (1, size) or low == high:
                resolved[rank_index, series] = value, (low if rank == 1 else high)
            else:
                shift = max((high - low).bit_length() - _BITS_PER_PASS, 0)
                searches.append((series, value, rank_index, rank, low, high, shift))
        if not searches:
            break
        # Safe to broadcast: there is at most one search range per group and rank.
        ranges = F.broadcast(
            create_local_dataframe(df.sparkSession, searches, search_schema)
        )
        candidates = rows.join(ranges, ["series", "value"]).filter(
            "key BETWEEN first AND last"
        )
        refined_bin = F.expr("shiftright(key, shift)")
        rank_bins = _collect_rank_bins(
            _build_histogram(candidates, ["series", "number", "rank"], refined_bin)
        )

    cut_points = defaultdict(list)
    for (_, series), cut_point in sorted(resolved.items()):
        cut_points[series].append(cut_point)
    return cut_points


def _build_histogram(
    rows: DataFrame, group_cols: Sequence[str], key_bin: Column
) -> DataFrame:
    """Count rows per group, value and bin, with the cumulative count of preceding bins in ``before``."""
    bin_counts = rows.groupBy(*group_cols, "value", key_bin.alias("bin")).agg(
        F.count("*").alias("size"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    window = Window.partitionBy(*group_cols).orderBy("value", "bin")
    return bin_counts.withColumn("before", F.sum("size").over(window) - F.col("size"))


def _collect_rank_bins(bins: DataFrame) -> list[Row]:
    """Collect the bin containing each target rank, with the rank made relative to that bin."""
    matching_bins = bins.filter("rank - before BETWEEN 1 AND size")
    columns = ("series", "number", "value", "rank - before", "size", "low", "high")
    return matching_bins.selectExpr(*columns).collect()
