"""Data profiling, summary statistics and aggregations for common charts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from custlens.functions.money import DECIMALS
from custlens.operators.joins import lookup_join
from custlens.operators.quantiles import (
    grouped_quantiles,
    percent,
    stack_values,
    value_frequencies,
    weighted_order_statistics,
)
from custlens.operators.ranking import with_group_rank
from custlens.runtime import create_local_dataframe, materialize

PROFILE_PERCENTILES = {"p0": 0, "p05": 5, "p50": 50, "p95": 95, "p99": 99, "p100": 100}
DESCRIBE_PERCENTILES = (5, 10, 25, 50, 75, 90, 95, 99)
WHISKER_IQR_MULTIPLIER = 1.5
Z_SCORE_95 = 1.96

QUARTILE_COLUMNS = ("q1", "median", "q3")
WHISKER_COLUMNS = ("whisker_low", "whisker_high", "n_outliers")

_FLAGS_PER_MASK = 16


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, total row count and null count."""
    count_exprs = [
        f"count(`{name}`) AS _{index}" for index, name in enumerate(df.columns)
    ]
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            "n_rows",
            F.expr(f"n_rows - _{index} AS n_null"),
        )
        for index, (name, data_type) in enumerate(df.dtypes)
    ]
    return df.selectExpr("count(*) AS n_rows", *count_exprs).select(
        F.inline(F.array(*structs))
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Compute :func:`null_counts` plus six exact percentiles per numeric column in one scan."""
    masks = null_bitmasks(df)
    frequencies = value_frequencies(
        df.withColumns(masks), [*numeric_columns(df), *masks]
    )
    return profile_from_frequencies(df, materialize(frequencies))


def null_bitmasks(df: DataFrame) -> dict[str, Column]:
    """Pack each row's null flags into bitmasks that can be counted with the numeric columns."""
    return {
        f"_nulls_{index}": F.expr(
            " + ".join(
                f"shiftleft(int(`{name}` IS NULL), {bit})"
                for bit, name in enumerate(names)
            )
        )
        for index, names in enumerate(batched(df.columns, _FLAGS_PER_MASK))
    }


def profile_from_frequencies(df: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Profile ``df`` from its numeric and :func:`null_bitmasks` frequencies without scanning it."""
    null_count_exprs = [
        f"sum(IF(measure = '_nulls_{index}', weight * getbit(int(value), {bit}), 0))"
        for index, bit in (divmod(i, _FLAGS_PER_MASK) for i in range(len(df.columns)))
    ]
    counts = frequencies.selectExpr(
        "sum(IF(measure = '_nulls_0', weight, 0))", *null_count_exprs
    ).first()
    n_rows, *n_nulls = (count or 0 for count in counts)

    probabilities = [percent(p) for p in PROFILE_PERCENTILES.values()]
    numeric_frequencies = frequencies.filter(F.col("measure").isin(numeric_columns(df)))
    stats = weighted_order_statistics(numeric_frequencies, probabilities)
    return create_local_dataframe(
        df.sparkSession,
        [
            (
                name,
                data_type,
                n_rows,
                n_null,
                *map(stats[name].percentile, probabilities),
            )
            for (name, data_type), n_null in zip(df.dtypes, n_nulls)
        ],
        f"""column_name string, data_type string, n_rows bigint, n_null bigint,
            {_double_columns_ddl(PROFILE_PERCENTILES)}""",
    )


def describe_numeric(
    df: DataFrame, percentiles: Sequence[int] = DESCRIBE_PERCENTILES
) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact percentiles per numeric column."""
    columns = numeric_columns(df)
    percentile_columns = {
        "min_value": 0,
        **{f"p{p:02}": p for p in percentiles},
        "max_value": 100,
    }
    probabilities = [percent(p) for p in (50, *percentile_columns.values())]
    frequencies = materialize(value_frequencies(df, columns))
    stats = weighted_order_statistics(frequencies, probabilities)
    column_stats = create_local_dataframe(
        df.sparkSession,
        [
            (name, stats[name].n, *map(stats[name].percentile, probabilities))
            for name in columns
        ],
        f"measure string, n bigint, centre double, {_double_columns_ddl(percentile_columns)}",
    )
    # Compute moments about the median to avoid catastrophic cancellation on large, close values.
    moments = (
        frequencies.join(F.broadcast(column_stats), "measure")
        .groupBy("measure")
        .agg(
            F.expr("sum(weight * (value - centre)) AS offsets"),
            F.expr("sum(weight * pow(value - centre, 2)) AS squares"),
        )
    )
    return column_stats.join(moments, "measure", "left").selectExpr(
        "measure AS column_name",
        "n",
        "centre + try_divide(offsets, n) AS mean",
        "sqrt(try_divide(squares - try_divide(offsets * offsets, n), n - 1)) AS std",
        *percentile_columns,
    )


def _double_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


def value_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count rows (``n``) per ``attribute`` and non-null ``value``, ranked by count in ``place``."""
    string_values = df.selectExpr(
        f"CAST({weight or 1} AS BIGINT) AS _weight",
        *[f"CAST(`{name}` AS STRING) AS `{name}`" for name in columns],
    )
    counts = (
        string_values.unpivot("_weight", list(columns), "attribute", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("attribute", "value")
        .agg(F.sum("_weight").alias("n"))
    )
    return with_group_rank(
        counts, ["attribute"], [F.desc("n"), F.asc("value")], "place"
    )


def histogram(
    df: DataFrame,
    column: str,
    bin_counts: Sequence[int] = (10,),
    decimals: int | None = None,
) -> DataFrame:
    """Count rows (``n``) in equal-width bins from the column's min to max, for each bin count.

    Bins include their lower edge, and the last bin also includes its upper edge. Empty bins are
    returned. If all values are equal, the range is extended by 0.5 on each side. If ``decimals`` is
    set, values and edges are rounded to that precision before comparison. Scans ``df`` twice.
    """
    values = stack_values(df, [column]).select("value")
    low, high = values.select(F.min("value"), F.max("value")).first()
    bin_schema = "n_bins int, bin int, bin_low double, bin_high double"
    if low is None:
        return create_local_dataframe(df.sparkSession, [], f"{bin_schema}, n bigint")
    if low == high:
        low, high = low - 0.5, high + 0.5

    def bin_edge(index: int, n_bins: int) -> float:
        return high if index == n_bins else low + (high - low) * index / n_bins

    bins = create_local_dataframe(
        df.sparkSession,
        [
            (n, i + 1, bin_edge(i, n), bin_edge(i + 1, n))
            for n in bin_counts
            for i in range(n)
        ],
        bin_schema,
    )

    def maybe_round(value: Column) -> Column:
        return value if decimals is None else F.round(value, decimals)

    def assign_bin(n_bins: int) -> Column:
        edges = F.array(
            *[maybe_round(F.lit(bin_edge(i, n_bins))) for i in range(n_bins)]
        )
        bin_number = F.size(
            F.filter(edges, lambda lower_edge: lower_edge <= F.col("value"))
        )
        return F.struct(F.lit(n_bins).alias("n_bins"), bin_number.alias("bin"))

    counts = (
        values.select(maybe_round(F.col("value")).alias("value"))
        .select(F.inline(F.array(*map(assign_bin, bin_counts))))
        .groupBy("n_bins", "bin")
        .agg(F.count("*").alias("n"))
    )
    return bins.join(counts, ["n_bins", "bin"], "left").fillna({"n": 0})


def mean_intervals(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each group's mean and normal-approximation 95% confidence interval per measure."""
    return _with_confidence_interval(
        stack_values(df.dropna(subset=list(by)), columns, by)
        .groupBy(*by, "measure")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
        )
    )


def _with_confidence_interval(means: DataFrame) -> DataFrame:
    margin = F.col("std") * Z_SCORE_95 / F.sqrt("n")
    return means.withColumns(
        {"ci_low": F.col("mean") - margin, "ci_high": F.col("mean") + margin}
    )


def exact_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return Tukey's fences: 1.5 interquartile ranges below ``q1`` and above ``q3``."""
    margin = (q3 - q1) * WHISKER_IQR_MULTIPLIER
    return q1 - margin, q3 + margin


def tolerant_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return Tukey's fences with a floating-point tolerance so boundary values are not outliers."""
    (low, high), tolerance = exact_fences(q1, q3), (F.abs(q1) + F.abs(q3)) * 1e-14
    return low - tolerance, high + tolerance


def rounded_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return Tukey's fences rounded to monetary precision, matching the outlier limits."""
    low, high = exact_fences(q1, q3)
    return F.round(low, DECIMALS), F.round(high, DECIMALS)


def box_stats(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the subset of :func:`distribution_stats` needed for a box plot."""
    stats = distribution_stats(df, by, columns, weight)
    return stats.select(*by, "measure", "n", *QUARTILE_COLUMNS, *WHISKER_COLUMNS)


def distribution_stats(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    weight: str | None = None,
    fences: Callable[[Column, Column], tuple[Column, Column]] = tolerant_fences,
) -> DataFrame:
    """Compute summary statistics for each group and ``measure``.

    Returns the mean and its confidence interval, min, max, exact quartiles and whiskers. Whiskers
    are the most extreme values within the ``fences``; values outside them are outliers.
    ``weight`` optionally names a column of frequency weights.
    """
    keys = [*by, "measure"]
    frequencies = materialize(
        value_frequencies(df.dropna(subset=list(by)), columns, by, weight)
    )
    probabilities = {
        name: Fraction(i, 4) for i, name in enumerate(QUARTILE_COLUMNS, start=1)
    }
    bounds = dict(zip(["_low", "_high"], fences(F.col("q1"), F.col("q3"))))
    quartiles = materialize(
        grouped_quantiles(frequencies, keys, probabilities).withColumns(bounds)
    )
    is_inlier = F.expr("value BETWEEN _low AND _high")
    # Compute moments about the median to avoid catastrophic cancellation on large, close values.
    sum_dev = "sum(weight * (value - median))"
    sum_sq_dev = "sum(weight * pow(value - median, 2))"
    return _with_confidence_interval(
        lookup_join(frequencies, quartiles, keys)
        .groupBy(*keys, "n", *QUARTILE_COLUMNS)
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("weight"))).alias("n_outliers"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.expr(f"median + {sum_dev} / n AS mean"),
            F.expr(
                f"sqrt(try_divide({sum_sq_dev} - {sum_dev} * {sum_dev} / n, n - 1)) AS std"
            ),
        )
    )


def with_overall_groups(df: DataFrame, *dimensions: str) -> DataFrame:
    """Duplicate each row with ``all`` substituted for every subset of dimensions, as in a cube."""
    for dimension in dimensions:
        df = df.withColumn(
            dimension, F.expr(f"explode(array(string({dimension}), 'all'))")
        )
    return df
