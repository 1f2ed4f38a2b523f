"""DuckDB SQL fragments shared across queries."""

AS_OF = "TIMESTAMP '2011-12-11'"

IS_COMPLETE = """invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND invoice_ts IS NOT NULL AND price IS NOT NULL
    AND customer_id IS NOT NULL AND country IS NOT NULL"""
NOT_CANCELLED = "NOT coalesce(contains(invoice, 'C'), false)"
AMOUNT = "round(quantity::DECIMAL(19, 8) * price::DECIMAL(19, 8), 8)"


def _filtered_lines(condition: str) -> str:
    return f"(SELECT *, {AMOUNT} AS amount FROM invoice_lines WHERE {condition})"


MINIMAL_LINES = _filtered_lines(f"{IS_COMPLETE} AND {NOT_CANCELLED}")
VALID_LINES = _filtered_lines(f"{IS_COMPLETE} AND {NOT_CANCELLED} AND quantity > 0")
KEYED_LINES = _filtered_lines(
    f"customer_id IS NOT NULL AND {NOT_CANCELLED} AND quantity > 0"
)


def _capped_column(column: str) -> str:
    p01 = f"quantile_cont({column}, 0.01)"
    p99 = f"quantile_cont({column}, 0.99)"
    upper_limit = f"SELECT round({p99} + 1.5 * ({p99} - {p01}), 8) FROM {VALID_LINES}"
    return f"least({column}, ({upper_limit})) AS {column}"


CAPPED_LINES = f"""(
    SELECT * REPLACE ({AMOUNT} AS amount)
    FROM (SELECT * REPLACE ({_capped_column("quantity")}, {_capped_column("price")}) FROM {VALID_LINES})
)"""


def days(start: str, end: str) -> str:
    """Return SQL for the number of full 24-hour periods between two timestamps."""
    return f"date_sub('day', {start}, {end})"


def month(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the first day of its month."""
    return f"date_trunc('month', {timestamp})::DATE"


def quantile_bin(column: str, n_bins: int, partition_by: str = "") -> str:
    """Return SQL for a value's quantile bin: 1 plus the number of bin edges below it.

    Edges are compared with the value by their position in sort order.
    """
    n_smaller = f"rank() OVER ({partition_by} ORDER BY {column}) - 1"
    last_index = f"(count(*) OVER ({partition_by}) - 1)"
    n_edges_below = " + ".join(
        f"({j} * {last_index} // {n_bins} < {n_smaller})::INT" for j in range(1, n_bins)
    )
    return f"(1 + {n_edges_below})"


def tier(column: str, labels: str) -> str:
    """Return SQL for a value's quantile tier; ``labels`` has one letter per tier, lowest first."""
    return f"CASE WHEN {column} IS NOT NULL THEN '{labels}'[{quantile_bin(column, len(labels))}] END"


def min_max_scaled(column: str) -> str:
    """Return SQL that min-max scales a column to the range [1, 100] over all rows."""
    min_value = f"min({column}) OVER ()"
    max_value = f"max({column}) OVER ()"
    return f"""CASE WHEN {min_value} = {max_value} THEN 1
                    ELSE 1 + 99 * ({column} - {min_value}) / ({max_value} - {min_value}) END"""


def histogram(subquery: str, bin_counts: str) -> str:
    """Return SQL that counts customers in equal-width bins of ``x``, for each of ``bin_counts``."""
    return f"""
WITH customers AS {subquery},
span AS (
    SELECT IF(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS low, max(x) + pad AS high,
           unnest({bin_counts}) AS n_bins
    FROM customers HAVING count(*) > 0
),
bins AS (
    SELECT n_bins, bin::INT AS bin, low + (high - low) * (bin - 1) / n_bins AS bin_low,
           low + (high - low) * bin / n_bins AS bin_high
    FROM (SELECT *, unnest(range(1, n_bins + 1)) AS bin FROM span)
)
SELECT bins.*, count(x) AS n_customers
FROM bins LEFT JOIN customers ON x >= bin_low AND (x < bin_high OR bin = n_bins) GROUP BY ALL
"""


def mean_intervals(subquery: str, key: str) -> str:
    """Return SQL for the mean and 95% confidence interval of ``x`` per ``key`` and ``measure``."""
    return f"""
SELECT {key}, measure, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std,
       mean - 1.96 * std / sqrt(n) AS ci_low, mean + 1.96 * std / sqrt(n) AS ci_high
FROM {subquery} WHERE {key} IS NOT NULL AND x IS NOT NULL GROUP BY {key}, measure
"""


def unpivot_measures(query: str, keys: str, *measures: str) -> str:
    """Return a subquery that unpivots to ``keys``, ``measure`` and value ``x`` (8 decimals)."""
    return f"""(
    SELECT {keys}, unnest({list(measures)}) AS measure,
           unnest([{", ".join(measures)}])::DECIMAL(28, 8) AS x
    FROM ({query})
)"""


def box_stats(subquery: str, keys: str) -> str:
    """Return SQL for box plot statistics of the decimal column ``x``, grouped by ``keys``."""
    return f"""
WITH measured AS (SELECT * REPLACE (x::DECIMAL(30, 12) AS x) FROM {subquery} WHERE x NOT NULL),
quartiles AS (
    SELECT {keys}, quantile_cont(x, 0.25) AS a, quantile_cont(x, 0.5) AS b,
           quantile_cont(x, 0.75) AS c
    FROM measured GROUP BY ALL
),
fenced AS (
    SELECT *, x BETWEEN a - 1.5 * (c - a) AND c + 1.5 * (c - a) AS inside
    FROM measured JOIN quartiles USING ({keys})
)
SELECT {keys}, count(*) AS n, a::DOUBLE AS q1, b::DOUBLE AS median, c::DOUBLE AS q3,
       (min(x) FILTER (inside))::DOUBLE AS whisker_low,
       (max(x) FILTER (inside))::DOUBLE AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY {keys}, a, b, c
"""


def distribution_stats(subquery: str, keys: str, fence_template: str = "{}") -> str:
    """Return SQL for summary and box plot statistics of ``x``, grouped by ``keys``.

    ``fence_template`` is a format string applied to both IQR fences, e.g. to round them.
    """
    lower = fence_template.format("q1 - 1.5 * (q3 - q1)")
    upper = fence_template.format("q3 + 1.5 * (q3 - q1)")
    return f"""
SELECT {keys}, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std,
       mean - 1.96 * std / sqrt(n) AS ci_low, mean + 1.96 * std / sqrt(n) AS ci_high,
       min(x) AS min_value, q1, median, q3, max(x) AS max_value,
       min(x) FILTER (x >= {lower}) AS whisker_low, max(x) FILTER (x <= {upper}) AS whisker_high,
       count(*) FILTER (x NOT BETWEEN {lower} AND {upper}) AS n_outliers
FROM (
    SELECT *, quantile_cont(x, 0.25) OVER own AS q1, quantile_cont(x, 0.5) OVER own AS median,
           quantile_cont(x, 0.75) OVER own AS q3
    FROM {subquery} WHERE x IS NOT NULL WINDOW own AS (PARTITION BY {keys})
) GROUP BY {keys}, q1, median, q3
"""
