"""Clean, cap and profile invoice lines using statistics from a single shared scan."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.operators.cleaning import (
    BASIC,
    CAPPED,
    CAPPED_COLUMNS,
    clean_lines,
    limits_from_frequencies,
    apply_caps,
    with_line_total,
)
from custlens.operators.profiling import (
    QUARTILE_COLUMNS,
    WHISKER_COLUMNS,
    null_bitmasks,
    numeric_columns,
    profile_from_frequencies,
    rounded_fences,
    distribution_stats,
)
from custlens.operators.quantiles import stack_values, value_frequencies
from custlens.runtime import create_local_dataframe, materialize
from custlens.schemas import INVOICE_LINES, require_schema


class LineStatistics:
    """Frequency counts of the raw lines, used to compute outlier caps and both profiles.

    Lines are grouped by whether they pass the cleaning filter, with grouping sets for quantity and
    price, for customer, and for null pattern. Capping and the line total depend only on the grouped
    values, so they can be applied directly to the counts. ``cleaned`` holds the cleaned lines
    with the caps applied.
    """

    def __init__(self, lines: DataFrame) -> None:
        self._raw = require_schema(lines, INVOICE_LINES)
        self._masks = null_bitmasks(self._raw)
        grouping_sets = [CAPPED_COLUMNS, ["customer_id"], self._masks]
        self._counts = materialize(
            self._raw.withColumns({"accepted": CAPPED.accepts(), **self._masks})
            .groupingSets(
                [["accepted", *columns] for columns in grouping_sets],
                "accepted",
                *[name for columns in grouping_sets for name in columns],
            )
            .count()
        )
        frequencies = stack_values(
            self._counts.filter("accepted"), CAPPED_COLUMNS, weight="count"
        )
        self._limits = limits_from_frequencies(frequencies, CAPPED_COLUMNS)
        self.cleaned = clean_lines(self._raw, CAPPED, self._limits)

    def raw_profile(self) -> DataFrame:
        """Profile the raw lines; equivalent to :func:`custlens.operators.profiling.profile_table`."""
        return self._profile(self._raw, self._counts)

    def cleaned_profile(self) -> DataFrame:
        """Profile the cleaned lines, with the same schema as :meth:`raw_profile`."""
        capped = apply_caps(self._counts.filter("accepted"), self._limits)
        return self._profile(self.cleaned, with_line_total(capped))

    def _profile(self, lines: DataFrame, counts: DataFrame) -> DataFrame:
        measures = [*numeric_columns(lines), *self._masks]
        return profile_from_frequencies(
            lines, stack_values(counts, measures, weight="count")
        )


def capping_effect(lines: DataFrame) -> DataFrame:
    """Summarise the valid lines' quantity and price ``before`` and ``after`` capping."""
    frequencies = materialize(
        value_frequencies(clean_lines(lines, BASIC), CAPPED_COLUMNS)
    )
    limits = limits_from_frequencies(frequencies, CAPPED_COLUMNS)
    cap = F.coalesce(
        *[F.when(F.col("measure") == c, limits[c].up_limit) for c in CAPPED_COLUMNS]
    )
    values_by_stage = frequencies.withColumn(
        "capped", F.least("value", cap)
    ).selectExpr(
        "measure AS column_name",
        "weight",
        "stack(2, 'before', value, 'after', capped) AS (stage, x)",
    )
    keys = ["column_name", "stage"]
    stats = distribution_stats(values_by_stage, keys, ["x"], "weight", rounded_fences)
    key_combinations = product(CAPPED_COLUMNS, ["before", "after"])
    keys_df = create_local_dataframe(
        lines.sparkSession, key_combinations, "column_name string, stage string"
    )
    stat_columns = [
        "n",
        "mean",
        "std",
        "min_value",
        *QUARTILE_COLUMNS,
        "max_value",
        *WHISKER_COLUMNS,
    ]
    summary = keys_df.join(stats, keys, "left").fillna(0, ["n", "n_outliers"])
    return summary.select(*keys, *stat_columns)
