"""Split a SQL query result into balanced range partitions using portable SQL predicates.

Rows are ordered by the partition keys, nulls first, with boundaries at approximate quantiles. The
database computes an equal-width histogram of the first key. An oversized bucket that contains a
boundary is subdivided recursively, moving on to the next key once it holds a single value. This
keeps partitions balanced despite outliers and hot keys, and only aggregates leave the database.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from typing import NamedTuple

Bound = int | float | Decimal | date | datetime | None

_NUM_BUCKETS = 128
# Allowed deviation of a boundary from its quantile, as a fraction of the target partition size.
_SKEW_TOLERANCE = 0.2


class _KeyRange(NamedTuple):
    """A range of ``n`` rows with key prefix ``fixed`` and the next key in [``low``, ``high``]."""

    fixed: tuple[Bound, ...]
    n: int
    low: Bound
    high: Bound


def build_partition_predicates(
    fetch_rows: Callable[[str], Sequence[tuple]],
    table: str,
    keys: Sequence[str],
    num_partitions: int,
) -> list[str]:
    """Build predicates so that each row of ``table``, even one inserted later, matches exactly one.

    ``fetch_rows`` runs a query with a small result. ``keys`` must be numeric, date or timestamp
    expressions. Rows that are equal on all keys fall into the same partition.
    """

    @cache
    def fetch_key_ranges(prefix: tuple[Bound, ...]) -> list[_KeyRange]:
        key = keys[len(prefix)]
        aggregates = (
            f"COUNT(*) AS n, COUNT({key}) AS known, MIN({key}) AS lo, MAX({key}) AS hi"
        )
        ((n, n_non_null, low, high),) = fetch_rows(
            f"SELECT {aggregates} FROM {table} WHERE {_equals_predicate(keys, prefix)}"
        )
        ranges = [
            _KeyRange(prefix, int(n - n_non_null), None, None),
            _KeyRange(prefix, int(n_non_null), low, high),
        ]
        return [key_range for key_range in ranges if key_range.n]

    @cache
    def split_range(key_range: _KeyRange) -> list[_KeyRange]:
        prefix, _, low, high = key_range
        if low == high:
            return (
                fetch_key_ranges((*prefix, low)) if len(prefix) + 1 < len(keys) else []
            )
        key = keys[len(prefix)]
        upper_bounds = _bucket_upper_bounds(low, high)
        cases = (
            f"WHEN {key} <= {_sql_literal(bound)} THEN {i}"
            for i, bound in enumerate(upper_bounds)
        )
        histogram = fetch_rows(
            f"""SELECT COUNT(*) AS n, MIN(k) AS lo, MAX(k) AS hi FROM (
                SELECT {key} AS k, CASE {" ".join(cases)} ELSE {_NUM_BUCKETS} END AS part FROM {table}
                WHERE {_equals_predicate(keys, prefix)} AND {key} BETWEEN {_sql_literal(low)} AND {_sql_literal(high)}
            ) parts GROUP BY part"""
        )
        buckets = [
            _KeyRange(prefix, int(n), min_key, max_key)
            for n, min_key, max_key in histogram
        ]
        return (
            sorted(buckets, key=lambda bucket: bucket.low) if len(buckets) > 1 else []
        )

    def find_boundary(offset: float, ranges: list[_KeyRange]) -> tuple[Bound, ...]:
        for key_range in ranges:
            if offset < key_range.n:
                break
            offset -= key_range.n
        if offset > _SKEW_TOLERANCE * target_size and (
            subranges := split_range(key_range)
        ):
            return find_boundary(offset, subranges)
        return *key_range.fixed, key_range.low

    if num_partitions < 2 or not keys or not (root_ranges := fetch_key_ranges(())):
        return ["1 = 1"]
    target_size = sum(key_range.n for key_range in root_ranges) / num_partitions
    boundaries = dict.fromkeys(
        find_boundary(i * target_size, root_ranges) for i in range(1, num_partitions)
    )
    less_than = [_less_than_predicate(keys, boundary) for boundary in boundaries]
    return [
        " AND ".join(
            [*[f"NOT {previous}" for previous in less_than[:index]], predicate]
        )
        for index, predicate in enumerate([*less_than, "1 = 1"])
    ]


def _bucket_upper_bounds(low: Bound, high: Bound) -> list[Bound]:
    """Return the upper bounds of equal-width buckets from ``low`` to ``high``, except the last."""
    if isinstance(low, float | Decimal):
        return sorted(
            {
                low + (high / _NUM_BUCKETS - low / _NUM_BUCKETS) * i
                for i in range(1, _NUM_BUCKETS)
            }
        )
    return sorted(
        {low + (high - low) * i // _NUM_BUCKETS for i in range(1, _NUM_BUCKETS)}
    )


def _equals_predicate(keys: Sequence[str], values: Sequence[Bound]) -> str:
    conditions = (
        f"{k} IS NULL" if v is None else f"{k} = {_sql_literal(v)}"
        for k, v in zip(keys, values)
    )
    return " AND ".join(conditions) or "1 = 1"


def _less_than_predicate(keys: Sequence[str], boundary: Sequence[Bound]) -> str:
    """Build a predicate for rows that sort before ``boundary``. Never null, so safe to negate."""
    if not boundary:
        return "(1 = 0)"
    key = keys[0]
    tiebreak = f"({_equals_predicate(keys, boundary[:1])} AND {_less_than_predicate(keys[1:], boundary[1:])})"
    return (
        tiebreak
        if boundary[0] is None
        else f"({key} IS NULL OR {key} < {_sql_literal(boundary[0])} OR {tiebreak})"
    )


def _sql_literal(value: Bound) -> str:
    """Format a value as a SQL literal.

    Dates and timestamps use JDBC escape syntax. Floats use an exponent so they parse as doubles.
    """
    match value:
        case datetime():
            return f"{{ts '{value.isoformat(' ')}'}}"
        case date():
            return f"{{d '{value.isoformat()}'}}"
        case float():
            return f"{value:.16E}"
        case Decimal():
            return f"{value:f}"
    return str(value)
