"""Right-closed binning and min-max scaling using precomputed edges and bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier labels, from least to most valuable.
TERTILES = ("C", "B", "A")
QUARTILES = ("D", "C", "B", "A")


def bin_label(
    value: Column, edges: Sequence[float | None], labels: Sequence[str | int]
) -> Column:
    """Return ``labels[k]``, where ``k`` is the number of ascending ``edges`` below ``value``.

    A value on an edge falls in the lower bin, so equal values always share a label and duplicate
    edges produce an empty bin. The first and last bins are unbounded. Null values return null.
    """
    if len(labels) != len(edges) + 1 or not edges:
        raise ValueError(f"{len(labels)} labels do not fit {len(edges)} edges")
    if None not in edges and list(edges) != sorted(edges):
        raise ValueError(f"Edges must ascend, but are {list(edges)}")
    label_expr = F.when(value > F.lit(edges[-1]), labels[-1])
    for edge, label in zip(edges, labels):
        label_expr = label_expr.when(value <= F.lit(edge), label)
    return label_expr


def min_max_scale(
    value: Column,
    min_value: float | None,
    max_value: float | None,
    target_range: tuple[float, float] = (1, 100),
) -> Column:
    """Scale ``value`` linearly to ``target_range``. A constant column maps to the range's start."""
    start, end = map(float, target_range)
    if min_value == max_value:
        return F.when(value.isNotNull(), start)
    return (value - min_value) / (max_value - min_value) * (end - start) + start
