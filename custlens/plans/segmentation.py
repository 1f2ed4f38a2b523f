"""Build RFM segments from cleaned lines, using invoice count or line count as frequency."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from custlens.operators import rfm
from custlens.operators.customers import (
    FREQUENCY_COLUMNS,
    customer_totals,
    default_as_of,
    filter_lines_until,
)
from custlens.operators.joins import partial_broadcast_join
from custlens.runtime import materialize


class CustomerBase(NamedTuple):
    """Materialized per-customer totals at ``as_of``, shared by analyses to avoid rescans."""

    totals: DataFrame
    as_of: datetime | None

    def paying(self) -> CustomerBase:
        """Filter to customers with positive spend and a non-null purchase timestamp."""
        return self._replace(
            totals=self.totals.filter("spend > 0 AND last_ts IS NOT NULL")
        )


def build_customer_base(
    cleaned: DataFrame,
    as_of: datetime | None = None,
    frequency: str = "invoices",
    by: Sequence[str] = (),
) -> CustomerBase:
    """Aggregate lines per customer up to ``as_of`` (default: two days after the latest line).

    ``frequency`` selects whether to count ``invoices`` or ``lines``. Counting lines saves a shuffle.
    """
    required_cols = [
        *by,
        "customer_id",
        "first_ts",
        "last_ts",
        FREQUENCY_COLUMNS[frequency],
        "spend",
    ]
    totals = materialize(
        customer_totals(filter_lines_until(cleaned, as_of), by).select(*required_cols)
    )
    return CustomerBase(totals, as_of or default_as_of(totals))


def segment_by_invoices(
    base: CustomerBase, keep: Sequence[str] = (), show_rank: bool = False
) -> DataFrame:
    """Segment paying customers by recency and invoice count rank."""
    metrics = rfm.rfm_metrics(base.paying().totals, base.as_of, "invoices", keep)
    return rfm.assign_segments(rfm.score_by_rank(metrics, show_rank))


def segment_by_lines(base: CustomerBase) -> DataFrame:
    """Score all customers on recency, line count and spend, and assign their segments."""
    metrics = rfm.rfm_metrics(base.totals, base.as_of, "lines")
    return rfm.assign_segments(rfm.score_by_value(metrics, rfm.quintile_edges(metrics)))


def label_lines(
    lines: DataFrame,
    customers: DataFrame,
    label_col: str,
    how: str = "inner",
    line_count_col: str | None = None,
) -> DataFrame:
    """Join each customer's ``label_col`` onto their lines. ``how="left"`` keeps unlabelled lines.

    If ``customers`` already has a line count column, pass it as ``line_count_col`` to avoid
    recomputing the counts.
    """
    count_cols = [line_count_col] if line_count_col else []
    labels = customers.select("customer_id", label_col, *count_cols).dropna()
    return partial_broadcast_join(
        lines, labels, "customer_id", how, line_count_col
    ).select(*lines.columns, label_col)
