"""Backfill month-end snapshots of each customer's RFM segment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import month_start
from custlens.functions.money import total
from custlens.operators.cleaning import (
    BASIC,
    CAPPED,
    CAPPED_COLUMNS,
    clean_lines,
    limits_from_frequencies,
)
from custlens.operators.quantiles import value_frequencies
from custlens.operators.rfm_history import metrics_history, segment_history
from custlens.runtime import create_local_dataframe, materialize
from custlens.sources import filesystem
from custlens.sources.inputs import Source, load

TABLE = "rfm_snapshots"
_LAYOUT = """customer_id bigint, recency bigint, frequency bigint, monetary double,
    r_score int, f_score int, rfm_segment string, as_of date"""


def run_snapshot_backfill(
    spark: SparkSession,
    lines: Source,
    output: str,
    redo: Sequence[date] = (),
    snapshots_per_pass: int = 36,
) -> DataFrame:
    """Backfill ``rfm_snapshots``, and return customer counts and spend by date and segment.

    Each month with sales gets a snapshot, dated the first of the next month and built from the
    capped lines before that date. Each scan of the lines produces up to ``snapshots_per_pass``
    snapshots. A completion marker is created after a snapshot is written, and later runs skip it
    unless it is listed in ``redo``, so an interrupted run resumes from the incomplete batch. The
    latest month may still receive data, so every run overwrites it until a later month has sales.
    """
    table = filesystem.join_path(output, TABLE)
    cleaned, snapshot_dates = _get_capped_lines_and_dates(load(spark, lines, output))
    marker_dir = filesystem.join_path(table, "_finished")
    closed_dates = set(sorted(snapshot_dates)[:-1])
    completed_dates = set(
        map(date.fromisoformat, filesystem.list_names(spark, marker_dir))
    ) - set(redo)
    for batch_dates in batched(
        sorted(snapshot_dates - completed_dates), snapshots_per_pass
    ):
        _write_snapshots(cleaned, batch_dates, table)
        for day in closed_dates.intersection(batch_dates):
            filesystem.create_marker(
                spark, filesystem.join_path(marker_dir, day.isoformat())
            )
    return (
        read_snapshots(spark, output)
        .groupBy("as_of", "rfm_segment")
        .agg(F.count("*").alias("n_customers"), total("monetary").alias("monetary"))
    )


def read_snapshots(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored RFM metrics, scores and segment for each customer and ``as_of`` date."""
    table = filesystem.join_path(output, TABLE)
    if not filesystem.exists(spark, table):
        return create_local_dataframe(spark, [], _LAYOUT)
    return spark.read.schema(_LAYOUT).parquet(table)


def _get_capped_lines_and_dates(raw: DataFrame) -> tuple[DataFrame, set[date]]:
    """Return the capped lines and snapshot dates, computing the caps and dates in a single scan."""
    snapshot_day = F.unix_date(F.add_months(month_start("invoice_ts"), 1))
    valid_lines = clean_lines(raw, BASIC).withColumn("day", snapshot_day)
    frequencies = materialize(value_frequencies(valid_lines, [*CAPPED_COLUMNS, "day"]))
    dates_df = frequencies.filter("measure = 'day'").selectExpr(
        "date_from_unix_date(int(value))"
    )
    limits = limits_from_frequencies(
        frequencies.filter("measure != 'day'"), CAPPED_COLUMNS
    )
    return clean_lines(raw, CAPPED, limits), {day for (day,) in dates_df.collect()}


def _write_snapshots(cleaned: DataFrame, days: Sequence[date], table: str) -> None:
    cutoffs = [datetime.combine(day, time()) for day in days]
    history = metrics_history(cleaned, cutoffs, inclusive=False).drop("new_spend")
    (
        segment_history(history)
        .withColumn("as_of", F.to_date("as_of"))
        # Rebalance so that tasks don't each write a small file to every monthly partition.
        .hint("rebalance", "as_of")
        .write.partitionBy("as_of")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(table)
    )
