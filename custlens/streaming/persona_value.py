"""Streaming mean purchase price and tier per persona."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from custlens.operators import personas
from custlens.runtime import materialize
from custlens.schemas import PURCHASES, USERS, require_schema
from custlens.sources.filesystem import join_path
from custlens.sources.versioned import VersionedTable
from custlens.streaming.common import start_update_stream

TABLE = "persona_totals"


def _table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, join_path(output, TABLE), ["persona"])


def start(
    purchases: DataFrame, users: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Merge each micro-batch into the stored totals of the affected personas.

    The stored totals serve as the state, so each batch can be pre-aggregated per buyer before the
    join with the large user table. A streaming aggregation would have to join first.
    """
    table, users = _table(purchases.sparkSession, output), require_schema(users, USERS)

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(personas.persona_totals(personas.buyers(batch_df, users)))
        if (existing := table.read(before=batch_id, only=changes)) is not None:
            changes = personas.persona_totals(existing.unionByName(changes))
        table.upsert(changes, batch_id)

    return [
        start_update_stream(
            require_schema(purchases, PURCHASES), upsert_totals, output, TABLE, interval
        )
    ]


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return each persona's current purchases, revenue, mean price, tier and last purchase."""
    return personas.persona_prices(_table(spark, output).require())
