"""Enrich streaming signups with a persona, an expected price and a tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from custlens.operators.personas import classify_users
from custlens.runtime import materialize
from custlens.schemas import USERS, require_schema
from custlens.sources.filesystem import join_path
from custlens.streaming.common import start_append_stream, deduplicate_stream

TABLE = "classified_signups"
_LAYOUT = "uid bigint, reg_date timestamp_ntz, persona string, expected_price double, tier string"


def start(
    signups: DataFrame, price_tiers: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Classify and append new users, deduplicating on ``uid`` however late a duplicate arrives.

    ``price_tiers`` holds a ``price`` and ``tier`` per ``persona``, and is snapshotted at startup.
    """
    lookup = materialize(
        price_tiers.selectExpr("persona", "price AS expected_price", "tier")
    )
    new_users = deduplicate_stream(require_schema(signups, USERS), ["uid"])
    classified = classify_users(new_users, lookup).select(
        "uid", "reg_date", *lookup.columns
    )
    return [start_append_stream(classified, output, TABLE, interval)]


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return all users classified so far."""
    return spark.read.schema(_LAYOUT).parquet(join_path(output, TABLE))
