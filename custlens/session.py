"""SparkSession configuration for the jobs in this package."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With the default of 4 MB, a well-compressed table of a million rows is read by only two tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Streaming state includes every invoice seen so far, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A full job generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders are meant for multi-user applications and slow down compilation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "custlens",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` overrides ``DEFAULT_SETTINGS``.

    The library works with any session; these defaults only improve performance and cleanup. Omit
    ``master`` when running under ``spark-submit``.
    """
    builder = SparkSession.builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    spark = (
        (builder if master is None else builder.master(master))
        .appName(app_name)
        .getOrCreate()
    )
    sc = spark.sparkContext
    # Streaming uses one state store per shuffle partition; the default 200 is slow in local mode.
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, str(sc.defaultParallelism))
    return spark
