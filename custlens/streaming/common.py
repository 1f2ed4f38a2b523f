"""Source, deduplication and query lifecycle helpers shared by the streaming jobs."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from custlens.session import DEFAULT_SETTINGS
from custlens.sources.filesystem import join_path

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: DEFAULT_SETTINGS[_STATE_STORE_PROVIDER_KEY],
    # All state stores on an executor share one memory budget, regardless of partition count.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the row count costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()

log = logging.getLogger(__name__)


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream on ``keys`` (default: all columns), keeping the first occurrence.

    Streaming deduplication has no map-side aggregation, so every duplicate of a hot key would be
    shuffled to one task. To limit skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).cast(batch.schema).to_batches()

    if "HDFSBacked" in stream.sparkSession.conf.get(_STATE_STORE_PROVIDER_KEY, ""):
        log.warning(
            "This stream's growing state is on the heap; set %s to RocksDB",
            _STATE_STORE_PROVIDER_KEY,
        )
    locally_deduplicated = stream.mapInArrow(deduplicate_batches, stream.schema)
    return locally_deduplicated.dropDuplicates(list(keys or stream.columns))


def start_append_stream(
    stream: DataFrame, output: str, table: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log ensures exactly-once output."""
    writer = stream.writeStream.format("parquet").option(
        "path", join_path(output, table)
    )
    return _start_query(stream.sparkSession, writer, output, table, interval)


def start_update_stream(
    changes: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    table: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch of new or changed rows and its batch ID.

    An interrupted batch is replayed on restart, so ``process_batch`` must be idempotent.
    """
    writer = changes.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(changes.sparkSession, writer, output, table, interval)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    table: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or if unset, processes the backlog and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = join_path(output, "_progress", table)
    with _use_rocksdb_state_store(spark):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store is already configured.

    Spark's default state store keeps every key on the heap. A query copies the session config
    when it starts, so the original config can be restored on exit.
    """
    with _settings_lock:
        unset_keys = [
            key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None
        ]
        keys_to_set = unset_keys if _STATE_STORE_PROVIDER_KEY in unset_keys else []
        try:
            for key in keys_to_set:
                spark.conf.set(key, _ROCKSDB_SETTINGS[key])
            yield
        finally:
            for key in keys_to_set:
                spark.conf.unset(key)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
