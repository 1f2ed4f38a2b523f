"""Write a job's tables, exports and reports under its output folder.

Each output has its own fixed path and is written in Spark's overwrite mode. The output folder
itself is never overwritten, and its other contents are left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from custlens.sources.filesystem import SUCCESS_MARKER_OPTIONS, join_path

# Standard CSV that preserves whitespace, quotes and line breaks in strings.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _output_path(folder: str, name: str) -> str:
    """Build an output path, rejecting names that resolve to ``folder`` or a path outside it."""
    if not folder or not re.fullmatch(r"\w[\w.-]*", name):
        raise ValueError(
            f"Cannot write an output named {name!r} to the folder {folder!r}"
        )
    return join_path(folder, name)


def _overwrite_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    # Force static mode: dynamic partition overwrite would leave stale partitions behind.
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def _quoted_columns(df: DataFrame) -> list[str]:
    """Return quoted column names for restoring column order; Spark reads partition columns last."""
    return [f"`{name}`" for name in df.columns]


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``name`` and read it back."""
    path = _output_path(folder, name)
    _overwrite_writer(df, partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*_quoted_columns(df))
    )


def write_csv(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the export ``name``, a folder of CSV files with headers, and read it back."""
    path = _output_path(folder, name)
    _overwrite_writer(df, partition_by).options(**_CSV_OPTIONS).csv(path)
    # With the default nullValue, a quoted empty string would also be read back as null.
    reader = df.sparkSession.read.schema(df.schema).options(
        **_CSV_OPTIONS, nullValue="\0"
    )
    return reader.csv(path).select(*_quoted_columns(df))


def write_report(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the report ``name``, a Parquet table under ``reports``."""
    return write_table(df, join_path(folder, "reports"), name)


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a report from a job's output folder."""
    return spark.read.parquet(join_path(folder, "reports", name))


class SideOutputs:
    """Context manager that writes a job's secondary outputs in background threads.

    Exiting the ``with`` block waits for all writes and raises the first failure.
    """

    def __init__(self, spark: SparkSession, folder: str, parallelism: int = 4):
        self._spark = spark
        self._folder = folder
        self._pool = ThreadPoolExecutor(parallelism)
        self._writes: list[Future] = []

    def report(self, name: str, build_df: Callable[[], DataFrame]) -> None:
        """Write a Parquet table under ``reports``."""
        self.run(lambda: write_report(build_df(), self._folder, name))

    def table(self, name: str, build_df: Callable[[], DataFrame]) -> None:
        """Write a Parquet table."""
        self.run(lambda: write_table(build_df(), self._folder, name))

    def export(self, name: str, build_df: Callable[[], DataFrame]) -> None:
        """Write CSV files with headers."""
        self.run(lambda: write_csv(build_df(), self._folder, name))

    def run(self, write_fn: Callable[[], object]) -> None:
        """Submit a custom write function to the thread pool."""
        self._writes.append(
            self._pool.submit(inheritable_thread_target(self._spark)(write_fn))
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._pool.shutdown(cancel_futures=exc_type is not None)
        if exc_type is None:
            for future in self._writes:
                future.result()
