"""Temporary Parquet tables for a job, stored in the scratch directory shared by all executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from custlens.runtime import new_scratch_path
from custlens.sources.filesystem import join_path

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as Parquet in a new scratch directory.

    Like checkpoints, these tables survive executor loss, but they also support column pruning
    and give the optimiser accurate size statistics. The directory is deleted on exit, so
    checkpoint any result that is needed afterwards.
    """
    scratch_dir = new_scratch_path(spark, purpose)
    table_ids = count()

    def materialize_parquet(df: DataFrame) -> DataFrame:
        path = join_path(scratch_dir, str(next(table_ids)))
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize_parquet
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)
