"""Read from and write to relational databases using Spark's JDBC data source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from custlens.schemas import INVOICE_LINES, require_schema
from custlens.sources.portions import build_partition_predicates

# Column types that can serve as partition keys, in order of preference.
_KEY_TYPES = (TimestampNTZType, DateType, IntegralType, FractionalType)


@dataclass(frozen=True)
class Database:
    """Connection settings: a JDBC ``url`` and ``options`` such as user and password.

    Both are excluded from this object's repr, and Spark redacts them from query plans.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        divide_by: str | Sequence[str] = (),
        num_partitions: int | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Run ``query`` in the database and read the result in parallel, in balanced partitions.

        ``divide_by`` lists the partition keys: numeric, date or timestamp columns of the result, or
        expressions over its columns, in the database's SQL dialect. Later keys break ties in
        earlier ones. By default all such columns are used, timestamps first; a unique indexed key
        minimizes database load. Every row is read exactly once, including rows with null keys. If
        ``schema`` is given, it is validated before any rows are read.
        """
        subquery = f"({query}) selected"
        properties = self._settings()
        probe_df = spark.read.jdbc(self.url, subquery, properties=properties)
        if schema is not None:
            require_schema(probe_df, schema)
        keys = (
            [divide_by]
            if isinstance(divide_by, str)
            else divide_by or self._keys(probe_df)
        )
        fetch_rows = partial(self.read_rows, spark)
        predicates = build_partition_predicates(
            fetch_rows, subquery, keys, num_partitions or self.max_connections
        )
        df = spark.read.jdbc(
            self.url, subquery, predicates=predicates, properties=properties
        )
        df = df.coalesce(self.max_connections)
        return df if schema is None else require_schema(df, schema)

    def read_lines(
        self,
        spark: SparkSession,
        query: str,
        divide_by: str | Sequence[str] = (),
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Call :meth:`read_query` and validate the result against the invoice lines schema."""
        return self.read_query(spark, query, divide_by, num_partitions, INVOICE_LINES)

    def read_rows(self, spark: SparkSession, query: str) -> list[Row]:
        """Run a query and collect the result to the driver. Use only for small results."""
        return spark.read.jdbc(
            self.url, f"({query}) few", properties=self._settings()
        ).collect()

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Drop ``table`` if it exists, regardless of its schema, and recreate it from ``df``."""
        properties = {"numPartitions": str(self.max_connections), **self._settings()}
        df.write.jdbc(self.url, table, "overwrite", {**properties, "truncate": "false"})

    def quoted(self, column: str) -> str:
        """Quote the name of a Spark-created column for this database's SQL dialect."""
        quote_char = (
            "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        )
        return f"{quote_char}{column}{quote_char}"

    def _keys(self, df: DataFrame) -> list[str]:
        key_fields = [
            f
            for key_type in _KEY_TYPES
            for f in df.schema
            if isinstance(f.dataType, key_type)
        ]
        return [self.quoted(column.name) for column in key_fields]

    def _settings(self) -> dict[str, str]:
        defaults = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
        }
        return {**defaults, **self.options}


@dataclass(frozen=True)
class DatabaseTable:
    """A target table for JDBC writes."""

    database: Database
    name: str

    def replace(
        self, df: DataFrame, partition_key: str, max_attempts: int = 3
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. Evaluates ``df`` twice.

        If an executor is lost just after a task commits, the retried task inserts duplicate rows.
        The row count is therefore verified after each write, and a mismatch triggers a rewrite.
        """
        spark = df.sparkSession
        expected_count = df.count()
        for _ in range(max_attempts):
            self.database.overwrite(df, self.name)
            ((actual_count,),) = self.database.read_rows(
                spark, f"SELECT COUNT(*) AS n FROM {self.name}"
            )
            if actual_count == expected_count:
                query = f"SELECT * FROM {self.name}"
                return self.database.read_query(
                    spark, query, self.database.quoted(partition_key)
                )
        raise RuntimeError(
            f"Table {self.name} holds {actual_count} rows instead of {expected_count}"
        )
