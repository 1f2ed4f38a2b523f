"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from custlens.runtime import create_local_dataframe
from custlens.schemas import INVOICE_LINES
from custlens.sources.tables import TABLE_SCHEMAS

_DEFAULT_LINE = {
    "invoice": "1",
    "stock_code": "A",
    "description": "mug",
    "quantity": 1.0,
    "invoice_ts": datetime(2011, 1, 1, 12),
    "price": 1.0,
    "customer_id": 1,
    "country": "UK",
}


def make_line(**overrides: Any) -> tuple:
    """Build an invoice line from valid defaults and the given overrides."""
    return tuple({**_DEFAULT_LINE, **overrides}.values())


def make_lines(spark: SparkSession, lines: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, lines, INVOICE_LINES.toDDL())


def lines_from_text(spark: SparkSession, text: str) -> DataFrame:
    """Parse comma-separated text into invoice lines, treating empty fields as null."""
    parsers = (str, str, str, float, datetime.fromisoformat, float, int, str)
    records = [record.strip().split(",") for record in text.strip().splitlines()]
    return make_lines(
        spark, [[p(v) if v else None for p, v in zip(parsers, r)] for r in records]
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(map(tuple, df.select(*(columns or df.columns)).collect()))


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = df.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float fields first, so that floating-point noise cannot reorder rows."""

    def sort_key(record: tuple) -> tuple:
        exact_key = [
            (0,) if v is None else (1, 0 if isinstance(v, float) else v) for v in record
        ]
        return exact_key, [round(v, 6) for v in record if isinstance(v, float)]

    return sorted(records, key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a tolerance of 1e-9 for floats."""
    actual = sort_rows(map(tuple, actual))
    expected = sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert _is_close(left, right), f"{left} != {right}"


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    assert actual.column_names == expected.column_names
    for actual_type, expected_type in zip(actual.schema.types, expected.schema.types):
        assert getattr(actual_type, "value_type", actual_type) == getattr(
            expected_type, "value_type", expected_type
        )
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_plans(
    spark: SparkSession, inspect: Callable[[str], object]
) -> Iterator[None]:
    """Call ``inspect`` with the physical plan of each write, checkpoint or action in the block."""
    dataframe_cls = type(spark.range(0))

    def instrument(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> Any:
            inspect(physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "write", property(instrument(dataframe_cls.write.fget))
        )
        for name in (
            "checkpoint",
            "collect",
            "count",
            "isEmpty",
            "toArrow",
            "toLocalIterator",
        ):
            patch.setattr(dataframe_cls, name, instrument(getattr(dataframe_cls, name)))
        yield
