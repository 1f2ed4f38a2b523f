"""Test output writers, versioned tables and JDBC I/O (using an in-process Derby database)."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from custlens.runtime import create_local_dataframe
from custlens.schemas import PURCHASES, USERS, SchemaError
from custlens.sources import versioned
from custlens.sources.inputs import DatabaseQuery, load
from custlens.sources.jdbc import Database, DatabaseTable
from custlens.sources.outputs import SideOutputs, write_csv
from custlens.sources.versioned import Version, VersionedTable
from tests.sample_data import edge_case_lines
from tests.support import (
    collect_as_dict,
    sort_rows,
    make_line,
    make_lines,
    physical_plan,
    collect_rows,
)


def pairs(spark, **values):
    return create_local_dataframe(spark, values.items(), "key string, value bigint")


@pytest.fixture
def database():
    return Database(f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true")


def test_csv_export_preserves_strings_and_doubles_exactly(spark, output):
    records = [
        (" a ", 0.1 + 0.2),
        ('say "when",\nnow', -1e-300),
        ("", 0.0),
        (None, None),
    ]
    df = create_local_dataframe(spark, records, "text string, x double")
    assert collect_rows(write_csv(df, output, "export")) == sort_rows(records)


@pytest.mark.parametrize("name", ["", ".", "..", "a/../.."])
def test_write_csv_rejects_names_that_would_overwrite_output_dir(spark, output, name):
    with pytest.raises(ValueError):
        write_csv(pairs(spark, a=1), output, name)


def test_side_outputs_propagate_report_errors(spark, output):
    with pytest.raises(ZeroDivisionError), SideOutputs(spark, output) as side_outputs:
        side_outputs.report("broken", lambda: 1 / 0)


def test_upserts_keep_latest_row_per_key_across_compactions(spark, output):
    table = VersionedTable(spark, output, ["key"], compact_every=2)
    assert table.read() is None
    expected = {}
    for version_number, changes in enumerate(
        [{"a": 1, "b": 1}, {"a": 2}, {"c": 3}, {}, {"b": 5}]
    ):
        table.upsert(pairs(spark, **changes), version_number)
        expected |= changes
        assert collect_as_dict(table.require(), "key", "value") == expected
    assert [version.is_full for version in table.versions()] == [
        True,
        False,
        True,
        False,
        True,
    ]
    assert collect_rows(table.read(before=2, only=pairs(spark, a=0, z=0))) == [("a", 2)]


def test_uncommitted_upsert_is_ignored_and_retry_is_idempotent(spark, output):
    table = VersionedTable(spark, output, ["key"])
    table.upsert(pairs(spark, a=1), 0)
    table.upsert(pairs(spark, a=2, stray=2), 1)
    next(Path(output).rglob(f"{Version(1, False).folder_name}/_SUCCESS")).unlink()
    assert (collect_rows(table.require()), table.next_number()) == ([("a", 1)], 1)
    for _ in range(2):
        table.upsert(pairs(spark, a=3), 1)
    assert collect_rows(table.require()) == [("a", 3)]


def test_upsert_rejects_stale_version_number(spark, output):
    table = VersionedTable(spark, output, ["key"])
    for version_number in (0, 1):
        table.upsert(pairs(spark, a=version_number), version_number)
    with pytest.raises(ValueError, match="already has updates after number 0"):
        table.upsert(pairs(spark, a=9), 0)


def test_upsert_lists_only_latest_version_bucket_of_long_history(
    spark, output, monkeypatch
):
    table = VersionedTable(spark, output, ["key"])
    table.replace(pairs(spark, a=1), 0, "first")
    for expired_version in (
        Version(version_number, True) for version_number in range(1, 1499)
    ):
        (
            version_dir := Path(
                output, expired_version.shelf, expired_version.folder_name
            )
        ).mkdir(parents=True)
        (version_dir / "_SUCCESS").touch()
    table.replace(pairs(spark, a=2), 1499)
    listed_names = set()
    original_list_names = versioned.list_names

    def list_names_spy(*args):
        listed_names.update(names := original_list_names(*args))
        return names

    monkeypatch.setattr(versioned, "list_names", list_names_spy)
    assert table.includes("first") and not table.includes("second")
    table.upsert(pairs(spark, b=3), table.next_number(), "second")
    assert (
        collect_rows(table.require()) == [("a", 2), ("b", 3)]
        and len(listed_names) < 130
    )


def test_upsert_rejects_path_traversal_in_label(spark, output):
    with pytest.raises(ValueError):
        VersionedTable(spark, output, ["key"]).upsert(
            pairs(spark, a=1), 0, "x/../../elsewhere"
        )


def test_jdbc_read_is_lossless_for_any_partition_count(spark, database, output):
    lines = [*edge_case_lines()[-400:], make_line(description="é " * 20_000)]
    database.overwrite(make_lines(spark, lines), "sales")
    for partition_column, num_partitions in [
        ("invoice_ts", 7),
        ("customer_id", 3),
        ("price", 20),
        ("price", 1),
    ]:
        df = database.read_lines(
            spark,
            "SELECT * FROM sales",
            database.quoted(partition_column),
            num_partitions,
        )
        assert collect_rows(df) == sort_rows(lines)
        assert (df.rdd.getNumPartitions() > 1) == (num_partitions > 1)

    empty_query = DatabaseQuery(
        database, "SELECT * FROM sales WHERE 1 = 0", '"invoice_ts"'
    )
    assert collect_rows(load(spark, empty_query, output)) == []
    with pytest.raises(SchemaError, match="invoice is missing"):
        database.read_lines(spark, 'SELECT "price" FROM sales', '"price"')


@pytest.mark.parametrize("dominant", [datetime(2011, 5, 5), None])
def test_jdbc_partitions_are_balanced_despite_outlier_and_skewed_timestamps(
    spark, database, dominant
):
    timestamps = [
        datetime(2011, 1, 1) + timedelta(hours=n) if n % 3 else dominant
        for n in range(3999)
    ]
    lines = [
        make_line(invoice_ts=ts, price=n / 7)
        for n, ts in enumerate([*timestamps, datetime(1900, 1, 2)])
    ]
    database.overwrite(make_lines(spark, lines), "sales")
    df = database.read_lines(spark, "SELECT * FROM sales")
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 8
        and 400 <= min(partition_sizes) <= max(partition_sizes) <= 600
    )
    assert collect_rows(df) == sort_rows(lines)


def test_jdbc_replace_recovers_from_duplicates_caused_by_task_retry(
    spark, database, monkeypatch
):
    original_overwrite = Database.overwrite
    copy_counts = iter([2, 1])

    def overwrite_with_duplicates_once(self, table, name):
        original_overwrite(
            self, table.union(table) if next(copy_counts) == 2 else table, name
        )

    monkeypatch.setattr(Database, "overwrite", overwrite_with_duplicates_once)
    stored_df = DatabaseTable(database, "totals").replace(
        pairs(spark, a=1, b=2), "value"
    )
    assert collect_rows(stored_df) == [("a", 1), ("b", 2)]


def test_credentials_do_not_leak_into_repr_or_query_plan(spark, database):
    # Dummy password used only by this test.
    secret = "swordfish"
    authenticated_db = Database(
        f"{database.url};password={secret}", {"user": "app", "password": secret}
    )
    stored_df = DatabaseTable(authenticated_db, "totals").replace(
        pairs(spark, a=1), "value"
    )
    assert secret not in repr(
        DatabaseTable(authenticated_db, "totals")
    ) + physical_plan(stored_df)
