"""Test that streaming jobs match batch results regardless of row order, batching and restarts."""

from __future__ import annotations

import random
from datetime import date, datetime
from pathlib import Path

import pytest

from custlens import schemas
from custlens.operators import baskets, cohorts, rfm, sales
from custlens.operators.cleaning import BASIC, KEYED, with_status
from custlens.operators.cleaning import clean_lines as clean
from custlens.plans.segmentation import build_customer_base
from custlens.streaming import (
    clean_lines,
    cohort_activity,
    customer_rfm,
    daily_sales,
    product_baskets,
)
from custlens.streaming.common import read_parquet_stream, await_queries
from tests import sample_data
from tests.support import make_line, collect_rows

TABLES = sample_data.edge_case_tables()


@pytest.fixture
def replay(spark, tmp_path, output):
    """Return a function that streams rows to a job in random order over three micro-batches.

    It deletes the second batch's commit log entry to simulate a crash just before that commit.
    """

    def run_stream(start_job, records, schema):
        shuffled_records = random.Random(0).sample(records, len(records))
        input_dir = tmp_path / "inbox"

        def process_batches(*batch_ids):
            for batch_id in batch_ids:
                sample_data.write_rows(
                    input_dir / f"{batch_id}.parquet",
                    shuffled_records[batch_id::3],
                    schema,
                )
            await_queries(
                start_job(
                    read_parquet_stream(
                        spark, str(input_dir), schema, files_per_batch=1
                    ),
                    output,
                )
            )

        process_batches(0, 1)
        commit_files = list(Path(output).glob("_progress/*/commits/*1*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        process_batches(2)

    return run_stream


def test_clean_lines(spark, replay, output, awkward_lines):
    replay(clean_lines.start, TABLES["invoice_lines"], schemas.INVOICE_LINES)
    assert collect_rows(clean_lines.read(spark, output)) == collect_rows(
        with_status(awkward_lines)
    )
    valid_df = spark.read.parquet(f"{output}/{clean_lines.CLEAN_TABLE}")
    assert collect_rows(valid_df.drop("status")) == collect_rows(
        clean(awkward_lines, BASIC)
    )


def test_daily_sales(spark, replay, output, awkward_lines):
    replay(daily_sales.start, TABLES["invoice_lines"], schemas.INVOICE_LINES)
    stored_df = daily_sales.read(spark, output)
    valid_df = clean(awkward_lines, KEYED)
    keys_df = valid_df.selectExpr("date(invoice_ts) AS sale_date", "country").dropna()
    assert collect_rows(stored_df, *keys_df.columns, "n_lines") == collect_rows(
        keys_df.groupBy(keys_df.columns).count()
    )
    for country_filter in ("country = 'United Kingdom'", "country = ''"):
        expected = sales.daily_sales(valid_df.filter(country_filter)).drop("n_products")
        assert collect_rows(
            stored_df.filter(country_filter), *expected.columns
        ) == collect_rows(expected)


def test_customer_rfm(spark, replay, output, awkward_lines):
    replay(customer_rfm.start, TABLES["invoice_lines"], schemas.INVOICE_LINES)
    expected = rfm.rfm_metrics(
        *build_customer_base(clean(awkward_lines, BASIC)), keep=["first_ts", "last_ts"]
    )
    assert collect_rows(
        customer_rfm.read(spark, output), *expected.columns
    ) == collect_rows(expected)


def test_product_baskets(spark, replay, output, awkward_lines):
    replay(product_baskets.start, TABLES["invoice_lines"], schemas.INVOICE_LINES)
    stored_df = product_baskets.read(spark, output)
    valid_df = clean(awkward_lines, BASIC)
    expected = (
        baskets.product_basket_counts(valid_df).filter("NOT is_total").drop("is_total")
    )
    assert collect_rows(stored_df.drop("total_baskets")) == collect_rows(expected)
    assert set(collect_rows(stored_df, "total_baskets")) == {
        (baskets.build_baskets(valid_df).count(),)
    }


def test_state_store_defaults_to_rocksdb_when_provider_is_unset(
    spark, tmp_path, output
):
    session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.unset(provider_key)
    for batch_id, records in enumerate(
        [[make_line()], [make_line(), make_line(invoice="2")]]
    ):
        sample_data.write_rows(
            tmp_path / f"inbox/{batch_id}.parquet", records, schemas.INVOICE_LINES
        )
        stream_df = read_parquet_stream(
            session, str(tmp_path / "inbox"), schemas.INVOICE_LINES
        )
        await_queries(queries := product_baskets.start(stream_df, output))
        state_operators = queries[0].lastProgress.stateOperators
        assert [
            "rocksdbSstFileSize" in operator.customMetrics
            for operator in state_operators
        ] == [True, True]
    assert collect_rows(product_baskets.read(session, output)) == [("A", 2, 2, 1)]
    assert session.conf.get(provider_key, None) is None


def test_cohort_activity(spark, replay, output, awkward_lines):
    replay(cohort_activity.start, TABLES["invoice_lines"], schemas.INVOICE_LINES)
    expected = cohorts.compute_retention(cohorts.cohort_activity(awkward_lines))
    assert collect_rows(cohort_activity.read(spark, output)) == collect_rows(expected)


def test_late_arriving_line_reassigns_customer_and_removes_empty_cohort(
    spark, tmp_path, output
):
    january = date(2011, 1, 1)
    march = date(2011, 3, 1)
    reassigned_rows = [(january, january), (january, march)]
    for batch_id, (month, expected) in enumerate(
        [(3, [(march, march)]), (1, reassigned_rows), (3, reassigned_rows)]
    ):
        records = [make_line(invoice_ts=datetime(2011, month, 5))]
        sample_data.write_rows(
            tmp_path / f"inbox/{batch_id}.parquet", records, schemas.INVOICE_LINES
        )
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "inbox"), schemas.INVOICE_LINES
        )
        await_queries(cohort_activity.start(stream_df, output))
        assert (
            collect_rows(cohort_activity.read(spark, output), "cohort", "order_month")
            == expected
        )
