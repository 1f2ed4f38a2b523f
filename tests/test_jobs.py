"""End-to-end tests of job outputs, failure recovery and reruns."""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

import pytest

from custlens.operators.cleaning import BASIC, clean_lines
from custlens.operators.customers import customer_totals
from custlens.operators.rfm import MEASURES, SCORE_COLUMNS
from custlens.plans import (
    basket_rules,
    concentration,
    historical_value,
    retention,
    rfm_reports,
    snapshots,
    totals_refresh,
    workbook_flows,
)
from custlens.queries import rfm as rfm_queries
from custlens.queries.concentration import SHARED_CORE_PRODUCTS_SQL
from custlens.queries.historical_value import CLTV_HISTORICAL_TIERS_SQL
from custlens.queries.standard import AS_OF, LATER_SHEET
from custlens.runtime import create_local_dataframe
from custlens.schemas import BINARY_FILES, INVOICE_EXPORT
from custlens.sources.inputs import WorkbookSheet
from custlens.sources.outputs import read_report
from custlens.sources.tables import read_table
from custlens.sources.workbooks import EXPORT_HEADERS, HEADERS
from tests import sample_data
from tests.support import (
    assert_same_table,
    collect_as_dict,
    make_line,
    make_lines,
    collect_rows,
    run_sql,
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_):
    raise SimulatedJobFailure


def read_exported_column(spark, output, name, column):
    return sorted(
        row[column] or ""
        for row in spark.read.csv(f"{output}/{name}", header=True).collect()
    )


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def test_rfm_report_overwrites_only_its_own_exports(spark, shop, small_dir, output):
    rfm_reports.run_rfm_report(spark, shop, output)
    unrelated_file = Path(output, "notes.txt")
    unrelated_file.write_text("keep me")
    lines_path = f"{small_dir}/invoice_lines.parquet"
    customers = rfm_reports.run_rfm_report(spark, lines_path, output, AS_OF).collect()

    loyal_ids = [
        str(row.customer_id)
        for row in customers
        if row.rfm_segment == "loyal_customers"
    ]
    assert read_exported_column(
        spark, output, "loyal_customers", "customer_id"
    ) == sorted(loyal_ids)
    segments = {row.rfm_segment for row in customers}
    assert read_exported_column(
        spark, output, "segment_summary", "rfm_segment"
    ) == sorted(segments)
    assert read_report(spark, output, "null_counts").count() == 8
    assert unrelated_file.read_text() == "keep me"

    expected_core = run_sql(
        f"SELECT * FROM ({SHARED_CORE_PRODUCTS_SQL}) WHERE in_overall_core", small_dir
    )
    concentration.run_shared_core(spark, lines_path, f"{output}/alone", AS_OF)
    for output_dir in (output, f"{output}/alone"):
        stock_codes = read_exported_column(
            spark, output_dir, "shared_core_products", "stock_code"
        )
        assert stock_codes and stock_codes == sorted(
            expected_core["stock_code"].to_pylist()
        )


def test_segment_profile_reports_sales_and_best_and_worst_customers(
    spark, awkward_lines, output
):
    rfm_reports.run_segment_profile(spark, awkward_lines, output)
    assert (
        collect_as_dict(
            read_report(spark, output, "null_counts"), "column_name", "n_null"
        )["quantity"]
        == 0
    )
    for name in ("country_sales", "daily_sales", "monthly_sales"):
        assert read_report(spark, output, name).count() > 1
    assert set(
        collect_rows(read_report(spark, output, "best_customers"), "rfm_code")
    ) == {("555",)}
    assert set(
        collect_rows(read_report(spark, output, "worst_customers"), "rfm_code")
    ) == {("111",)}


def test_member_export_removes_stale_partitions(spark, shop, output, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    export_dir = Path(output, "segment_members")
    assert rfm_reports.run_member_export(spark, shop, output).count() == 5
    assert len(list(export_dir.glob("rfm_segment=*"))) == 5
    at_risk_members = rfm_reports.run_member_export(
        spark, shop, output, segment="at_risk"
    )
    assert collect_rows(at_risk_members) == [(2, "at_risk", "144", 49, 5, 70.0)]
    assert [path.name for path in export_dir.glob("rfm_segment=*")] == [
        "rfm_segment=at_risk"
    ]
    assert collect_rows(
        rfm_reports.run_member_export(spark, shop, output, code="545"), "customer_id"
    ) == [(1,)]


def test_value_jobs_apply_margin_and_thresholds(spark, shop, output):
    historical_value.run_value_report(spark, shop, output, margin=0.1)
    cltv_by_rank = collect_as_dict(
        read_report(spark, output, "top_customers"), "place", "cltv"
    )
    assert cltv_by_rank == pytest.approx({1: 551.25, 2: 245, 3: 45, 4: 20, 5: 11.25})
    line_counts = collect_as_dict(
        read_report(spark, output, "reconciliation"), "label", "n_lines"
    )
    assert line_counts == {"A": 5, "B": 5, "C": 1, "D": 3, "unassigned": 0, "total": 14}
    assert read_exported_column(spark, output, "tier_summary", "tier") == list("ABCD")

    historical_value.run_fixed_tiers(spark, shop, output, thresholds=(1, 50))
    tier_sizes = collect_as_dict(
        read_report(spark, output, "tier_sizes"), "tier", "n_customers"
    )
    assert tier_sizes == {"C": 1, "B": 3, "A": 1}


@pytest.mark.parametrize("form", ["table", "workbook"])
def test_retention_job_writes_counts_and_retention_matrix(
    spark, shop, tmp_path, output, form
):
    if form == "table":
        string_df = shop.selectExpr(*[f"string({name})" for name in shop.columns])
        export = string_df.toDF(*INVOICE_EXPORT.names)
    else:
        path = tmp_path / "export.xlsx"
        path.write_bytes(
            sample_data.make_workbook({"Sales": [EXPORT_HEADERS, *shop.collect()]})
        )
        export = WorkbookSheet(str(path), "Sales")
    retention.run_cohort_retention(spark, export, output)
    assert collect_rows(read_report(spark, output, "distinct_counts")) == [(5, 12, 4)]
    assert collect_rows(read_report(spark, output, "repeat_rate"), "repeat_rate") == [
        (1.0,)
    ]
    assert collect_rows(spark.read.csv(f"{output}/retention_matrix", header=True)) == [
        ("2011-01-01", "2", "1.0", "0.5", "0.5"),
        ("2011-02-01", "1", "1.0", "1.0", None),
        ("2011-03-01", "2", "1.0", None, None),
    ]


def test_rule_jobs_filter_by_country_and_write_intermediate_reports(
    spark, shop, output
):
    rules = basket_rules.run_market_study(spark, shop, output, "DE", min_support=0.3)
    assert rules.count() == 12
    basket_sizes = collect_rows(read_report(spark, output, "basket_sizes"))
    assert basket_sizes == [("1002", 3), ("1003", 1), ("1007", 1)]
    basket_counts = collect_as_dict(
        read_report(spark, output, "product_basket_counts"), "stock_code", "n_baskets"
    )
    assert basket_counts == {"A": 2, "B": 1, "D": 1, "POST": 1, None: 5}
    assert read_report(spark, output, "frequent_itemsets").count() == 8

    other_output = f"{output}/other"
    assert collect_rows(
        basket_rules.run_rules(spark, shop, other_output, 0.3, "DE")
    ) == collect_rows(rules)
    assert read_report(spark, other_output, "cleaned_profile").first().n_rows == 6
    for output_dir in (output, other_output):
        assert (
            collect_rows(read_report(spark, output_dir, "top_rules"), "lift")
            == [(3.0,)] * 5
        )


def test_backfill_resumes_after_failure_and_rewrites_only_open_and_requested_months(
    spark, awkward_lines, awkward_dir, output, monkeypatch
):
    side_effects = iter([snapshots._write_snapshots, stop])
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(
            snapshots, "_write_snapshots", lambda *args: next(side_effects)(*args)
        )
        snapshots.run_snapshot_backfill(
            spark, awkward_lines, output, snapshots_per_pass=5
        )
    files_after_failure = list_parquet_files(output)
    assert len({path.parent for path in files_after_failure}) == 5

    expected = run_sql(rfm_queries.RFM_SNAPSHOT_BACKFILL_SQL, awkward_dir)
    resumed = snapshots.run_snapshot_backfill(spark, awkward_lines, output)
    assert_same_table(resumed.toArrow(), expected)
    files_after_resume = list_parquet_files(output)
    assert files_after_failure < files_after_resume

    recomputed = snapshots.run_snapshot_backfill(
        spark, awkward_lines, output, redo=[date(2011, 6, 1)]
    )
    assert_same_table(recomputed.toArrow(), expected)
    rewritten_partitions = {
        path.parent.name for path in files_after_resume ^ list_parquet_files(output)
    }
    assert rewritten_partitions == {
        "as_of=2011-06-01",
        max(path.parent.name for path in files_after_resume),
    }


def test_backfill_rewrites_open_month_when_new_data_arrives(
    spark, awkward_lines, output
):
    partial_lines = awkward_lines.filter("invoice_ts < TIMESTAMP_NTZ '2011-11-10'")
    november_filter = "as_of = DATE '2011-12-01'"
    partial_rows = collect_rows(
        snapshots.run_snapshot_backfill(spark, partial_lines, output).filter(
            november_filter
        )
    )
    rerun_rows = collect_rows(
        snapshots.run_snapshot_backfill(spark, awkward_lines, output).filter(
            november_filter
        )
    )
    full_backfill = snapshots.run_snapshot_backfill(
        spark, awkward_lines, f"{output}/fresh"
    )
    assert (
        partial_rows
        != rerun_rows
        == collect_rows(full_backfill.filter(november_filter))
    )


def test_estimated_scores_use_quantile_edges_within_error_tolerance(spark, output):
    rng, n = random.Random(0), 6000
    lines = [
        make_line(
            customer_id=customer_id,
            price=rng.expovariate(0.01),
            invoice_ts=AS_OF - timedelta(days),
        )
        for customer_id in range(n)
        for days in rng.sample(range(1, 3000), rng.randint(1, 9))
    ]
    scored = rfm_reports.run_estimated_scoring(
        spark, make_lines(spark, lines), output, AS_OF
    )
    customers = scored.collect()
    edges_by_measure = collect_as_dict(
        read_report(spark, output, "score_edges"), "measure", "edges"
    )
    assert len(customers) == n
    for measure, score_column in zip(MEASURES, SCORE_COLUMNS):
        sorted_values, edges = (
            sorted(row[measure] for row in customers),
            edges_by_measure[measure],
        )
        for rank, edge in zip(range(n // 5, n, n // 5), edges, strict=True):
            assert (
                sorted_values[rank - n // 200 - 1]
                <= edge
                <= sorted_values[rank + n // 200 - 1]
            )
        for row in customers:
            quintile = 1 + sum(edge < row[measure] for edge in edges)
            assert row[score_column] == (
                6 - quintile if measure == "recency" else quintile
            )


def test_incremental_totals_match_full_recompute_despite_replays_and_failures(
    spark, awkward_lines, output
):
    lines = sample_data.edge_case_lines()
    random.Random(0).shuffle(lines)
    batches = {"a": lines[:900], "b": lines[900:950], "none": [], "c": lines[950:]}

    def ingest_batch(batch_id):
        return totals_refresh.apply_batch(
            spark, make_lines(spark, batches[batch_id]), output, batch_id
        )

    assert ingest_batch("a") and ingest_batch("b")
    next(Path(output).rglob("*-b/_SUCCESS")).unlink()
    applied = [ingest_batch(batch_id) for batch_id in ("c", "a", "b", "none", "b")]
    assert applied == [True, False, True, True, False]
    assert totals_refresh.list_applied_batches(spark, output) == ["a", "c", "b", "none"]
    expected = customer_totals(clean_lines(awkward_lines, BASIC))
    assert collect_rows(totals_refresh.read_totals(spark, output)) == collect_rows(
        expected, "customer_id", "n_lines", "units", "spend", "first_ts", "last_ts"
    )


def test_later_sheet_replaces_whole_invoices_within_same_file(spark, output):
    def make_sheet(*invoices):
        return [HEADERS, *[make_line(invoice=invoice) for invoice in invoices]]

    workbooks = {
        "a": {
            "old": make_sheet("1", "2", "2", None, "x"),
            "new": make_sheet("2", "3", "3", None, "X"),
        },
        "b": {"old": make_sheet("2"), "new": [HEADERS[1:], make_line(invoice="2")]},
        "c": {"new": make_sheet("1")},
    }
    contents = [
        (name, sample_data.make_workbook(sheets)) for name, sheets in workbooks.items()
    ]
    files = create_local_dataframe(spark, contents, BINARY_FILES.toDDL())
    expected = [("a", "new", row) for row in range(2, 7)] + [
        ("a", "old", row) for row in (2, 5, 6)
    ]
    expected += [("b", "old", 2), ("c", "new", 2)]

    def merge_sheets(*sheets):
        merged = workbook_flows.run_history_merge(spark, files, output, sheets)
        return collect_rows(merged, "file_name", "sheet_name", "sheet_row")

    assert merge_sheets("old", "new") == expected
    assert collect_rows(read_report(spark, output, "merge_2")) == [(3, 1)]
    assert merge_sheets("new") == expected
    assert merge_sheets("old", "new") == expected


def test_same_named_workbooks_in_different_directories_do_not_collide(
    spark, tmp_path, output
):
    for subdir, sheet_name in [("a", "old"), ("b", "new")]:
        (directory := tmp_path / "books" / subdir).mkdir(parents=True)
        (directory / "sales.xlsx").write_bytes(
            sample_data.make_workbook({sheet_name: [HEADERS, make_line()]})
        )
    pattern = str(tmp_path / "books" / "*" / "sales.xlsx")
    merged = workbook_flows.run_history_merge(spark, pattern, output, ["old", "new"])
    assert collect_rows(merged, "file_name", "invoice") == [
        ("a/sales.xlsx", "1"),
        ("b/sales.xlsx", "1"),
    ]


def test_restart_reuses_staged_lines_unless_source_files_changed(
    spark, awkward_dir, output, monkeypatch
):
    files = read_table(spark, awkward_dir, "shop_workbooks")
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(workbook_flows, "clean_lines", stop)
        workbook_flows.run_workbook_segments(spark, files, output, LATER_SHEET, AS_OF)
    staged_files = list_parquet_files(f"{output}/invoice_lines")
    assert collect_rows(
        spark.read.parquet(f"{output}/rejected_files"), "file_name"
    ) == [("torn.xlsx",)]

    customers = workbook_flows.run_workbook_segments(
        spark, files, output, LATER_SHEET, AS_OF
    )
    expected = run_sql(
        f"SELECT * EXCLUDE (cltv) FROM ({CLTV_HISTORICAL_TIERS_SQL})", awkward_dir
    )
    assert_same_table(customers.toArrow(), expected)
    assert list_parquet_files(f"{output}/invoice_lines") == staged_files

    filtered_files = files.filter("file_name != 'south.xlsx'")
    workbook_flows.run_workbook_segments(
        spark, filtered_files, output, LATER_SHEET, AS_OF
    )
    assert not list_parquet_files(f"{output}/invoice_lines") & staged_files
