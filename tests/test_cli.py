from __future__ import annotations

import inspect

import pytest

from custlens import cli
from custlens.sources.inputs import CsvFiles, WorkbookSheet
from tests.support import collect_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def test_every_required_parameter_has_cli_option():
    for handler in [
        *cli.JOBS.values(),
        *[handler for _, handler in cli.STREAMS.values()],
    ]:
        parameters = inspect.signature(handler).parameters.values()
        required = {p.name for p in parameters if p.default is p.empty}
        assert required - cli.OPTIONS.keys() == {"spark"}


def test_every_command_has_help(capsys):
    for command in [[], *[[name] for name in (*cli.JOBS, *cli.STREAMS)]]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*command, "--help"])
        assert "usage: custlens" in capsys.readouterr().out


def test_source_and_target_types_are_parsed_from_prefix(tmp_path):
    assert cli.parse_source("s3a://shop/lines") == "s3a://shop/lines"
    assert cli.parse_source("csv:s3a://shop/users") == CsvFiles("s3a://shop/users")
    assert cli.parse_source("xlsx:books#Year 1") == WorkbookSheet("books", "Year 1")
    # Dummy connection details, used only by this test.
    (config_path := tmp_path / "shop.toml").write_text(
        'url = "jdbc:none:shop"\nuser = "analyst"'
    )
    target = cli.parse_target(f"db:{config_path}#customers")
    assert (target.database.url, target.database.options) == (
        "jdbc:none:shop",
        {"user": "analyst"},
    )
    assert target.name == "customers"
    assert cli.parse_source(f"db:{config_path}#SELECT 1").divide_by == ()
    partitioned_source = cli.parse_source(
        f"db:{config_path}?divide_by=day,uid#SELECT 1"
    )
    assert partitioned_source.divide_by == ("day", "uid")


def test_cli_options_are_passed_to_job(spark, shop, tmp_path, output, capsys):
    shop.write.parquet(lines_path := str(tmp_path / "lines"))
    cli.main(
        [
            "export-members",
            "--lines",
            lines_path,
            "--output",
            output,
            "--as-of",
            "2011-01-20",
        ]
    )
    assert "new_customers" in capsys.readouterr().out
    members_df = spark.read.csv(f"{output}/segment_members", header=True)
    assert collect_rows(members_df, "customer_id", "recency") == [("1", "9")]


def test_schema_mismatch_exits_with_readable_error(awkward_dir, output):
    with pytest.raises(
        SystemExit, match="custlens: Unexpected input: column invoice is missing"
    ):
        cli.main(
            ["rules", "--lines", f"{awkward_dir}/app_users.parquet", "--output", output]
        )


def test_runs_query_and_stream_by_name(spark, shop, tmp_path, output):
    shop.write.parquet(lines_path := str(tmp_path / "invoice_lines.parquet"))
    cli.main(
        ["query", "--name", "cohort_sizes", "--data", str(tmp_path), "--output", output]
    )
    assert spark.read.parquet(f"{output}/cohort_sizes").count() == 3
    cli.main(["stream-clean-lines", "--folder", lines_path, "--output", output])
    assert spark.read.parquet(f"{output}/clean_lines").count() == 14
