"""Command-line interface with a subcommand per job and stream, plus one for predefined queries."""

from __future__ import annotations

import argparse
import inspect
import tomllib
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from custlens import schemas
from custlens.models.fitting import ConvergenceError
from custlens.operators.forecast import RECENCY_COLUMNS
from custlens.plans import (
    basket_rules,
    concentration,
    customer_table,
    historical_value,
    ingest,
    model_fits,
    persona_tiers,
    predicted_value,
    recommendations,
    retention,
    rfm_reports,
    rule_backtests,
    snapshots,
    totals_refresh,
    value_backtests,
    workbook_flows,
)
from custlens.queries.catalog import all_queries, describe_queries
from custlens.session import build_session
from custlens.sources.inputs import CsvFiles, DatabaseQuery, Source, WorkbookSheet, load
from custlens.sources.jdbc import Database, DatabaseTable
from custlens.sources.outputs import write_table
from custlens.streaming import (
    clean_lines,
    cohort_activity,
    customer_rfm,
    daily_sales,
    persona_value,
    product_baskets,
    signups,
)
from custlens.streaming.common import read_parquet_stream, await_queries


def parse_source(text: str) -> Source:
    """Parse ``PATH`` (Parquet), ``csv:PATH``, ``xlsx:PATH#SHEET`` or ``db:CONNECTION#QUERY``.

    ``db:CONNECTION?divide_by=A,B#QUERY`` specifies the columns used to partition the read.
    """
    scheme, _, location = text.partition(":")
    path, _, fragment = location.partition("#")
    if scheme in ("xlsx", "db") and not fragment:
        raise argparse.ArgumentTypeError(f"{text} lacks the part after '#'")
    match scheme:
        case "csv":
            return CsvFiles(location)
        case "xlsx":
            return WorkbookSheet(path, fragment)
        case "db":
            path, _, partition_cols = path.partition("?divide_by=")
            return DatabaseQuery(
                _connection(path),
                fragment,
                tuple(filter(None, partition_cols.split(","))),
            )
    return text


def parse_target(text: str) -> DatabaseTable:
    """Parse ``db:CONNECTION#TABLE``."""
    source = parse_source(text)
    if not isinstance(source, DatabaseQuery):
        raise argparse.ArgumentTypeError(
            f"{text} is not of the form db:CONNECTION#TABLE"
        )
    return DatabaseTable(source.database, source.query)


def _connection(path: str) -> Database:
    """Load connection settings from a TOML file to keep passwords out of process lists and logs."""
    options = {
        name: str(value)
        for name, value in tomllib.loads(Path(path).read_text()).items()
    }
    return Database(options.pop("url"), options)


def _stream_invoice_lines(
    job: ModuleType,
    spark: SparkSession,
    folder: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    await_queries(
        job.start(
            read_parquet_stream(spark, folder, schemas.INVOICE_LINES), output, interval
        )
    )
    return job.read(spark, output)


def _stream_purchases(
    spark: SparkSession,
    folder: str,
    users: Source,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    stream_df = read_parquet_stream(spark, folder, schemas.PURCHASES)
    await_queries(
        persona_value.start(
            stream_df, load(spark, users, output, "app_users"), output, interval
        )
    )
    return persona_value.read(spark, output)


def _stream_signups(
    spark: SparkSession,
    folder: str,
    price_tiers: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    stream_df = read_parquet_stream(spark, folder, schemas.USERS)
    await_queries(
        signups.start(stream_df, spark.read.parquet(price_tiers), output, interval)
    )
    return signups.read(spark, output)


def _run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a data directory and write the result if an output is given."""
    result_df = all_queries()[name](spark, data)
    return result_df if output is None else write_table(result_df, output, name)


JOBS: dict[str, Callable[..., DataFrame]] = {
    "ingest-workbooks": ingest.run_workbook_ingest,
    "ingest-export": ingest.run_export_ingest,
    "ingest-csv": ingest.run_csv_ingest,
    "ingest-csv-lines": ingest.run_headed_csv_ingest,
    "merge-workbooks": workbook_flows.run_history_merge,
    "workbook-segments": workbook_flows.run_workbook_segments,
    "profile": ingest.run_profile,
    "refresh-totals": totals_refresh.run_totals_refresh,
    "customer-360": customer_table.run_customer_360,
    "rfm-report": rfm_reports.run_rfm_report,
    "segment-profile": rfm_reports.run_segment_profile,
    "export-members": rfm_reports.run_member_export,
    "estimate-scores": rfm_reports.run_estimated_scoring,
    "backfill-snapshots": snapshots.run_snapshot_backfill,
    "shared-core": concentration.run_shared_core,
    "value-report": historical_value.run_value_report,
    "tier-summary": historical_value.run_tier_summary,
    "fixed-tiers": historical_value.run_fixed_tiers,
    "scaled-spread": historical_value.run_scaled_spread,
    "fit-purchases": model_fits.run_purchase_fit,
    "fit-spend": model_fits.run_spend_fit,
    "fit-countries": model_fits.run_country_fits,
    "score": predicted_value.run_scoring,
    "country-forecast": predicted_value.run_country_forecast,
    "predicted-spread": predicted_value.run_predicted_spread,
    "top-buyers": predicted_value.run_top_buyers,
    "backtest-value": value_backtests.run_value_backtest,
    "backtest-spend": value_backtests.run_spend_holdout,
    "cohort-retention": retention.run_cohort_retention,
    "rules": basket_rules.run_rules,
    "market-study": basket_rules.run_market_study,
    "recommend": recommendations.run_recommendations,
    "backtest-rules": rule_backtests.run_rule_holdout,
    "backtest-offers": rule_backtests.run_offer_backtest,
    "persona-quartiles": persona_tiers.run_persona_quartiles,
    "persona-prices": persona_tiers.run_persona_price_tiers,
    "user-values": persona_tiers.run_user_values,
    "query": _run_query,
}
STREAMS: dict[str, tuple[ModuleType, Callable[..., DataFrame]]] = {
    "stream-clean-lines": (clean_lines, partial(_stream_invoice_lines, clean_lines)),
    "stream-daily-sales": (daily_sales, partial(_stream_invoice_lines, daily_sales)),
    "stream-customer-rfm": (customer_rfm, partial(_stream_invoice_lines, customer_rfm)),
    "stream-cohorts": (
        cohort_activity,
        partial(_stream_invoice_lines, cohort_activity),
    ),
    "stream-product-baskets": (
        product_baskets,
        partial(_stream_invoice_lines, product_baskets),
    ),
    "stream-personas": (persona_value, _stream_purchases),
    "stream-signups": (signups, _stream_signups),
}

_SOURCE = {"type": parse_source, "help": parse_source.__doc__.replace("``", "")}

# Any parameter of a command's function that is listed here is exposed as a CLI option.
OPTIONS = {
    "lines": _SOURCE,
    "export": _SOURCE,
    "users": _SOURCE,
    "purchases": _SOURCE,
    "files": {"help": "folder of input files"},
    "folder": {"help": "folder in which Parquet files arrive"},
    "data": {"help": "folder of input tables"},
    "table": {"help": "table to profile, or name of the table to write"},
    "models": {"help": "output folder of fit-purchases and fit-spend"},
    "price_tiers": {"help": "table written by persona-prices"},
    "output": {"help": "folder for tables, exports and reports"},
    "target": {"type": parse_target, "help": "publish to db:CONNECTION#TABLE"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of those below",
    },
    "sheet": {"help": "name of the sheet to read"},
    "sheets": {"nargs": "+", "help": "names of the sheets to merge, oldest first"},
    "delivery": {"help": "unique name of this delivery"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "default: two days after the last sale",
    },
    "cut": {
        "type": datetime.fromisoformat,
        "help": "last moment that may be learned from",
    },
    "weeks": {"type": int, "help": "length of the period to look ahead"},
    "count": {"type": int, "help": "number of customers to list"},
    "redo": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "finished snapshots to rebuild",
    },
    "recency": {
        "choices": list(RECENCY_COLUMNS),
        "help": "what the model takes as recency",
    },
    "country": {"help": "market, spelled exactly as in the data"},
    "segment": {"help": "only this segment"},
    "code": {"help": "only this RFM code"},
    "persona": {"help": "persona to look up"},
    "margin": {"type": float, "help": "share of spend that is profit"},
    "penalty": {"type": float, "help": "weight of the squared parameters in the fit"},
    "min_support": {
        "type": float,
        "help": "share of baskets that makes a set frequent",
    },
    "min_customers": {"type": int, "help": "repeat customers that a country needs"},
    "rank_error": {
        "type": float,
        "help": "share of customers by which an edge may be off",
    },
    "thresholds": {
        "type": float,
        "nargs": 2,
        "help": "highest scaled value of tiers C and B",
    },
    "edges": {
        "type": float,
        "nargs": 3,
        "help": "highest mean price of tiers D, C and B",
    },
    "interval": {"help": "such as '1 minute'; without it, catch up and stop"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, taking each command's defaults and help text from its function."""
    parser = argparse.ArgumentParser(
        prog="custlens", description="Customer analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {name: (job, job) for name, job in JOBS.items()} | STREAMS
    for name, (doc_source, handler) in commands.items():
        text = inspect.getdoc(doc_source).replace(":func:", "").replace("`", "")
        subparser = subparsers.add_parser(
            name,
            help=text.splitlines()[0],
            description=text,
            epilog=describe_queries() if handler is _run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        for parameter in inspect.signature(handler).parameters.values():
            if parameter.name in OPTIONS:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **OPTIONS[parameter.name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    handler = options.pop("run")
    spark_conf = dict(setting.partition("=")[::2] for setting in options.pop("conf"))
    try:
        handler(build_session(settings=spark_conf), **options).show(truncate=40)
    except (schemas.SchemaError, ConvergenceError) as error:
        raise SystemExit(f"custlens: {error}") from error
