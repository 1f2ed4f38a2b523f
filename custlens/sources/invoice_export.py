"""Parsing for the shop's invoice export format, which has string columns and different headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.functions.parsing import anchor_pattern, parse_number, parse_time
from custlens.schemas import INVOICE_EXPORT, INVOICE_LINES, require_schema

_AMOUNT_PATTERN = r"-?\d+(?:\.\d+)?"
# IDs exported from a floating-point column have a decimal suffix, e.g. 7042.0.
_CUSTOMER_ID_PATTERN = r"(\d+)(?:\.0+)?"


def _parse_amount(text: Column) -> Column:
    return parse_number(text, _AMOUNT_PATTERN)


def _parse_customer_id(text: Column) -> Column:
    return F.regexp_extract(text, anchor_pattern(_CUSTOMER_ID_PATTERN), 1).try_cast(
        "long"
    )


_PARSERS = {
    "quantity": _parse_amount,
    "invoicedate": parse_time,
    "unitprice": _parse_amount,
    "customerid": _parse_customer_id,
}


def conform(export: DataFrame) -> DataFrame:
    """Rename and cast columns to the standard schema, and count each row's parse failures.

    Null, empty and ``NaN`` values count as missing. Missing and unparseable values become null.
    Rows with a parse failure also keep all their raw values in the ``received`` struct.
    """
    parsed = require_schema(export, INVOICE_EXPORT).withColumns(
        {f"parsed_{name}": parse(F.trim(name)) for name, parse in _PARSERS.items()}
    )
    missing_pattern = anchor_pattern(" *(?i:nan)? *")
    failure_flags = [
        F.when(
            F.col(f"parsed_{name}").isNull() & ~F.col(name).rlike(missing_pattern), 1
        ).otherwise(0)
        for name in _PARSERS
    ]
    return parsed.withColumn("n_unreadable", sum(failure_flags)).select(
        *[
            F.col(f"parsed_{source}" if source in _PARSERS else source).alias(target)
            for source, target in zip(INVOICE_EXPORT.names, INVOICE_LINES.names)
        ],
        "n_unreadable",
        F.when(F.col("n_unreadable") > 0, F.struct(*INVOICE_EXPORT.names)).alias(
            "received"
        ),
    )


def unparseable_rows(conformed: DataFrame) -> DataFrame:
    """Return the raw values of the rows in which :func:`conform` found a parse failure."""
    return conformed.filter("n_unreadable > 0").select("received.*")
