"""Strict parsing of strings into typed values. Malformed input returns null and never raises.

Spark's casts are too lenient for ingestion: they accept ``Infinity`` and ``6d`` as numbers and
``2011`` as a date. Each function therefore validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)"
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
ISO_TIMESTAMP_PATTERN = ISO_DATE_PATTERN + r" \d{2}:\d{2}:\d{2}"
US_TIMESTAMP_PATTERN = r"(\d{1,2})/(\d{1,2})/((?!0000)\d{4}) (\d{1,2}:\d{2})"


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string. Using ``$`` would allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def parse_as(text: Column, pattern: str, data_type: str) -> Column:
    """Cast strings that match ``pattern``. Invalid dates and integer overflows return null."""
    return F.when(text.rlike(anchor_pattern(pattern)), text.try_cast(data_type))


def parse_number(text: Column, pattern: str = DECIMAL_PATTERN) -> Column:
    """Parse a finite double, rejecting numbers over 308 digits, which can overflow to infinity."""
    return parse_as(text, rf"(?![+-]?0*+\d{{309}})(?:{pattern})", "double")


def parse_time(text: Column) -> Column:
    """Read ``2011-03-07 09:05:00`` or, month first, ``3/7/2011 9:05`` as a time without zone."""
    us_pattern = anchor_pattern(US_TIMESTAMP_PATTERN)
    return (
        F.when(text.rlike(anchor_pattern(ISO_TIMESTAMP_PATTERN)), text)
        .when(
            text.rlike(us_pattern), F.regexp_replace(text, us_pattern, "$3-$1-$2 $4:00")
        )
        .try_cast("timestamp_ntz")
    )
