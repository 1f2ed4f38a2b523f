"""Strict parsing of CSV files with one record per line and a fixed column order.

Spark's CSV reader partially parses malformed lines, validates only the columns a query selects,
and silently drops blank-looking lines. This module either parses a line in full or reports it
verbatim as malformed. Fields may be quoted but cannot span lines, which keeps large files
splittable across tasks. See :mod:`custlens.sources.headed_csv` for a more flexible reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from custlens.functions import parsing
from custlens.schemas import TEXT_FILES, require_schema
from custlens.sources.filesystem import decode_path, relative_name

FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder as ``file_name`` and ``line`` rows, skipping headers. Large files are split."""
    lines = spark.read.text(folder, lineSep="\n").selectExpr(
        "value AS line",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS position",
    )
    first_in_split = F.min("position").over(Window.partitionBy("path", "split_start"))
    file_name = relative_name(spark, folder, decode_path("path"))
    return (
        lines.withColumn("first_position", first_in_split)
        .filter("split_start > 0 OR position > first_position")
        .select(file_name.alias("file_name"), "line")
    )


def split_text_lines(files: DataFrame) -> DataFrame:
    """Explode each ``file_text`` into ``file_name`` and ``line`` rows, skipping the header."""
    lines = require_schema(files, TEXT_FILES).select(
        "file_name", F.posexplode(F.split("file_text", "\n")).alias("position", "line")
    )
    # Repartition so that large files are parsed in parallel; parsing costs far more than the shuffle.
    return (
        lines.filter("position > 0")
        .repartition("file_name", "position")
        .drop("position")
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-empty line into ``file_name`` and typed columns, or ``bad_line`` if malformed.

    Empty fields are valid and parse as null.
    """
    line_pattern = parsing.anchor_pattern(",".join([FIELD_PATTERN] * len(schema)))
    raw_cols = {
        f"_text_{index}": unquote(F.regexp_extract("line", line_pattern, index + 1))
        for index in range(len(schema))
    }
    typed_cols = {
        f"_value_{index}": parse_field(F.col(raw_col), field.dataType)
        for index, (raw_col, field) in enumerate(zip(raw_cols, schema))
    }
    all_parsed = " AND ".join(
        f"({r} = '' OR {t} IS NOT NULL)" for r, t in zip(raw_cols, typed_cols)
    )
    validated = (
        lines.filter(~F.col("line").isin("", "\r"))
        .withColumn("line", F.regexp_replace("line", r"\r\z", ""))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("_good", F.col("line").rlike(line_pattern) & F.expr(all_parsed))
    )
    return validated.selectExpr(
        "file_name",
        *[
            f"IF(_good, {col}, NULL) AS `{name}`"
            for col, name in zip(typed_cols, schema.names)
        ],
        "IF(_good, NULL, line) AS bad_line",
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the well-formed rows from :func:`parse_lines`."""
    return parsed.filter("bad_line IS NULL").drop("bad_line")


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines from :func:`parse_lines` with their source file names."""
    return parsed.filter("bad_line IS NOT NULL").select("file_name", "bad_line")


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``FIELD_PATTERN`` match and unescape doubled quotes."""
    return F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Strictly parse a field as ``data_type``, returning null if it is empty or malformed."""
    match type_name := data_type.simpleString():
        case "string":
            return F.nullif(text, F.lit(""))
        case "int" | "bigint":
            return parsing.parse_as(text, parsing.INTEGER_PATTERN, type_name)
        case "double":
            return parsing.parse_number(text)
        case "date":
            return parsing.parse_as(text, parsing.ISO_DATE_PATTERN, type_name)
        case "timestamp_ntz":
            return parsing.parse_as(
                text, parsing.ISO_DATE_PATTERN + "(?:[ T][0-9:.]+Z?)?", type_name
            )
    raise ValueError(f"CSV fields cannot be read as {type_name}")
