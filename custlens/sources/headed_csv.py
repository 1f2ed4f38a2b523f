"""CSV reader that resolves columns by header name and supports multiline fields.

Column order may vary between files, and extra columns are ignored. Quotes inside a quoted field
are escaped by doubling, and a backslash is a literal character. An unquoted empty field is null;
a quoted one is an empty string. Multiline files are not splittable, so each is read by one task.
In files with CRLF line endings, a CRLF inside a field is read as LF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from custlens.functions import parsing
from custlens.operators.joins import lookup_join
from custlens.runtime import create_local_dataframe, materialize
from custlens.sources.csv_files import FIELD_PATTERN, parse_field, unquote
from custlens.sources.filesystem import decode_path, read_first_lines, relative_name

# Alternative header names accepted for a column.
ALIASES = {"purchase_date": ("date",)}

_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    # By default a NUL character before a quote would be dropped.
    "charToEscapeQuoteEscaping": '"',
    # With the default nullValue, a quoted empty field would also be read as null.
    "nullValue": "\0null\0",
}
_NUMBER = parsing.DECIMAL_PATTERN + r"(?:[eE][+-]?\d+)?"

# Maximum number of files to open on the driver or prune by path. Distributed scans handle the rest.
_MAX_LISTED_FILES = 10_000


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, or a folder recursively, into valid and rejected records.

    Split the result with :func:`valid_records` and :func:`rejected_records`. A file with a missing
    column produces one rejected row, as does each malformed record; neither fails the job. Files
    with the same column count share a scan, which prunes up to 10,000 of the other files.
    """
    file_name = relative_name(spark, path, decode_path("path"))
    files = materialize(
        _parse_headers(spark, path, schema).withColumn("file_name", file_name)
    )
    valid_files = files.filter("reason IS NULL").drop("reason")
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    rejected_files = files.filter("reason IS NOT NULL").withColumn(
        "record", F.lit(None).cast("string")
    )
    dfs = [rejected_files.select("file_name", *null_cols, "reason", "record")]
    for (width,) in valid_files.select("width").distinct().collect():
        matching_files = valid_files.filter(F.col("width") == width)
        excluded = files.filter(f"reason IS NOT NULL OR width != {width}").take(
            _MAX_LISTED_FILES
        )
        raw_df = _read_raw_fields(spark, path, width).filter(
            ~F.col("path").isin([f.path for f in excluded])
        )
        dfs.append(_cast_records(lookup_join(raw_df, matching_files, ["path"]), schema))
    return reduce(DataFrame.union, dfs)


def valid_records(records: DataFrame) -> DataFrame:
    """Return the valid, typed rows from :func:`read_records`."""
    return records.filter("reason IS NULL").drop("file_name", "reason", "record")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the ``file_name``, ``reason`` and ``record`` of each rejected row.

    ``record`` is null when the entire file was rejected.
    """
    return records.filter("reason IS NOT NULL").select("file_name", "reason", "record")


def _parse_headers(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Validate each file's header against ``schema``.

    Returns the column count (``width``), the indices of the schema columns (``places``) and the
    rejection ``reason``, if any.
    """
    header = F.concat("line", F.lit(","))
    header_names = F.transform(
        F.regexp_extract_all(header, F.lit(f"{FIELD_PATTERN},")), unquote
    )

    def find_indices(column: str) -> Column:
        accepted = [column, *ALIASES.get(column, ())]
        return F.array_compact(
            F.transform("names", lambda name, i: F.when(name.isin(accepted), i))
        )

    errors = [
        F.when(F.size(find_indices(name)) == 0, f"column {name} is missing").when(
            F.size(find_indices(name)) > 1, f"column {name} is named twice"
        )
        for name in schema.names
    ]
    return (
        _read_header_lines(spark, path)
        .withColumn("names", header_names)
        .select(
            "path",
            F.size("names").alias("width"),
            F.array(*[F.get(find_indices(name), 0) for name in schema.names]).alias(
                "places"
            ),
            _concat_errors(errors).alias("reason"),
        )
    )


def _read_header_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's ``path`` and header ``line``.

    A Spark scan cannot stop after a file's first line, so headers of the largest files are read
    directly on the driver. Only files whose header was not obtained that way are scanned.
    """
    listing = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    files_by_size = listing.select("_metadata.file_path", "length").orderBy(
        F.desc("length")
    )
    largest_paths = [
        file.file_path for file in files_by_size.take(_MAX_LISTED_FILES + 1)
    ]
    headers = read_first_lines(spark, largest_paths[:_MAX_LISTED_FILES])
    headers_df = create_local_dataframe(
        spark, headers.items(), "path string, line string"
    ).coalesce(1)
    if len(headers) == len(largest_paths):
        return headers_df
    return headers_df.union(_scan_header_lines(spark, path, skip=list(headers)))


def _scan_header_lines(spark: SparkSession, path: str, skip: list[str]) -> DataFrame:
    lines = spark.read.text(path, recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    indexed_lines = lines.filter(~F.col("_metadata.file_path").isin(skip)).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "value",
        "monotonically_increasing_id() AS position",
    )
    # Adding collect_set makes Spark evaluate min_by without a sort-based aggregation.
    return (
        indexed_lines.groupBy("path")
        .agg(
            F.min_by("value", "position").alias("line"),
            F.collect_set("start").alias("starts"),
        )
        .filter("array_contains(starts, 0)")
        .drop("starts")
    )


def _read_raw_fields(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read each record into a ``fields`` array of strings.

    Records whose field count differs from ``width`` also populate the corrupt record column,
    ``misfit``.
    """
    columns = [f"field_{index}" for index in range(width)]
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in [*columns, "misfit"])
    )
    csv_reader = reader.options(**_OPTIONS, columnNameOfCorruptRecord="misfit")
    return csv_reader.csv(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.array(*columns).alias("fields"),
        "misfit",
    )


def _cast_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast the raw fields to ``schema``, populating ``reason`` and ``record`` only on failure.

    Building the reason with a higher-order function makes Spark split the generated code into
    small methods. A single method would exceed the JVM's JIT size limit and run much slower.
    """
    raw_cols = {
        name: F.get("fields", F.get("places", i)) for i, name in enumerate(schema.names)
    }
    typed_df = records.withColumns(
        {f.name: _parse_value(raw_cols[f.name], f.dataType) for f in schema}
    )
    parse_failed = F.array(
        *[F.isnull(name) & (text != "") for name, text in raw_cols.items()]
    )
    errors = F.lit([f"unreadable {name}" for name in schema.names])
    reason = F.when(F.isnotnull("misfit"), "wrong number of fields").when(
        F.array_contains(parse_failed, True),
        F.array_join(F.filter(errors, lambda _, i: F.get(parse_failed, i)), "; "),
    )
    record = F.when(F.isnotnull("reason"), F.coalesce("misfit", F.to_json("fields")))
    return typed_df.withColumn("reason", reason).select(
        "file_name", *schema.names, "reason", record
    )


def _parse_value(text: Column, data_type: DataType) -> Column:
    match data_type.typeName():
        case "string":
            return text
        case "double":
            number = parsing.parse_as(text, _NUMBER, "double")
            return F.when(F.abs(number) < float("inf"), number)
    return parse_field(text, data_type)


def _concat_errors(errors: list[Column]) -> Column:
    return F.nullif(F.concat_ws("; ", *errors), F.lit(""))
