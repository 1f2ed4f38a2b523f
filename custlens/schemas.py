"""Input table schemas and the schema validation applied to every job's input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INVOICE_LINES = _build_schema(
    invoice=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=DoubleType(),
    invoice_ts=TimestampNTZType(),
    price=DoubleType(),
    customer_id=LongType(),
    country=StringType(),
)
INVOICE_EXPORT = _build_schema(
    invoiceno=StringType(),
    stockcode=StringType(),
    description=StringType(),
    quantity=StringType(),
    invoicedate=StringType(),
    unitprice=StringType(),
    customerid=StringType(),
    country=StringType(),
)
USERS = _build_schema(
    uid=LongType(),
    reg_date=TimestampNTZType(),
    device=StringType(),
    gender=StringType(),
    country=StringType(),
    age=IntegerType(),
)
PURCHASES = _build_schema(purchase_date=DateType(), uid=LongType(), price=DoubleType())
SEGMENT_PATTERNS = _build_schema(
    rule_id=LongType(), code_pattern=StringType(), segment_name=StringType()
)
BINARY_FILES = _build_schema(file_name=StringType(), file_bytes=BinaryType())
TEXT_FILES = _build_schema(file_name=StringType(), file_text=StringType())

# Maps each declared type to the other source types that may be cast to it.
_COMPATIBLE_TYPES = {
    "integer": {"byte", "short", "long"},
    "long": {"byte", "short", "integer"},
    "double": {"byte", "short", "integer", "long", "decimal"},
    "timestamp_ntz": {"date", "timestamp"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the ``schema`` columns of ``df``, or raise an error listing all mismatches."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        actual = actual_types.get(field.name)
        expected = field.dataType.typeName()
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual.typeName() not in {expected, *_COMPATIBLE_TYPES.get(expected, ())}:
            errors.append(f"column {field.name} is {actual.typeName()}, not {expected}")
    if errors:
        raise SchemaError("Unexpected input: " + "; ".join(errors))
    return df.selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
    )
