"""Validation rules for delivered CSV lines, implemented as column expressions.

Spark's CSV reader applies a declared schema by position, repairs stray quotes and parses `1,000.50`
as a number. That is too permissive for ledger data, so lines are validated here: columns are mapped
using each file's header, and a line is rejected if any value does not match its declared type.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from ledgermatch.functions import exact_column

QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'"({QUOTED_TEXT_PATTERN})"|([^",]*+)'
WELL_FORMED_LINE_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"
UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{FIELD_PATTERN}),)*+"{QUOTED_TEXT_PATTERN}\z'

# Temporary field delimiter used while unquoting a record. It is random to avoid collisions with file content.
FIELD_SENTINEL = f"~{uuid.uuid4().hex[:16]}"

TYPE_PATTERNS = {
    FractionalType: r"\A-?[0-9]{1,15}(?:\.[0-9]+)?\z",
    IntegralType: r"\A-?[0-9]+\z",
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def validate_headers(files: DataFrame, schema: StructType) -> DataFrame:
    """Validate the raw `header` of each file against the columns of `schema`.

    Adds `header_problem` (null if the header is usable), `header_state`, `field_count` and the
    `positions` of the schema columns in the header.
    """
    required_cols = F.lit(schema.names)
    header_text = _strip_carriage_return(F.regexp_replace("header", "\\A\ufeff", ""))
    header_cols = F.col("_names")
    missing_cols = F.array_except(required_cols, header_cols)
    duplicate_cols = F.filter(
        required_cols,
        lambda name: F.size(F.filter(header_cols, lambda other: other == name)) > 1,
    )
    header_error = (
        F.when(header_text.isNull() | (header_text == ""), "missing header")
        .when(header_cols.isNull(), "malformed header")
        .when(
            F.size(missing_cols) > 0,
            F.concat(F.lit("header lacks "), F.array_join(missing_cols, ", ")),
        )
        .when(
            F.size(duplicate_cols) > 0,
            F.concat(F.lit("header repeats "), F.array_join(duplicate_cols, ", ")),
        )
    )
    header_state = (
        F.when(header_error.isNotNull(), "unusable")
        .when(header_cols == required_cols, "standard")
        .otherwise("rearranged")
    )
    return files.withColumn("_names", _fields(header_text)).select(
        *files.columns,
        header_error.alias("header_problem"),
        header_state.alias("header_state"),
        F.size(header_cols).alias("field_count"),
        F.transform(
            required_cols,
            lambda name: F.array_position(header_cols, name).cast("int") - 1,
        ).alias("positions"),
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each `line_text` using the header metadata on its row. Empty lines are dropped.

    Adds `record`, a struct of the typed values, and `reason`, which is null for a valid line.
    """
    fields = F.col("_fields")
    field_count_error = F.format_string(
        "expected %d fields, found %d", "field_count", F.size(fields)
    )
    line_error = F.coalesce(
        "header_problem",
        F.when(F.col("line_text") == F.col("header"), "repeated header"),
        F.when(~F.is_valid_utf8("line_text"), "not UTF-8"),
        F.when(fields.isNull(), "stray or unclosed quote"),
        F.when(F.size(fields) != F.col("field_count"), field_count_error),
    )
    non_empty_lines = lines.filter(~F.col("line_text").isin("", "\r"))
    with_fields = non_empty_lines.withColumn(
        "_fields", _fields(_strip_carriage_return(F.col("line_text")))
    )
    raw_values = [
        F.get(fields, F.get("positions", index)) for index in range(len(schema))
    ]
    return _parse_values(with_fields, raw_values, schema, line_error).drop("_fields")


def _parse_values(
    df: DataFrame, raw_values: Sequence[Column], schema: StructType, *errors: Column
) -> DataFrame:
    """Cast `raw_values` to `schema`, adding `record` and `reason`. `errors` take precedence over cast errors."""
    typed_cols = {
        f"_typed_{field.name}": _cast_text(text, field.dataType)
        for text, field in zip(raw_values, schema)
    }
    values = [exact_column(name) for name in typed_cols]
    cast_errors = [
        F.when(value.isNull() & (text != ""), f"bad {field.name}")
        for value, text, field in zip(values, raw_values, schema)
        if not isinstance(field.dataType, StringType)
    ]
    record = F.struct(*(value.alias(name) for value, name in zip(values, schema.names)))
    reason = F.coalesce(*errors, *cast_errors)
    return (
        df.withColumns(typed_cols)
        .withColumns({"record": record, "reason": reason})
        .drop(*typed_cols)
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has a stray or unclosed quote.

    The whole line is unquoted at once, using `FIELD_SENTINEL` as the delimiter.
    Unquoting column by column makes the generated code too long for the JVM to compile.
    """
    delimited = F.regexp_replace(
        F.concat(F.lit(","), line), f",(?:{FIELD_PATTERN})", f"{FIELD_SENTINEL}$1$2"
    )
    unquoted = F.split(
        F.replace(
            F.substr(delimited, F.lit(len(FIELD_SENTINEL) + 1)), F.lit('""'), F.lit('"')
        ),
        FIELD_SENTINEL,
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(WELL_FORMED_LINE_PATTERN), unquoted
    )


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    for base_type, pattern in TYPE_PATTERNS.items():
        if isinstance(data_type, base_type):
            return F.when(text.rlike(pattern), text.try_cast(data_type))
    raise TypeError(f"CSV columns cannot be of type {data_type.simpleString()}")
