"""The CSV format used to export daily billing rows to the serving layer."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    TimestampType,
)

from claimtide import schemas
from claimtide.functions.times import parse_time

# RFC 4180 quoting, with leading and trailing whitespace preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,3})?\z"


def split_fields(line: Column) -> Column:
    """Parse a CSV line into a struct of seven string fields, with empty ones as null. See :func:`has_all_fields`."""
    raw_schema = schemas.columns(
        **dict.fromkeys([*schemas.DAILY_BILLING.names, "_misfit"], schemas.TEXT)
    )
    return F.from_csv(
        line,
        raw_schema.simpleString(),
        CSV_OPTIONS | {"columnNameOfCorruptRecord": "_misfit"},
    )


def has_all_fields(fields: Column) -> Column:
    """Return whether a non-empty line had exactly seven fields."""
    return fields["_misfit"].isNull()


def is_header(fields: Column) -> Column:
    """Return whether a parsed line is a header row."""
    return fields["provider_id"].eqNullSafe("provider_id")


def cast_fields(fields: Column) -> dict[str, Column]:
    """Cast each field to its type in the daily billing schema. Empty or invalid values become null."""
    return {
        field.name: _cast_field(fields[field.name], field.dataType)
        for field in schemas.DAILY_BILLING
    }


def _cast_field(text: Column, data_type: DataType) -> Column:
    # Stricter than a plain cast, which would accept padded numbers, or "yes" as a boolean.
    match data_type:
        case TimestampType():
            return parse_time(text)
        case LongType():
            return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
        case DecimalType():
            return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
        case BooleanType():
            return F.when(
                text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast(data_type)
            )
        case _:
            return text
