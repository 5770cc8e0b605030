"""Parsing for the claim wire format (one JSON object per line or message), shared by both ingestion paths.

Spark can read any JSON value as a string, but then can't distinguish 12.5 from "12.5", and it normalizes numbers: 1.10
becomes 1.1. The relevant tokens are therefore tagged before parsing. Tagging never changes whether the JSON is valid.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from claimtide import schemas
from claimtide.functions.costly import with_expensive_columns


class ParseSpec(NamedTuple):
    """The schema for a JSON object, and an optional regex pattern and replacement that tag tokens before parsing."""

    fields: DataType
    tagging: tuple[str, str] | None = None


_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Convert each number to a string delimited by noncharacters, which Unicode reserves for internal use.
_OPEN, _CLOSE = "\ufdd0\ufdef", "\ufdef\ufdd1"
_TAG_NUMBERS = (
    rf'\G((?:[^"\d-]++|"{_STRING_TAIL_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*+:)',
    f'$1"{_OPEN}$2{_CLOSE}"',
)

# Prefix every string, including field names, with "s", which no other JSON value starts with.
_TAG_STRINGS = rf'\G([^"]*+")({_STRING_TAIL_PATTERN})', "$1s$2"

CLAIM_SPEC = ParseSpec(
    schemas.columns(**dict.fromkeys(schemas.CLAIM.names, schemas.TEXT)), _TAG_NUMBERS
)
KEY_SPEC = ParseSpec(schemas.columns(sclaim_id=schemas.TEXT), _TAG_STRINGS)
TIME_SPEC = ParseSpec(schemas.columns(submitted_at=schemas.TEXT))
ALL_FIELDS_SPEC = ParseSpec(MapType(schemas.TEXT, schemas.TEXT), _TAG_STRINGS)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*\z")


def decode_message(value: Column) -> Column:
    """Decode a message payload as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(value.cast("string"))


def with_parsed_json(df: DataFrame, text: Column, spec: ParseSpec) -> DataFrame:
    """Add an ``object`` column with ``text`` parsed using ``spec``; null unless it is exactly one valid JSON object.

    ``from_json`` ignores trailing content after the first value. The input is therefore parsed as the first item of
    a two-item array in an envelope, where trailing content causes a syntax error or an extra item. The input could
    close that array itself, so any containing ``]`` must also parse as an object field, where a stray bracket fails.
    """
    closes_array = (
        text.contains("]")
        & F.json_object_keys(F.concat(F.lit('{"member":'), text, F.lit("}"))).isNull()
    )
    tagged = F.regexp_replace(text, *spec.tagging) if spec.tagging else text
    envelope = F.from_json(
        F.when(~closes_array, F.concat(F.lit('{"items":['), tagged, F.lit(",null]}"))),
        schemas.columns(items=ArrayType(spec.fields), broken=schemas.TEXT),
        _STRICT_JSON_OPTIONS,
    )
    parsed_object = F.expr(
        "if(envelope.broken is null and size(envelope.items) = 2, envelope.items[0], null)"
    )
    return with_expensive_columns(df, envelope=envelope).select(
        *df.columns, parsed_object.alias("object")
    )


def extract_claim_fields(claim: Column) -> list[Column]:
    """Extract the seven raw claim columns from an object parsed with ``CLAIM_SPEC``.

    Field names are case-sensitive. Only JSON numbers are accepted as amounts. A non-string value in a string field
    is serialized as compact JSON, preserving the original number formatting.
    """

    def strip_tags(value: Column) -> Column:
        return F.when(
            value.contains(_OPEN), F.regexp_replace(value, f'"?{_OPEN}|{_CLOSE}"?', "")
        ).otherwise(value)

    fields = {name: strip_tags(claim[name]) for name in schemas.CLAIM.names}
    tagged_amount = claim["billed_amount"]
    amount_text = F.when(
        tagged_amount.startswith(_OPEN), F.btrim(tagged_amount, F.lit(_OPEN + _CLOSE))
    )
    fields["billed_amount"] = amount_text.try_cast("double")
    return [value.alias(name) for name, value in fields.items()]


def extract_claim_key(key: Column) -> Column:
    """Extract the claim ID from an object parsed with ``KEY_SPEC``; null unless it is a non-empty JSON string."""
    tagged_id = key["sclaim_id"]
    return F.when(
        tagged_id.startswith("s"), F.nullif(F.substr(tagged_id, F.lit(2)), F.lit(""))
    )


def find_drifted_fields(fields: Column) -> Column:
    """Return the names of unknown or incorrectly typed fields in a claim parsed with ``ALL_FIELDS_SPEC``."""

    def is_drifted(name: Column, value: Column) -> Column:
        # A number that overflows a double is rendered as "Infinity", including the quotes.
        has_valid_type = F.when(
            name == "sbilled_amount", value.rlike(r'\A[-"\d]')
        ).otherwise(value.startswith("s"))
        return ~(
            name.isin([f"s{field}" for field in schemas.CLAIM.names])
            & (value.isNull() | has_valid_type)
        )

    return F.transform(
        F.map_keys(F.map_filter(fields, is_drifted)),
        lambda name: F.substr(name, F.lit(2)),
    )
