"""Strictly typed JSON accessors built on Spark's variant type.

``from_json`` coerces any value to a string and drops an entire array if one element is invalid. A
variant preserves each value's JSON type, so a type mismatch nulls only the affected value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossbook.schemas import MONEY

# Variant types for JSON integers. Values beyond 64 bits are parsed as high-precision decimals.
_INTEGER_TYPES = r"BIGINT|DECIMAL\((19|[23][0-9]),0\)"

# Spark parses integers of 39 or more digits as doubles. Capture the text before the next one, then the integer itself.
_LONG_INTEGER = r"-?[1-9]\d{38,}+(?![.eE]|\s*:)"
_UP_TO_LONG_INTEGER = rf'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LONG_INTEGER})[-+.\deE]++)*+)({_LONG_INTEGER})'


def quote_long_integers(text: Column) -> Column:
    """Quote JSON integers that are too large for a variant, to avoid losing precision."""
    return F.when(
        text.rlike(r"\d{39}"), F.regexp_replace(text, _UP_TO_LONG_INTEGER, '$1"$2"')
    ).otherwise(text)


def get_field(value: Column | str, path: str) -> Column:
    """Return the field at a dotted, case-sensitive path, or null if it is missing or JSON null."""
    field = F.try_variant_get(value, f"$.{path}", "variant")
    return F.when(~F.is_variant_null(field), field)


def as_list(value: Column) -> Column:
    """Return a JSON array as an array of variants, or null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other value."""
    return _cast_if_type(value, "STRING", "string")


def as_text(value: Column) -> Column:
    """Return a JSON string or integer as a string, or null for any other value."""
    return _cast_if_type(value, f"STRING|{_INTEGER_TYPES}", "string")


def as_text_list(value: Column) -> Column:
    """Return a JSON array, or a single string or integer, as an array of strings. Other values become null."""
    scalar = as_text(value)
    return F.coalesce(
        F.transform(as_list(value), as_text),
        F.when(scalar.isNotNull(), F.array(scalar)),
    )


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other value."""
    return _cast_if_type(value, "BOOLEAN", "boolean")


def as_int(value: Column) -> Column:
    """Return a JSON integer that fits in 32 bits, or null for any other value."""
    return _cast_if_type(value, "BIGINT", "int")


def as_long(value: Column) -> Column:
    """Return a JSON integer that fits in 64 bits, or null for any other value."""
    return _cast_if_type(value, "BIGINT", "bigint")


def as_money(value: Column) -> Column:
    """Return a JSON number as ``MONEY`` if it is a whole number of cents, or null otherwise."""
    unrounded = _cast_if_type(value, r"BIGINT|DOUBLE|DECIMAL\(.*", "decimal(38,20)")
    rounded = unrounded.try_cast(MONEY)
    return F.when(rounded == unrounded, rounded)


def _cast_if_type(value: Column, type_pattern: str, sql_type: str) -> Column:
    type_matches = F.schema_of_variant(value).rlike(f"^({type_pattern})$")
    return F.when(type_matches, F.try_variant_get(value, "$", sql_type))
