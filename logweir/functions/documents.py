"""Strict JSON parsing.

``from_json`` alone is lenient: it accepts single quotes, ignores trailing text and returns
the leading fields of a truncated document. These parsers return null in all of those cases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    when,
    xxhash64,
    zip_with,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The _NEXT_* patterns match from the end of the previous match through the next number or non-key string.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_JSON_STRING_PATTERN})*+)(-?\d[\d.eE+-]*+)'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}\s*+:)*+){_JSON_STRING_PATTERN}'
)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object."""
    return text.rlike(r"\A\s*\{") & _is_single_json_document(text)


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct with ``schema``. A type mismatch nulls only the affected field."""
    return when(is_json_object(text), from_json(text, schema, _STRICT_JSON_OPTIONS))


def parse_object_array(text: Column, schema: str, key: str | None = None) -> Column:
    """Parse the objects in a top-level JSON array, or in the array under ``key`` if given.

    Each object is parsed separately and only for the fields in ``schema``, so other array content cannot corrupt it.
    """

    def extract_elements(document: Column) -> Column:
        if key:
            return from_json(document, f"`{key}` ARRAY<STRING>", _STRICT_JSON_OPTIONS)[
                key
            ]
        return from_json(document, "ARRAY<STRING>", _STRICT_JSON_OPTIONS)

    def parse_element(element: Column, masked_element: Column) -> Column:
        return when(
            masked_element.startswith("{"),
            from_json(element, schema, _STRICT_JSON_OPTIONS),
        )

    # Blank out string values so that a string containing JSON is not mistaken for an object.
    masked_elements = extract_elements(
        regexp_replace(text, _NEXT_STRING_VALUE_PATTERN, '$1""')
    )
    is_valid = (
        is_json_object(text)
        if key
        else text.rlike(r"\A\s*\[") & _is_single_json_document(text)
    )
    return when(
        is_valid,
        array_compact(zip_with(extract_elements(text), masked_elements, parse_element)),
    )


def member_text_sql(parsed: str, document: str, key: str) -> str:
    """Build SQL that restores the original number formatting in a JSON field parsed as a string.

    Spark converts numbers through a double, so 1741478400.25 becomes ``1.74147840025E9``. The rare values that may be
    affected are reparsed from a copy of the document in which each number is quoted and prefixed with a sentinel.
    """
    sentinel = f"concat('#', xxhash64({document}), '#')"
    quoted = f"""regexp_replace({document}, r'{_NEXT_NUMBER_PATTERN}', concat('$1"', {sentinel}, '$2"'))"""
    reparsed = f"from_json({quoted}, '{key} STRING').{key}"
    restored = (
        f"""regexp_replace({reparsed}, concat('"?', {sentinel}, '([^"]+)"?'), '$1')"""
    )
    reparse_pattern = r'\A(?:[\[{]|(?:-?\d+\.\d+(?:E-?\d+)?|"-?Infinity"|0)\z)'
    return f"if({parsed} RLIKE r'{reparse_pattern}', {restored}, {parsed})"


def variant_as_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string. Other types yield null, even if they could be cast."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def variant_as_integer(value: Column) -> Column:
    """Return a variant's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _is_single_json_document(text: Column) -> Column:
    # In "[text,sentinel]", the sentinel parses as the second element only if text is exactly one valid JSON value.
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    return get(from_json(wrapped, "ARRAY<STRING>", _STRICT_JSON_OPTIONS), 1).eqNullSafe(
        sentinel
    )
