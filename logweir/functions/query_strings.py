"""URL query string parsing that matches the web service's behaviour."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, url_decode

from logweir.functions.text import full_match_pattern

DEFAULT_PAGE = 1
DEFAULT_PAGE_SIZE = 10


def get_query_param(query: Column, key: str) -> Column:
    """Return the decoded value of the first valid parameter named ``key``, or '' if there is none.

    A parameter is invalid if it contains a semicolon or a malformed percent escape. Keys may also be URL-encoded.
    """
    key_pattern = "".join(_url_encoded_char_pattern(character) for character in key)
    value_pattern = r"(?:[^&;%]++|%[0-9A-Fa-f]{2})*+"
    return url_decode(
        regexp_extract(
            query, rf"(?:\A|&){key_pattern}(?:=({value_pattern}))?(?:&|\z)", 1
        )
    )


def get_int_query_param(query: Column, key: str, default: int) -> Column:
    """Return the parameter as an integer, or ``default`` if it is missing, zero or malformed."""
    number = regexp_extract(
        get_query_param(query, key), full_match_pattern(r"[+-]?\d{1,18}"), 0
    ).try_cast("bigint")
    return coalesce(nullif(number, lit(0)), lit(default))


def _url_encoded_char_pattern(character: str) -> str:
    literal = r"[ +]" if character == " " else re.escape(character)
    percent_encoded = "".join(f"%{byte:02x}" for byte in character.encode())
    return f"(?:{literal}|(?i:{percent_encoded}))"
