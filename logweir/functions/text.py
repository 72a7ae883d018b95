"""Strict parsers for number and size strings. Invalid input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    find_in_set,
    lit,
    regexp_extract,
    rint,
    rtrim,
    split_part,
    when,
)

ColumnOrName = Column | str

INTEGER = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
SCIENTIFIC_PATTERN = rf"{DECIMAL_PATTERN}(?:[eE][+-]?\d+)?"

# The container runtime reports memory in binary units (base 1024) and traffic in decimal units (base 1000).
_MEMORY_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")
_TRAFFIC_UNITS = ("B", "kB", "MB", "GB", "TB", "PB")


def full_match_pattern(pattern: str) -> str:
    """Anchor a pattern so that it must match the entire string, including line breaks."""
    return rf"(?s)\A(?:{pattern})\z"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign. Unlike a cast, this rejects padding and fractions."""
    return when(text.rlike(full_match_pattern(INTEGER)), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal number. Unlike a cast, this rejects padding, ``NaN`` and suffixes such as ``1d``."""
    return when(
        text.rlike(full_match_pattern(DECIMAL_PATTERN)), text.try_cast("double")
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a field as ``bigint``, ``double`` or ``string``. An empty field yields null."""
    if data_type == "string":
        return when(text != "", text)
    return {"bigint": parse_integer, "double": parse_decimal}[data_type](text)


def parse_percent(text: ColumnOrName) -> Column:
    """Parse a percentage, e.g. ``130.41%`` as 130.41."""
    return parse_decimal(rtrim(text, lit("%")))


def parse_memory(text: ColumnOrName, convert_units: bool = True) -> Column:
    """Parse the used memory from a string like ``1.5GiB / 8GiB``, in MiB, or unscaled if ``convert_units`` is false."""
    amount, exponent = _parse_leading_size(text, _MEMORY_UNITS)
    return (
        amount * F.pow(1024.0, exponent - _MEMORY_UNITS.index("MiB"))
        if convert_units
        else amount
    )


def parse_transferred_bytes(text: ColumnOrName, part_number: int) -> Column:
    """Parse the first or second size in a string like ``3.12MB / 586.9kB``, in bytes."""
    amount, exponent = _parse_leading_size(
        split_part(text, lit(" / "), lit(part_number)), _TRAFFIC_UNITS
    )
    return rint(amount * F.pow(1000.0, exponent))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def _parse_leading_size(
    text: ColumnOrName, units: tuple[str, ...]
) -> tuple[Column, Column]:
    """Return the leading number and the index in ``units`` of the unit that immediately follows it."""
    pattern = rf"\A({DECIMAL_PATTERN})({'|'.join(units)})"
    unit_index = find_in_set(regexp_extract(text, pattern, 2), lit(",".join(units))) - 1
    return regexp_extract(text, pattern, 1).try_cast("double"), unit_index
