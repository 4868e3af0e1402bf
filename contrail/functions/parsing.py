"""Strict, null-safe parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text patterns the parsers accept, after trimming spaces.
SIGNED_INT_TEXT = r"^[+-]?[0-9]+\z"      # booking passengers: optional sign
MINUS_INT_TEXT = r"^-?[0-9]+\z"          # flight fields: optional minus sign
DECIMAL_TEXT = r"^[0-9]+(\.[0-9]+)?\z"   # ticket price: digits, optional fraction
COMPACT_TS_TEXT = r"^[0-9]{8}-[0-9]{6}\z"  # yyyyMMdd-HHmmss
COMPACT_DATE_TEXT = r"^[0-9]{8}\z"         # yyyyMMdd


def comma_fields(value: Column) -> Column:
    """Split a line at every comma, keeping empty pieces (no quoting)."""
    return F.split(value, ",", -1)


def field(fields: Column, index: int) -> Column:
    """The zero-based ``index``-th piece, or NULL when the line is shorter."""
    return F.get(fields, index)


def int_text(text: Column, allow_plus: bool = False) -> Column:
    """Integer value of ``text`` after trimming spaces, else NULL.

    Accepts an optional minus sign (and a plus sign when ``allow_plus``)
    followed by digits; anything else, including values beyond the integer
    range, gives NULL rather than an error.
    """
    trimmed = F.trim(text)
    pattern = SIGNED_INT_TEXT if allow_plus else MINUS_INT_TEXT
    return F.when(trimmed.rlike(pattern), trimmed.try_cast("int"))


def is_int_text(text: Column, allow_plus: bool = False) -> Column:
    pattern = SIGNED_INT_TEXT if allow_plus else MINUS_INT_TEXT
    return F.coalesce(F.trim(text).rlike(pattern), F.lit(False))


def is_decimal_text(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(DECIMAL_TEXT), F.lit(False))


def decimal_text(text: Column, precision: int = 12, scale: int = 2) -> Column:
    """Decimal value of trimmed ``text`` rounded half up to ``scale`` digits."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT),
                  trimmed.try_cast(f"decimal({precision},{scale})"))


def compact_timestamp(text: Column) -> Column:
    """``yyyyMMdd-HHmmss`` as TIMESTAMP_NTZ; NULL unless it is a real time."""
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    seconds = part(14, 2)
    return F.when(
        text.rlike(COMPACT_TS_TEXT) & (seconds < 60),
        F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2),
                                 part(10, 2), part(12, 2), seconds))


def compact_date(text: Column) -> Column:
    """``yyyyMMdd`` as DATE; NULL unless it is a real date."""
    return F.when(text.rlike(COMPACT_DATE_TEXT), F.try_to_date(text, "yyyyMMdd"))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The DATE of integer parts, or NULL when they name no real date."""
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0),
                                    F.lit(0)).cast("date")


def na_to_null(text: Column) -> Column:
    """Missing-value markers of the on-time files ('NA' and empty) as NULL."""
    return F.when(~text.isin("NA", ""), text)
