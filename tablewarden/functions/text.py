"""Cleansing and strict parsing of string values."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_extract, substring, when

# Unicode whitespace characters, plus the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Sentinel strings (case-insensitive) and placeholder dates that source systems use for missing values.
NULL_STRINGS = ("null", "none", "nan")
ZERO_DATES = ("0000-00-00", "0000-00-00 00:00:00", "00000000")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Spark's built-in ``trim`` removes only U+0020."""
    # Fast path: most values start and end with a visible ASCII character, and checking two bytes is cheaper than a trim.
    first_is_visible, last_is_visible = (
        substring(text.cast("binary"), position, 1).between(b"!", b"~")
        for position in (1, -1)
    )
    return when(first_is_visible & last_is_visible, text).otherwise(
        btrim(text, lit(WHITESPACE))
    )


def equals_ignoring_case(text: Column, *values: str) -> Column:
    """Check whether the entire string matches one of ``values``, ignoring ASCII case."""
    return text.rlike(rf"(?i)\A(?:{'|'.join(map(re.escape, values))})\z")


def is_null_string(text: Column) -> Column:
    return equals_ignoring_case(text, *NULL_STRINGS)


def is_zero_date(text: Column) -> Column:
    return text.isin(*ZERO_DATES)


def parse_count(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint. Return null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))


def parse_key(text: Column) -> Column:
    """Parse the integer part of a numeric string key, e.g. ``' 12.7 '`` as 12. Return null for any other input."""
    return regexp_extract(strip(text), r"\A([0-9]{1,18})(?:\.[0-9]+)?\z", 1).try_cast(
        "long"
    )


def parse_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string as a Gregorian date (years 1 to 9999). Return null if invalid."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD HH:MM:SS string as a ``timestamp_ntz`` (years 1 to 9999). Return null if invalid."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
