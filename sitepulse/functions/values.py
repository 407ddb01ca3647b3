"""Typed readings: observation times and numeric values from raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with no exponent or separators.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The expected observation time layout: yyyy-MM-dd HH:mm.
OBS_TIME_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"

# Other layouts in use: yyyy/MM/dd HH:mm and yyyyMMddHHmm.
SLASHED_TIME_LAYOUT = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}\z"
PACKED_TIME_LAYOUT = r"^[0-9]{12}\z"


def typed_value(text: Column) -> Column:
    """The reading as a double, or null when the trimmed text is not a plain number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.cast("double"))


def typed_time(text: Column) -> Column:
    """The observation time as a zone-less timestamp, or null for any other layout."""
    return F.when(text.rlike(OBS_TIME_LAYOUT), text.try_cast("timestamp_ntz"))


def any_time(text: Column) -> Column:
    """The observation time in any layout that sites use: yyyy-MM-dd HH:mm, yyyy/MM/dd HH:mm or yyyyMMddHHmm."""
    packed = F.regexp_replace(text, r"^(....)(..)(..)(..)(..)$", "$1-$2-$3 $4:$5")
    # Most times are in the first layout and need no other test.
    return (
        F.when(text.rlike(OBS_TIME_LAYOUT), text.try_cast("timestamp_ntz"))
        .when(text.rlike(SLASHED_TIME_LAYOUT), F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"))
        .when(text.rlike(PACKED_TIME_LAYOUT), packed.try_cast("timestamp_ntz"))
    )


def integer_index(text: Column) -> Column:
    """A snapshot row index read as an integer (text order would put 10 before 2)."""
    return text.try_cast("long")


def plain_number(text: Column) -> Column:
    """A number that may carry thousands separators, e.g. '71,234' -> 71234.0."""
    return typed_value(F.regexp_replace(text, ",", ""))
