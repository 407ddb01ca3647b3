"""Parsers for the Korean sensor labels of each kind.

All parsers work on the raw text as sent: nothing is trimmed, two adjacent
separators give an empty token, a missing token gives null and a pattern
that does not match gives ''. A null label gives null in every part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix that marks a "new" unit in a generation label.
NEW_UNIT_PREFIX = "신"
# First digit run of the first label token: the unit number.
UNIT_DIGITS = r"[0-9]+"
# Monitoring post: the text between "ERMS-" and the last "(MS-<digits>)".
POST_LOCATION = r"(?s)ERMS-(.*)\(MS-[0-9]+\)"
# Outfall quantity: the text after the first "-", up to "(" or the end.
OUTFALL_TYPE = r"(?s)-(.*?)(\(|\z)"


def _tokens(label: Column, sep: str) -> Column:
    return F.split(label, sep, -1)


def unit_number(label: Column) -> Column:
    """Unit number of a generation label, e.g. '신고리1호기 ...' -> '신1'.

    The first run of digits of the first space-separated token, prefixed with
    '신' when that token starts with it; '' when the token has no digit.
    """
    first = F.get(_tokens(label, " "), 0)
    digits = F.regexp_extract(first, UNIT_DIGITS, 0)
    return F.when(first.startswith(NEW_UNIT_PREFIX), F.concat(F.lit(NEW_UNIT_PREFIX), digits)).otherwise(digits)


def component(label: Column) -> Column:
    """Second space-separated token of a generation label, or null."""
    return F.get(_tokens(label, " "), 1)


def measure(label: Column) -> Column:
    """Third space-separated token of a generation label, or null."""
    return F.get(_tokens(label, " "), 2)


def pwr_token_count(label: Column) -> Column:
    """Number of space-separated tokens of a generation label."""
    return F.size(_tokens(label, " "))


def monitor_location(label: Column) -> Column:
    """Location of a radiation monitoring post label, '' when it does not match."""
    return F.regexp_extract(label, POST_LOCATION, 1)


def water_location(label: Column) -> Column:
    """First hyphen-separated part of an intake/outfall water label."""
    return F.get(_tokens(label, "-"), 0)


def water_parameter(label: Column) -> Column:
    """Second hyphen-separated part of a water label, null without a hyphen."""
    return F.get(_tokens(label, "-"), 1)


def water_part_count(label: Column) -> Column:
    """Number of hyphen-separated parts of a water label."""
    return F.size(_tokens(label, "-"))


def wastewater_type(label: Column) -> Column:
    """Measured quantity of an outfall label, e.g. '방류구-T-N(mg/L)' -> 'T-N'."""
    return F.regexp_extract(label, OUTFALL_TYPE, 1)
