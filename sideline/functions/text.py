"""Cleaning of delivered text: dates, numbers and blank strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with a one- or two-digit month and day and a four-digit year.
DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def parse_game_date(raw: Column) -> Column:
    """Month/day/year text to a date; anything else, or an impossible date, is null.

    The pattern guard fixes the shape (one- or two-digit month and day,
    four-digit year); the lenient 'M/d/yyyy' parse then rejects impossible
    dates such as 2/30/2011."""
    text = F.trim(raw)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def is_usable_date(raw: Column) -> Column:
    """True when the delivered date text parses; never null."""
    return F.coalesce(parse_game_date(raw).isNotNull(), F.lit(False))


def blank_to_null(raw: Column) -> Column:
    """Trimmed text, with empty text as null."""
    text = F.trim(raw)
    return F.when(text != "", text)


def decimal_number(raw: Column) -> Column:
    """Trimmed text read as a decimal number; junk such as '-3,5', 'pk' or '45%' is null."""
    text = F.trim(raw)
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def fold_case(raw: Column) -> Column:
    """Lower-cased text without white space around it: the form names are compared in."""
    return F.lower(F.btrim(raw, F.lit(" \t\n\x0b\x0c\r")))


def format_half_points(value: Column) -> Column:
    """A number as short text: no trailing '.0', zero as '0' (never '-0'), e.g. -3, 3.5."""
    cleaned = F.when(value == 0, F.lit(0.0)).otherwise(value)
    return F.regexp_replace(F.format_string("%s", cleaned), r"\.0$", "")


def signed_half_points(value: Column) -> Column:
    """As format_half_points, with '+' before a positive number."""
    text = format_half_points(value)
    return F.when(value > 0, F.concat(F.lit("+"), text)).otherwise(text)
