"""Strict parsing of fixed-width dates and times, independent of the session's time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"
ISO_TIME = "yyyy-MM-dd HH:mm:ss"

_FIELD_PATTERN = re.compile("yyyy|MM|dd|HH|mm|ss")
_SECONDS_PER_DAY = 86_400


def _shape(pattern: str) -> str:
    """Build an anchored regex for a datetime pattern, with a named group per field."""
    fields = _FIELD_PATTERN.findall(pattern)
    if not {"yyyy", "MM", "dd"} <= set(fields) or len(fields) > len(set(fields)):
        raise ValueError(
            f"{pattern!r} needs yyyy, MM and dd, and may have HH, mm, ss, once each"
        )
    groups = _FIELD_PATTERN.sub(
        lambda field: rf"(?<{field[0]}>\d{{{len(field[0])}}})", re.escape(pattern)
    )
    return rf"\A{groups}\z"


def matches_format(text: Column, pattern: str) -> Column:
    """Return whether the digits and separators match the pattern, without validating the date."""
    return text.rlike(_shape(pattern))


def _to_iso_format(text: Column, pattern: str, iso_pattern: str) -> Column:
    """Convert the text to ISO format. Return null for a pattern mismatch or the year 0000."""
    regex = _shape(pattern).replace("(?<yyyy>", "(?<yyyy>(?!0000)")
    if pattern == iso_pattern:
        return F.when(text.rlike(regex), text)
    replacement = _FIELD_PATTERN.sub(
        lambda field: f"${{{field[0]}}}" if field[0] in pattern else "00", iso_pattern
    )
    return F.when(text.rlike(regex), F.regexp_replace(text, regex, replacement))


def parse_time(text: Column, pattern: str) -> Column:
    """Parse a ``timestamp_ntz`` that matches the pattern exactly, otherwise return null.

    A pattern consists of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` and literal separators.
    The result has no time zone, so times in a daylight-saving gap are not shifted.
    """
    return _to_iso_format(text, pattern, ISO_TIME).try_cast("timestamp_ntz")


def parse_date(text: Column, pattern: str) -> Column:
    """Parse a date that matches the pattern exactly, otherwise return null."""
    return _to_iso_format(text, pattern, ISO_DATE).try_cast("date")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
