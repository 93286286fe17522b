"""Clean and normalize free-text labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _map_value(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the text in ``mapping``, returning null if there is no exact match."""
    entries = [F.lit(value) for entry in mapping.items() for value in entry]
    return F.try_element_at(F.create_map(*entries).cast("map<string,string>"), text)


def normalize_label(text: Column, synonyms: Mapping[str, str]) -> Column:
    """Map a known spelling to its canonical label, ignoring case and surrounding spaces.

    Unknown spellings pass through in title case so that a new city or card is never lost.
    """
    trimmed = F.trim(text)
    lookup = {spelling.lower(): label for spelling, label in synonyms.items()}
    return F.coalesce(_map_value(F.lower(trimmed), lookup), F.initcap(trimmed))


def replace_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace exact matches and leave other values unchanged."""
    return F.coalesce(_map_value(text, replacements), text)


def replace_substrings(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply case-sensitive substring replacements in order, each to the previous result."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def is_non_empty(text: Column) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def is_blank_line(line: Column) -> Column:
    """Match lines with only spaces and control characters, which Spark's CSV reader skips."""
    return ~line.rlike(r"[^\x00-\x20]")
