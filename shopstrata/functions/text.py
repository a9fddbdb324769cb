"""Normalize and validate string columns. Trimming removes spaces (U+0020) only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstrata.feeds import STATUSES


def normalize_whitespace(column: Column | str) -> Column:
    """Trim the string and collapse each run of ASCII whitespace into a single space.

    Trimming happens first, so a leading or trailing tab becomes a space.
    """
    return F.regexp_replace(F.trim(column), r"\s+", " ")


def normalize_status(column: Column | str) -> Column:
    """Trim and uppercase the status without validating it."""
    text = F.trim(column)
    common_cases = [F.when(text == status.title(), status) for status in STATUSES]
    return F.coalesce(*common_cases, to_upper(text))


def to_upper(text: Column) -> Column:
    """Convert to uppercase, falling back to `upper` only for non-ASCII strings.

    The first `upper` call in a JVM builds Unicode tables, blocking all its tasks for seconds.
    """
    translated = F.translate(text, ascii_lowercase, ascii_uppercase)
    return F.when(_is_ascii(text), translated).otherwise(F.upper(text))


def to_lower(text: Column) -> Column:
    """Convert to lowercase, falling back to `lower` only for non-ASCII strings (see `to_upper`)."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(_is_ascii(text), translated).otherwise(F.lower(text))


def trim_and_lower_ascii(column: Column | str) -> Column:
    """Trim the string and lowercase A-Z, leaving non-ASCII letters unchanged."""
    return F.translate(F.trim(column), ascii_uppercase, ascii_lowercase)


def is_valid_status(word: Column) -> Column:
    """Check whether a normalized status is DELIVERED or CANCELLED."""
    return word.isin(*STATUSES)


def is_non_empty(text: Column) -> Column:
    """Check whether the string contains anything other than spaces."""
    return F.trim(text) != ""


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only ASCII whitespace."""
    return ~text.rlike(r"\S")


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex at both ends. Unlike `$`, this doesn't match before a trailing newline."""
    return rf"\A(?:{pattern})\z"


def _is_ascii(text: Column) -> Column:
    return F.length(text) == F.octet_length(text)
