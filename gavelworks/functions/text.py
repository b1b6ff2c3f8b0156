"""String helpers for whitespace handling, truncation and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    collate,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substring,
    when,
)

from gavelworks.functions.binding import null_to_false

# Whitespace as defined by ECMAScript. Java's \s and Spark's trim cover only a subset.
WHITESPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

_UUID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def has_text(text: Column) -> Column:
    """Check whether a string contains a non-whitespace character; false for null."""
    return null_to_false(text.rlike(f"[^{WHITESPACE}]"))


def is_non_empty(text: Column) -> Column:
    """Check whether a string is neither null nor empty."""
    return null_to_false(text != "")


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lower(text: Column) -> Column:
    """Convert to lowercase using Unicode rules, regardless of the executor locale."""
    return collate(F.lower(collate(text, "UNICODE")), "UTF8_BINARY")


def upper(text: Column) -> Column:
    """Convert to uppercase using Unicode rules, regardless of the executor locale."""
    return collate(F.upper(collate(text, "UNICODE")), "UTF8_BINARY")


def truncate(text: Column, max_length: int) -> Column:
    """Truncate text longer than `max_length` code points, ending it with '...'."""
    truncated = concat(substring(text, 1, max_length - 3), lit("..."))
    return when(length(text) > max_length, truncated).otherwise(text)


def terms(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric terms, preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def signature(message: Column) -> Column:
    """Mask UUIDs and numbers and normalize whitespace, so recurring messages compare equal."""
    without_ids = regexp_replace(message, _UUID, "<id>")
    without_numbers = regexp_replace(without_ids, "[0-9]+", "#")
    return F.trim(regexp_replace(without_numbers, r"[ \t\r\n]{2,}|[\t\r\n]", " "))
