"""Strict JSON parsing. `from_json` would coerce numbers to strings and return partial results."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from gavelworks.functions.binding import null_to_false, let

INVALID_JSON = "invalid_json"
TOO_LARGE = "too_large"

# JSON options that preserve microsecond timestamp precision.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# By default, Spark's JSON parser rejects strings over 20 million characters and numbers over 1,000
# characters. Input that may contain either falls back to a parse with those limits raised.
_LONG_TEXT_THRESHOLD = 20_000_000
_LONG_NUMBER_PATTERN = r"(?<![\d.eE+-])[\d.eE+-]{1000}"
_STRICT_LARGE_JSON_OPTIONS = {
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Hard limits: a variant is capped at 128 MiB, which a document of half that size can reach;
# nesting consumes stack space; and the maximum field name length is not configurable.
_LARGE_DOCUMENT_BYTES = 64 * 1024 * 1024
_MAX_DEPTH = 999
_MAX_NAME_BYTES = 50_000
_JSON_STRING_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+(?:"|\z)'


def parse_document(text: Column) -> Column:
    """Parse JSON into a variant; null unless the entire input is a single valid value.

    Spark ignores anything after the first value. To detect trailing content, the input is wrapped
    in an array that ends with its own hash, a sentinel that trailing content cannot imitate.
    """
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    is_long = octet_length(text) >= _LONG_TEXT_THRESHOLD
    fallback = from_json(wrapped, "array<variant>", _STRICT_LARGE_JSON_OPTIONS)
    parsed = coalesce(
        when(~is_long, try_parse_json(wrapped).try_cast("array<variant>")),
        when(is_long | text.rlike(_LONG_NUMBER_PATTERN), fallback),
    )

    def unwrap(values: Column) -> Column:
        is_complete = (size(values) == 2) & (
            get(values, 1).try_cast("long") == sentinel
        )
        return when(is_complete, values[0])

    return let(parsed, unwrap)


def may_be_too_large(text: Column) -> Column:
    """Check whether unparseable input may be valid JSON that exceeds a parser limit."""

    def update_depth(depth: Column, bracket: Column) -> Column:
        delta = when(bracket.isin("[", "{"), 1).otherwise(-1)
        return when(depth > _MAX_DEPTH, depth).otherwise(depth + delta)

    brackets = split(
        regexp_replace(text, rf'{_JSON_STRING_PATTERN}|[^"\[\]{{}}]++', ""), ""
    )
    field_names = regexp_extract_all(
        text, lit(rf"({_JSON_STRING_PATTERN})\s*+:|{_JSON_STRING_PATTERN}"), 1
    )
    return (
        (octet_length(text) > _LARGE_DOCUMENT_BYTES)
        | (aggregate(brackets, lit(0), update_depth) > _MAX_DEPTH)
        | exists(field_names, lambda name: octet_length(name) > _MAX_NAME_BYTES)
    )


def parse_failure_reason(text: Column) -> Column:
    """Classify a parse failure: `TOO_LARGE` if the JSON may still be valid, else `INVALID_JSON`."""
    return when(may_be_too_large(text), TOO_LARGE).otherwise(INVALID_JSON)


def is_object(document: Column) -> Column:
    """Check whether a parsed document is a JSON object; false for null."""
    return null_to_false(document.try_cast("struct<any: variant>").isNotNull())


def as_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, else null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def string_at(document: Column, path: str) -> Column:
    """Return the JSON string at `path`; null if it is missing or of another type."""
    return as_string(try_variant_get(document, path, "variant"))


def number_at(document: Column, path: str) -> Column:
    """Return the JSON number at `path`; null if it is missing or of another type."""
    value = try_variant_get(document, path, "variant")
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.cast("double"))
