"""Classify errors as retryable or permanent."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, when

from gavelworks.functions.binding import null_to_false

# Transient 4xx errors: request timeout, too early, rate limit and closed connection.
# All 5xx errors are also treated as transient.
TRANSIENT_CLIENT_ERRORS = [408, 425, 429, 499]
RETRYABLE_STATUSES = frozenset([*TRANSIENT_CLIENT_ERRORS, *range(500, 600)])

# Substrings that identify network errors, matched case-insensitively.
NETWORK_ERRORS = [
    "ECONNRESET",
    "ETIMEDOUT",
    "ENOTFOUND",
    "ECONNREFUSED",
    "EAI_AGAIN",
    "fetch failed",
    "socket hang up",
]

# Matches non-retryable HTTP errors as reported by downloaders.
PERMANENT_HTTP_ERROR_PATTERN = "HTTP Error 40[0134]"

# Extracts the status code from an error message.
_STATUS_CODE_PATTERN = r"status (\d+)"

# Error message for a request that received no response.
NO_RESPONSE_MESSAGE = "fetch failed"

TRANSIENT_STATUS_RULE = 1
CLIENT_STATUS_RULE = 2
PERMANENT_HTTP_ERROR_RULE = 3
NETWORK_RULE = 4
UNKNOWN_RULE = 5
RETRY_RULES = [TRANSIENT_STATUS_RULE, NETWORK_RULE]


def is_success(status_code: Column) -> Column:
    """Check whether an HTTP status is 2xx; false for null."""
    return null_to_false(status_code.between(200, 299))


def is_transient(status_code: Column) -> Column:
    """Check whether an HTTP status is retryable or missing."""
    return status_code.isNull() | _is_retryable_status(status_code)


def error_rule(status_code: Column, message: Column) -> Column:
    """Return the number of the first rule that matches an error.

    If the status is null or 0, fall back to a code in the message, such as 'status 503'.
    """
    parsed_code = regexp_extract(message, f"(?i){_STATUS_CODE_PATTERN}", 1).try_cast(
        "int"
    )
    code = coalesce(nullif(status_code, lit(0)), parsed_code)
    return (
        when(_is_retryable_status(code), TRANSIENT_STATUS_RULE)
        .when(code.between(400, 499), CLIENT_STATUS_RULE)
        .when(
            message.rlike(f"(?i){PERMANENT_HTTP_ERROR_PATTERN}"),
            PERMANENT_HTTP_ERROR_RULE,
        )
        .when(message.rlike(f"(?i){'|'.join(NETWORK_ERRORS)}"), NETWORK_RULE)
        .otherwise(UNKNOWN_RULE)
    )


def is_retryable(status_code: Column, message: Column) -> Column:
    """Check whether an error is retryable. Unrecognized errors are not."""
    return error_rule(status_code, message).isin(RETRY_RULES)


def should_retry(status_code: int | None, error_message: str | None) -> bool:
    """Apply the `is_retryable` rules to a single error in Python, for use during a transfer."""

    def search_message(pattern: str) -> re.Match | None:
        return re.search(pattern, error_message or "", re.ASCII | re.IGNORECASE)

    code = status_code or float(
        match[1] if (match := search_message(_STATUS_CODE_PATTERN)) else 0
    )
    if 400 <= code <= 599:
        return code in RETRYABLE_STATUSES
    return not search_message(PERMANENT_HTTP_ERROR_PATTERN) and bool(
        search_message("|".join(NETWORK_ERRORS))
    )


def _is_retryable_status(code: Column) -> Column:
    return code.isin(TRANSIENT_CLIENT_ERRORS) | code.between(500, 599)
