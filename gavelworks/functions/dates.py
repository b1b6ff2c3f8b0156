"""Date and timestamp expressions, all independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    date_add,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    lower,
    lpad,
    make_date,
    regexp_replace,
    rpad,
    split,
    timestamp_micros,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from gavelworks.functions.binding import let
from gavelworks.functions.text import WHITESPACE

# Durations in microseconds.
MILLISECOND = 1000
SECOND = 1000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Month names used in the archives' link text.
_MONTHS = "january february march april may june july august september october november december"

_TEXT_DATE_PATTERN = (
    r"(?i)\A[^\n\r\u2028\u2029]*?(?<![a-z0-9_])"
    rf"({_MONTHS.replace(' ', '|')})[a-z]*[{WHITESPACE}]+(\d{{1,2}}),[{WHITESPACE}]+(\d{{4}})"
)
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d)"
    r"(?:T([01]\d|2[0-3]|24(?![:.,0]*[1-9]))(?::?([0-5]\d)(?::?([0-5]\d)(?:[.,](\d+))?)?)?"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?)?\z"
)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal, treating a naive datetime as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return timestamp_micros(lit((aware_dt - _EPOCH) // timedelta(microseconds=1)))


def subtract_days(timestamp: Column, days: Column | int) -> Column:
    """Subtract a number of 24-hour days from a timestamp."""
    return timestamp_micros(unix_micros(timestamp) - lit(days).cast("long") * DAY)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def format_utc_date(
    timestamp: Column, pattern: str, missing: str | None = None
) -> Column:
    """Format the UTC date of a timestamp, or return `missing` for null."""
    formatted = date_format(utc_date(timestamp), pattern)
    return formatted if missing is None else coalesce(formatted, lit(missing))


def start_of_day(date: Column, zone: str = "UTC") -> Column:
    """Return the timestamp at which a date begins in the given time zone."""
    return to_utc_timestamp(timestamp_micros(unix_date(date).cast("long") * DAY), zone)


def written_date(text: Column) -> Column:
    """Parse the first date like 'March 5, 2025' that starts on the first line; null if none.

    Out-of-range days roll over, so February 30 becomes a date in March.
    """

    def build_date(groups: Column) -> Column:
        months = split(lit(_MONTHS), " ")
        month = array_position(months, lower(groups[0])).cast("int")
        month_start = make_date(groups[2].cast("int"), month, lit(1))
        return date_add(month_start, groups[1].cast("int") - 1)

    return let(_extract_groups(text, _TEXT_DATE_PATTERN, 3), build_date)


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time and offset (UTC by default); null if invalid.

    A plain cast would also accept partial dates like '2026' and parse them in the session time zone.
    """

    def build_timestamp(groups: Column) -> Column:
        def to_micros(index: int, unit: int) -> Column:
            return lpad(groups[index], 2, "0").cast("long") * unit

        day_start = unix_date(groups[0].try_cast("date")).cast("long") * DAY
        fraction = rpad(groups[4], 6, "0").cast("long")
        time_of_day = (
            to_micros(1, HOUR) + to_micros(2, MINUTE) + to_micros(3, SECOND) + fraction
        )
        offset = (to_micros(6, HOUR) + to_micros(7, MINUTE)) * when(
            groups[5] == "-", -1
        ).otherwise(1)
        return timestamp_micros(day_start + time_of_day - offset)

    return let(_extract_groups(text, _ISO_TIMESTAMP_PATTERN, 8), build_timestamp)


def _extract_groups(text: Column, pattern: str, n_groups: int) -> Column:
    """Return the capture groups of a start-anchored pattern as an array; null if no match."""
    template = "/".join(f"${index}" for index in range(1, n_groups + 1))
    joined = regexp_replace(text, f"{pattern}(?s:.*)", template)
    return when(text.rlike(pattern), split(joined, "/"))
