"""Identifiers derived from a video: slugs, ids, storage keys and URLs."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    to_json,
    translate,
    trim,
)

from gavelworks.functions.dates import format_utc_date
from gavelworks.functions.text import WHITESPACE, empty_to_null, lower

# The Angstrom sign is the last code point that folds to an ASCII letter.
_LAST_FOLDING_CODE_POINT = 0x212B


def slug(state: Column, source: Column, title: Column, hearing_date: Column) -> Column:
    """Build a slug like 'xa-house-water-board-2025-12-23'; null if any input is null."""
    folded = translate(title, *_build_ascii_folding_table())
    sanitized = trim(regexp_replace(folded, "[^a-z0-9 -]+", ""))
    title_slug = regexp_replace(sanitized, "[ -]+", "-")
    return _concat_ws_or_null(
        "-",
        lower(state),
        lower(source),
        title_slug,
        format_utc_date(hearing_date, "yyyy-MM-dd"),
    )


def object_key(
    state: Column, source: Column, name: Column, hearing_date: Column
) -> Column:
    """Build a video's storage key, prefixed by lane and month. Undated videos use 1970/01."""
    month = format_utc_date(hearing_date, "yyyy/MM", missing="1970/01")
    return _concat_ws_or_null(
        "/", lit("videos"), state, source, month, concat(name, lit(".mp4"))
    )


def stable_id(kind: str, *key: Column) -> Column:
    """Derive a deterministic UUID from a key, so a recomputed task produces the same ids."""
    digest = sha2(
        to_json(array(lit(kind), *(part.cast("string") for part in key))), 256
    )
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )


def media_url() -> Column:
    """Return a video's media URL, falling back to its page URL if null or empty."""
    return coalesce(empty_to_null(col("original_video_url")), col("video_page_url"))


def url_host(url: Column) -> Column:
    """Return the lowercased host of a URL, or an empty string if it has no scheme."""
    return lower(regexp_extract(url, "://([^/:?#]*)", 1))


def is_signed_url(location: Column) -> Column:
    """Check whether a stored location is an expiring signed URL rather than an object key."""
    return location.startswith("https://")


def key_in_signed_url(location: Column) -> Column:
    """Extract the object key from a signed URL; null for any other location."""
    return empty_to_null(regexp_extract(location, r"\Ahttps://[^/?]*/([^?]*)", 1))


def _concat_ws_or_null(separator: str, first: Column, *rest: Column) -> Column:
    """Like `concat_ws`, but return null if any input is null."""
    return concat(
        first, *(part for column in rest for part in (lit(separator), column))
    )


@cache
def _build_ascii_folding_table() -> tuple[str, str]:
    """Build `translate` arguments that lowercase, strip accents and map whitespace to spaces.

    Spark has no Unicode normalization, so the NFD result is precomputed for each character.
    """
    mapping = dict.fromkeys(WHITESPACE, " ")
    for character in map(chr, range(_LAST_FOLDING_CODE_POINT + 1)):
        base = re.sub("[^a-z0-9-]", "", unicodedata.normalize("NFD", character.lower()))
        if base and base != character:
            mapping[character] = base
    return "".join(mapping), "".join(mapping.values())
