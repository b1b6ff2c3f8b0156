"""Data quality checks that apply database-style constraints to whole tables."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    lit,
    when,
)

from gavelworks.domain import (
    COMPLETED,
    LANE_KEY,
    MAX_RETRIES,
    NATURAL_KEY,
    STORED_STATUSES,
    TERMINAL_STATUSES,
)
from gavelworks.functions.binding import null_to_false, named_struct
from gavelworks.functions.naming import media_url
from gavelworks.functions.text import is_non_empty
from gavelworks.operators.discovery import with_slug
from gavelworks.operators.lifecycle import is_abandoned, is_waiting
from gavelworks.operators.transcripts import filter_nonempty_transcripts
from gavelworks.sources.tables import VIDEOS, Table


def constraint_violations(table: Table, columns: Iterable[str]) -> Column:
    """Return a row's not-null, length and allowed-value violations in the given columns.

    The result is an array of (`rule_name`, `bad_value`) structs, empty for a valid row.
    """
    checks = [
        *((name, "null", col(name).isNull()) for name in table.required),
        *(
            (name, "too_long", length(name) > max_len)
            for name, max_len in table.max_lengths.items()
        ),
        *(
            (name, "unknown", ~col(name).isin(allowed))
            for name, allowed in table.domains.items()
        ),
    ]
    checked_columns = set(columns)
    violations = (
        when(
            is_invalid,
            named_struct(
                rule_name=lit(f"{name}_{rule}"), bad_value=_cast_to_string(name)
            ),
        )
        for name, rule, is_invalid in checks
        if name in checked_columns
    )
    return array_compact(array(*violations))


def check_constraints(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per violation of `table`'s constraints, skipping columns missing from `df`."""
    return df.select("*", inline(constraint_violations(table, df.columns)))


def find_feed_violations(feed: DataFrame, commands: DataFrame) -> DataFrame:
    """Return one row per catalog constraint violated by a feed record or transition command."""
    transitions = commands.filter("command = 'transition'").selectExpr(
        "seq", "new_status AS status"
    )
    violations = (
        check_constraints(df, VIDEOS).select(
            lit(name).alias("table_name"), "seq", "rule_name", "bad_value"
        )
        for name, df in (
            ("video_feed", with_slug(feed)),
            ("status_commands", transitions),
        )
    )
    return reduce(DataFrame.union, violations).distinct()


def find_duplicate_keys(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Return the values of `keys` that occur in more than one row, ignoring keys with nulls."""
    grouped = df.dropna(subset=keys).groupBy(keys)
    return grouped.agg(count("*").alias("n_rows"), *aggregates).filter("n_rows > 1")


def duplicate_keys(feed: DataFrame, responses: DataFrame) -> DataFrame:
    """Find duplicates of the catalog's unique keys in the feeds, ignoring redelivered records."""
    feed_records = (
        with_slug(feed).select(col("seq").alias("no"), *NATURAL_KEY, "slug").distinct()
    )
    successful_responses = responses.filter("status_code = 200")
    results = successful_responses.select(
        col("response_id").alias("no"), "video_id"
    ).distinct()

    def build_key(name: str, value_col: str, per_lane: bool = False) -> Column:
        lane_fields = {field: col(field) if per_lane else lit("") for field in LANE_KEY}
        return named_struct(key_name=lit(name), **lane_fields, key_value=col(value_col))

    video_keys = array(
        build_key("natural_key", "external_id", per_lane=True),
        build_key("slug", "slug"),
    )
    all_keys = feed_records.select("no", inline(video_keys)).union(
        results.select("no", inline(array(build_key("transcript_video", "video_id"))))
    )
    seq_bounds = F.min("no").alias("first_no"), F.max("no").alias("last_no")
    return find_duplicate_keys(
        all_keys, ["key_name", *LANE_KEY, "key_value"], *seq_bounds
    )


def find_missing_parents(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the distinct, non-null `parent_id`s that have no matching `id` in `parents`."""
    referenced_ids = children.select("parent_id").dropna().distinct()
    return referenced_ids.join(parents, col("parent_id") == col("id"), "left_anti")


def count_orphans(children: DataFrame, orphans: DataFrame) -> DataFrame:
    """Return a single row with counts of child rows, null foreign keys and orphaned rows."""
    parent_id = col("parent_id")
    child_stats = children.agg(
        count("*").alias("n_rows"), count_if(parent_id.isNull()).alias("n_nulls")
    )
    orphan_stats = orphans.agg(
        count("*").alias("n_orphans"),
        count_distinct(parent_id).alias("n_missing_ids"),
        F.min(parent_id).alias("first_missing_id"),
    )
    combined = child_stats.unionByName(orphan_stats, allowMissingColumns=True)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def audit_consistency(
    videos: DataFrame, transcripts: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Return one row per inconsistency among a video's status, location, retries and transcript."""
    status = col("status")
    has_text = col("video_id").isNotNull()
    is_unfinished = ~status.isin(TERMINAL_STATUSES)
    checks = {
        "completed_without_text": (status == COMPLETED) & ~has_text,
        "text_but_unfinished": is_unfinished & has_text,
        "no_location": status.isin(STORED_STATUSES) & ~is_non_empty(col("s3_key")),
        "no_url": is_unfinished & ~is_non_empty(media_url()),
        "never_listed": is_unfinished
        & ~null_to_false(is_waiting(max_retries) | is_abandoned(max_retries)),
    }
    findings = array(*(when(condition, name) for name, condition in checks.items()))
    transcribed = filter_nonempty_transcripts(transcripts).select("video_id")
    return (
        videos.join(transcribed, col("id") == col("video_id"), "left")
        .select("id", explode(findings).alias("finding"), *LANE_KEY, "status")
        .filter(col("finding").isNotNull())
    )


def _cast_to_string(col_name: str) -> Column:
    return col(col_name).cast("string")
