"""Upsert discovered records into the catalog."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    nvl2,
    struct,
    when,
)

from gavelworks.domain import NATURAL_KEY, PENDING
from gavelworks.functions.dates import timestamp_literal
from gavelworks.functions.naming import stable_id
from gavelworks.operators.discovery import DETAIL_COLUMNS
from gavelworks.operators.ordered import collapse_feed_streaks
from gavelworks.operators.skew import semi_join, with_group_totals
from gavelworks.session import coalesce_if_small

# Columns updated when an existing video is rediscovered. Its date and processing state are preserved.
_UPDATE_COLUMNS = ["slug", "title", "video_page_url", "original_video_url"]


def with_slug_owner(
    records: DataFrame, existing_slugs: DataFrame, order_by: list[str]
) -> DataFrame:
    """Add the owner of each record's slug, and set `collides` if the owner is a different video.

    `existing_slugs` contains the slugs already assigned, with their natural keys. An unassigned slug
    goes to the first record that uses it, sorted by `order_by`.
    """
    matched_slugs = semi_join(
        existing_slugs.select("slug", *NATURAL_KEY), records, ["slug"]
    )
    candidates = records.withColumn("is_new", lit(True)).unionByName(
        matched_slugs.withColumn("is_new", lit(False)), allowMissingColumns=True
    )
    owner_aggregate = (F.min, struct("is_new", *order_by, *NATURAL_KEY))
    owner_columns = {f"owner_{name}": col(f"first.{name}") for name in NATURAL_KEY}
    flag_columns = {
        "owner_in_catalog": ~col("first.is_new"),
        "collides": array(NATURAL_KEY) != array(*owner_columns.values()),
    }
    records_with_owner = with_group_totals(
        coalesce_if_small(candidates), ["slug"], order_by, first=owner_aggregate
    ).filter("is_new")
    return records_with_owner.withColumns(owner_columns | flag_columns).drop(
        "is_new", "first"
    )


def compute_video_changes(
    videos: DataFrame, records: DataFrame, order_by: list[str], as_of: datetime
) -> DataFrame:
    """Return the catalog rows that `records` insert or update, with the change type in `change`.

    Records are applied in `order_by` order: the first sets a new video's date, and the last sets the
    slug, title and URLs, including null values.
    """
    matched_videos = semi_join(videos, records, NATURAL_KEY)
    return merge_videos(matched_videos, records, order_by, as_of, how="left")


def merge_videos(
    videos: DataFrame,
    records: DataFrame,
    order_by: list[str],
    as_of: datetime,
    how: str = "full",
) -> DataFrame:
    """Upsert `records` into `videos`, following the rules described in `compute_video_changes`.

    With the default full join, unmatched videos are also returned, with a null `change`.
    """
    sort_key = struct(*order_by)
    updates = records.groupBy(NATURAL_KEY).agg(
        min_by("hearing_date", sort_key).alias("first_date"),
        max_by(struct(*_UPDATE_COLUMNS), sort_key).alias("latest"),
    )
    is_new = col("id").isNull()
    now = timestamp_literal(as_of)
    insert_values = {
        "id": stable_id("video", *map(col, NATURAL_KEY)),
        "hearing_date": col("first_date"),
        "status": PENDING,
        "retry_count": 0,
        "created_at": now,
    }
    merged_columns = {
        **{
            name: when(is_new, value).otherwise(col(name))
            for name, value in insert_values.items()
        },
        **{name: nvl2("latest", f"latest.{name}", name) for name in _UPDATE_COLUMNS},
        "updated_at": nvl2("latest", now, "updated_at"),
        "change": when(is_new, "inserted").when(isnotnull("latest"), "updated"),
    }
    joined = updates.join(videos, NATURAL_KEY, how)
    return joined.withColumns(merged_columns).select(*videos.columns, "change")


def with_change_type(table: DataFrame, changes: DataFrame, join_key: str) -> DataFrame:
    """Label every row of a merged table as inserted, updated, replaced or unchanged."""
    labeled = table.join(changes.select(join_key, "change"), join_key, "left")
    return labeled.fillna({"change": "unchanged"})


def build_metadata_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the title, date and URLs an archive listed for each video.

    Reverting to earlier values starts a new version.
    """
    observations = feed.dropna(subset=NATURAL_KEY).select(
        "seq", *NATURAL_KEY, *DETAIL_COLUMNS, "seen_at"
    )
    versions = collapse_feed_streaks(
        observations, NATURAL_KEY, "seq", DETAIL_COLUMNS, struct("seq", "seen_at")
    )
    return versions.select(
        *NATURAL_KEY,
        col("stretch_no").cast("int").alias("version_no"),
        *DETAIL_COLUMNS,
        col("first.seq").alias("first_seq"),
        col("last.seq").alias("last_seq"),
        col("n_rows").alias("n_sightings"),
        col("first.seen_at").alias("valid_from"),
        col("next.seen_at").alias("valid_to"),
        isnull("next").alias("is_current"),
    )
