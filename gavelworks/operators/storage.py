"""Reconcile the catalog with the object store."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    struct,
    translate,
    when,
    zeroifnull,
)

from gavelworks.domain import LANE_KEY, MIN_MEDIA_BYTES, STORED_STATUSES
from gavelworks.functions.binding import named_struct
from gavelworks.functions.naming import is_signed_url, key_in_signed_url
from gavelworks.functions.text import is_non_empty
from gavelworks.operators.media import with_object_key
from gavelworks.operators.skew import salted_join

_OBJECT_KEY_PATTERN = r"\Avideos/([^/]+)/([^/]+)/(\d{4}/\d\d)/[^/]+\.mp4\z"


def own_keys(videos: DataFrame) -> DataFrame:
    """Return one row per video and candidate `object_key`: the referenced and the derived key."""
    keys = array_distinct(array_compact(array(_referenced_object_key(), "object_key")))
    return with_object_key(videos).withColumn("object_key", explode(keys))


def get_referenced_objects(videos: DataFrame) -> DataFrame:
    """Return each `object_key` the catalog references, with `n_videos` and the lowest `video_id`."""
    return (
        videos.select("id", _referenced_object_key().alias("object_key"))
        .filter(col("object_key") != "")
        .groupBy("object_key")
        .agg(count("*").alias("n_videos"), F.min("id").alias("video_id"))
    )


def diff_listings(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Diff two listings, returning each object's current metadata and `change`: added, kept or gone.

    Object store listings do not include checksums, so the previous checksum is carried forward
    when an object's size and modification time are unchanged.
    """
    joined = current.alias("new").join(previous.alias("old"), "object_key", "full")
    added_or_removed = when(isnull("new.n_bytes"), "gone").when(
        isnull("old.n_bytes"), "added"
    )
    is_unchanged = expr(
        "new.n_bytes = old.n_bytes AND new.modified_at = old.modified_at"
    )
    checksum = coalesce("new.checksum", when(is_unchanged, col("old.checksum"))).alias(
        "checksum"
    )
    change_type = added_or_removed.otherwise("kept").alias("change")
    return joined.select(
        "object_key", "new.n_bytes", checksum, "new.modified_at", change_type
    )


def with_first_video(objects: DataFrame, videos: DataFrame) -> DataFrame:
    """Add the lowest `video_id` among the videos whose derived key matches each `object_key`."""
    owners = (
        with_object_key(videos).groupBy("object_key").agg(F.min("id").alias("video_id"))
    )
    return objects.join(owners, "object_key", "left")


def reconcile_storage(
    videos: DataFrame, objects: DataFrame, min_bytes: int = MIN_MEDIA_BYTES
) -> DataFrame:
    """One row per object that is named or stored: missing, unreferenced, undersized or ok."""
    finding = (
        when(col("n_bytes").isNull(), "missing")
        .when(col("video_id").isNull(), "unreferenced")
        .when(col("n_bytes") < min_bytes, "undersized")
        .otherwise("ok")
    )
    return (
        get_referenced_objects(videos)
        .join(objects, "object_key", "full")
        .select(
            "object_key",
            finding.alias("finding"),
            zeroifnull("n_videos").alias("n_videos"),
            "video_id",
            "n_bytes",
        )
    )


def repair_locations(videos: DataFrame, objects: DataFrame) -> DataFrame:
    """Replace expiring signed URLs and missing locations with a key that exists in the store.

    The key inside a signed URL is preferred, since a video may have been renamed after upload.
    """
    location = col("s3_key")
    lacks_location = col("status").isin(STORED_STATUSES) & ~is_non_empty(location)
    to_repair = with_object_key(videos.filter(is_signed_url(location) | lacks_location))
    candidates = {
        "from_url": key_in_signed_url(location),
        "from_slug": col("object_key"),
    }
    options = array(
        *(
            named_struct(repair=lit(name), object_key=key)
            for name, key in candidates.items()
        )
    )
    candidate_keys = (
        to_repair.select("id", posexplode(options))
        .select("id", "pos", "col.*")
        .dropna()
    )
    best_matches = (
        salted_join(
            candidate_keys,
            objects.select("object_key"),
            ["object_key"],
            ["id"],
            "inner",
        )
        .groupBy("id")
        .agg(min_by(struct("repair", "object_key"), "pos").alias("found"))
    )
    repair_columns = {
        "repair": coalesce("found.repair", lit("unresolved")),
        "applied": isnotnull("found"),
        "old_s3_key": location,
        "s3_key": coalesce("found.object_key", location),
    }
    return (
        to_repair.join(best_matches, "id", "left")
        .withColumns(repair_columns)
        .drop("object_key", "found")
    )


def compute_monthly_usage(objects: DataFrame) -> DataFrame:
    """Compute total and duplicate stored bytes per lane and hearing month.

    Among objects sharing a checksum, the one with the lowest key is the original. Duplicate bytes
    are all checksummed bytes minus the originals', which takes two aggregations and no join,
    however skewed the checksums are. Objects whose keys do not match the expected layout form one
    group with an empty state, source and month.
    """
    n_bytes = col("n_bytes")
    has_checksum = col("checksum").isNotNull()
    object_sizes = objects.select(
        "object_key", "n_bytes", when(has_checksum, n_bytes).otherwise(0).alias("waste")
    )
    originals = (
        objects.filter(has_checksum)
        .groupBy("checksum")
        .agg(F.min(struct("object_key", (-n_bytes).alias("waste"))).alias("original"))
        .select("original.*")
    )
    state, source, month = (
        regexp_extract("object_key", _OBJECT_KEY_PATTERN, n) for n in (1, 2, 3)
    )
    cumulative_window = Window.partitionBy(LANE_KEY).orderBy("hearing_month")
    return (
        object_sizes.unionByName(originals, allowMissingColumns=True)
        .groupBy(
            state.alias("state"),
            source.alias("source"),
            translate(month, "/", "-").alias("hearing_month"),
        )
        .agg(
            count("n_bytes").alias("n_objects"),
            F.sum("n_bytes").alias("total_bytes"),
            F.sum("waste").alias("copy_bytes"),
        )
        .withColumn("running_bytes", F.sum("total_bytes").over(cumulative_window))
    )


def _referenced_object_key() -> Column:
    location = col("s3_key")
    return when(is_signed_url(location), key_in_signed_url(location)).otherwise(
        location
    )
