"""Group catalog entries that are the same recording, matched by URL or content checksum."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode

from gavelworks.domain import COMPLETED
from gavelworks.operators.graphs import connected_components
from gavelworks.operators.media import with_object_key
from gavelworks.operators.skew import with_group_totals

_LINKING_FIELDS = ["original_video_url", "video_page_url", "checksum"]


def group_linked_recordings(videos: DataFrame, objects: DataFrame) -> DataFrame:
    """Group videos into connected components linked by a shared URL or checksum.

    Videos that share a value each get an edge to the one with the lowest ID, so the number of edges
    never exceeds the number of field values.
    """
    checksums = objects.select("object_key", "checksum")
    match_keys = (
        with_object_key(videos)
        .join(checksums, "object_key", "left")
        .select("id", posexplode(array(_LINKING_FIELDS)).alias("field", "value"))
        .filter(col("value") != "")
    )
    edges = with_group_totals(
        match_keys, ["field", "value"], ["id"], first_id=(F.min, col("id"))
    )
    components = connected_components(edges.selectExpr("id AS a", "first_id AS b"))

    completion_flags = videos.select(
        "id", (col("status") == COMPLETED).alias("is_completed")
    )
    groups = with_group_totals(
        completion_flags.join(components.withColumnRenamed("node", "id"), "id"),
        ["component"],
        ["id"],
        group_id=(F.min, col("id")),
        group_size=(F.sum, lit(1)),
        any_completed=(F.max, col("is_completed")),
    )
    return completion_flags.join(groups.drop("is_completed"), "id", "left").select(
        "id",
        coalesce("group_id", "id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("any_completed", "is_completed").alias("group_has_completed"),
    )
