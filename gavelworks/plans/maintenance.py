"""Maintenance steps that repair or update videos in the catalog."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, when

from gavelworks.domain import (
    DOWNLOADING,
    LANE_KEY,
    MAX_RETRIES,
    MIN_MEDIA_BYTES,
    NATURAL_KEY,
    STUCK_HOURS,
)
from gavelworks.operators import lifecycle, media, replay, storage
from gavelworks.operators.reports import collect_lanes
from gavelworks.operators.skew import semi_join
from gavelworks.sources.catalog import Tables
from gavelworks.sources.folders import materialize, materialize_with_metrics
from gavelworks.sources.inventory import list_store
from gavelworks.sources.parts import lane_scope
from gavelworks.sources.tables import MEDIA_OBJECTS, TRANSCRIPTS, VIDEOS


def update_videos(
    tables: Tables, operator: Callable[..., DataFrame], *args
) -> DataFrame:
    """Run `operator(videos, *args)` on the videos table and save the rows marked `applied`.

    Returns the operator's full output, including unchanged rows.
    """
    return _save_applied(tables, operator(tables.read(VIDEOS), *args))


def apply_requests(
    tables: Tables, operator: Callable[..., DataFrame], requests: DataFrame, *args
) -> DataFrame:
    """Like `update_videos` for `operator(videos, requests, *args)`, reading only requested `video_id`s."""
    videos = tables.find(VIDEOS, requests, "video_id")
    return _save_applied(tables, operator(videos, requests, *args))


def reset_stuck_videos(
    tables: Tables,
    as_of: datetime,
    hours: float = STUCK_HOURS,
    lanes: DataFrame | None = None,
) -> DataFrame:
    """Reset and return the stuck videos in the given lanes, or in all lanes by default."""
    scope = None if lanes is None else lane_scope(tables.spark, collect_lanes(lanes))
    videos = tables.read(VIDEOS, scope)
    in_scope = videos if lanes is None else videos.join(lanes, LANE_KEY, "left_semi")
    return tables.upsert(VIDEOS, lifecycle.reset_stuck(in_scope, as_of, hours))


def replay_commands(
    tables: Tables, commands: DataFrame, as_of: datetime, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Apply a backlog of commands in order, and return the videos they target."""
    videos = tables.find(VIDEOS, commands, "video_id")
    audit = replay.audit_commands(videos, commands, max_retries)
    return tables.upsert(VIDEOS, replay.build_replayed_videos(videos, audit, as_of))


def refresh_objects(tables: Tables, store_root: str) -> DataFrame:
    """Overwrite the media objects table with a fresh store listing, and return the `diff_listings` result.

    Downstream jobs then see files added or removed since the last refresh. If the store cannot be
    listed, this step fails and the previous listing is kept.
    """
    previous_listing = tables.create(MEDIA_OBJECTS).read(MEDIA_OBJECTS)
    current_listing = list_store(tables.spark, store_root)
    changes = materialize(
        storage.diff_listings(previous_listing, current_listing), "objects"
    )
    tables.replace(MEDIA_OBJECTS, changes.filter(col("change") != "gone"))
    return changes


def finish_arrived_downloads(
    tables: Tables, objects: DataFrame, as_of: datetime
) -> DataFrame:
    """Complete and return downloads whose worker stored a valid file but never committed the result."""
    in_flight = media.get_media_locations(
        tables.read(VIDEOS).filter(col("status") == DOWNLOADING)
    )
    stored = media.with_storage_status(in_flight, objects).filter(
        col("n_bytes") >= MIN_MEDIA_BYTES
    )
    results = lifecycle.as_success_results(
        stored.selectExpr("id AS video_id", "object_key")
    )
    return update_videos(tables, lifecycle.finish_downloads, results, as_of)


def settle_downloads(
    tables: Tables, replies: DataFrame, as_of: datetime, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Apply a backfill's recorded download attempts to all claimable videos, and return those videos."""
    updated = media.simulate_download_retries(
        tables.read(VIDEOS), replies, as_of, max_retries
    )
    return tables.upsert(VIDEOS, updated)


def delete_videos(tables: Tables, requests: DataFrame) -> None:
    """Delete the requested `video_id`s and their transcripts. Logs that reference them are kept."""
    requested_ids = requests.selectExpr("video_id AS id")
    videos = tables.find(VIDEOS, requests, "video_id").select("id", *NATURAL_KEY)
    to_delete = materialize(semi_join(videos, requested_ids, ["id"]), "videos")
    tables.delete(VIDEOS, to_delete)
    tables.delete(TRANSCRIPTS, to_delete.selectExpr("id AS video_id"))


def _save_applied(tables: Tables, operator_output: DataFrame) -> DataFrame:
    changed_partitions = collect_set(when(col("applied"), tables.label(VIDEOS)))
    decisions, metrics = materialize_with_metrics(
        operator_output, "decisions", parts=changed_partitions
    )
    tables.merge(VIDEOS, lifecycle.get_changed_videos(decisions), metrics["parts"])
    return decisions
