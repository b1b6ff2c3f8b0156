"""Streaming jobs that update the videos and transcripts tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from gavelworks.domain import MAX_RETRIES
from gavelworks.functions.binding import null_to_false
from gavelworks.operators import discovery, merging, replay
from gavelworks.operators.discovery import LISTING_ORDER
from gavelworks.operators.skew import deduplicate_and_join, semi_join
from gavelworks.plans import sync, transcription
from gavelworks.plans.processing import Clock, system_clock
from gavelworks.session import should_broadcast, coalesce_if_small, run_concurrently
from gavelworks.sources.catalog import Catalog, Tables
from gavelworks.sources.folders import materialize
from gavelworks.sources.tables import (
    TRANSCRIPTS,
    VIDEOS,
    PartitionSpec,
    Table,
    partition_by_day,
    slug_prefix_sql,
)
from gavelworks.streaming.batches import save_each_batch

MERGED_CRAWLS = Table(
    "merged_crawls",
    "crawl_id bigint, crawled_at timestamp",
    split=partition_by_day("crawled_at"),
)
RETIRED_SLUGS = Table(
    "retired_slugs",
    "slug string, state string, source string, external_id string",
    split=PartitionSpec(slug_prefix_sql("slug"), bucket_by="slug"),
)
TRANSCRIPT_ORIGINS = Table(
    "transcript_origins",
    "video_id string, response_id bigint",
    key=("video_id",),
    split=PartitionSpec(bucket_by="video_id", buckets=4),
)
COMMAND_AUDIT = Table(
    "command_audit",
    """seq bigint, video_id string, applied boolean, status_before string, status_after string,
    retry_count_after int""",
)
LAST_COMMANDS = Table(
    "last_commands",
    "video_id string, last_seq bigint",
    key=("video_id",),
    split=PartitionSpec(bucket_by="video_id", buckets=4),
)


def ingest_listings(
    pages: DataFrame, lanes: DataFrame, catalog: Catalog, clock: Clock = system_clock
) -> DataStreamWriter:
    """Merge a stream of listing pages into the videos table. A crawl's pages must arrive together.

    Redelivered crawls are ignored, since they would revert changes from later crawls. A slug stays
    reserved for its first owner even after that video is renamed; otherwise the result would depend
    on whether the rename and a conflicting record fell into the same batch.

    Each batch reads and rewrites only the buckets for its keys, and checks for slug conflicts only
    in those files of its lanes that may contain them.
    """
    catalog.require(VIDEOS)
    owner_cols = RETIRED_SLUGS.columns

    def merge_batch(tables: Tables, listings_df: DataFrame) -> None:
        tables.create(MERGED_CRAWLS, RETIRED_SLUGS)
        merged_crawls_df = tables.read_for(MERGED_CRAWLS, listings_df)
        new_records_df = coalesce_if_small(listings_df).join(
            merged_crawls_df, "crawl_id", "left_anti"
        )
        slug_owners_df = sync.find_slug_owners(tables, listings_df).union(
            tables.read_for(RETIRED_SLUGS, listings_df)
        )
        valid_df, partitions = sync.quarantine_invalid_records(
            tables, new_records_df, slug_owners_df, LISTING_ORDER
        )
        videos_df = tables.read(VIDEOS, partitions).withColumn("old_slug", col("slug"))
        changes_df = merging.compute_video_changes(
            videos_df, valid_df, LISTING_ORDER, clock()
        )
        updates_df = materialize(changes_df, "videos")
        old_slugs_df = updates_df.withColumn("slug", col("old_slug")).dropna(
            subset="slug"
        )
        used_slugs_df = coalesce_if_small(
            valid_df.select(owner_cols).union(old_slugs_df.select(owner_cols))
        ).distinct()
        run_concurrently(
            tables.spark,
            partial(tables.merge, VIDEOS, updates_df, partitions),
            partial(
                tables.append,
                RETIRED_SLUGS,
                used_slugs_df.join(updates_df, "slug", "left_anti"),
            ),
            partial(
                tables.append,
                MERGED_CRAWLS,
                new_records_df.select(MERGED_CRAWLS.columns).distinct(),
            ),
        )

    discover = partial(discovery.discover, lanes=lanes)
    return save_each_batch(pages, catalog, "listings", merge_batch, discover)


def upsert_transcripts(
    responses: DataFrame, catalog: Catalog, clock: Clock = system_clock
) -> DataStreamWriter:
    """Upsert transcripts from a response stream. A late response never overwrites a newer one."""
    catalog.require(VIDEOS, TRANSCRIPTS)

    def upsert_batch(tables: Tables, batch_df: DataFrame) -> None:
        tables.create(TRANSCRIPT_ORIGINS)
        origins_df = semi_join(
            tables.read_for(TRANSCRIPT_ORIGINS, batch_df), batch_df, ["video_id"]
        )
        newer_df = (
            transcription.choose_responses(tables, batch_df)
            .join(
                origins_df.withColumnRenamed("response_id", "saved_id"),
                "video_id",
                "left",
            )
            .filter(~null_to_false(col("response_id") <= col("saved_id")))
        )
        latest_ids_df = tables.upsert(
            TRANSCRIPT_ORIGINS, newer_df.select(TRANSCRIPT_ORIGINS.columns)
        )
        transcription.save_chosen(tables, latest_ids_df, batch_df, clock())

    return save_each_batch(responses, catalog, "transcripts", upsert_batch)


def apply_commands(
    commands: DataFrame,
    catalog: Catalog,
    clock: Clock = system_clock,
    max_retries: int = MAX_RETRIES,
) -> DataStreamWriter:
    """Apply a command stream to each video's state machine, writing one audit row per command.

    A video's commands must first arrive in `seq` order across batches; any at or below its last
    `seq` are treated as redeliveries. State is stored in the videos table, so other jobs can see it
    and a skewed video's commands are still spread over many tasks. A batch for up to 1,000 videos
    reads only the files that contain them, and no batch is blocked by workers in other lanes.
    """
    catalog.require(VIDEOS)

    def apply_batch(tables: Tables, batch_df: DataFrame) -> None:
        tables.create(LAST_COMMANDS)
        videos_df = tables.find(VIDEOS, batch_df, "video_id")
        last_seq_df = tables.read_for(LAST_COMMANDS, batch_df)
        joined_df = deduplicate_and_join(
            batch_df,
            last_seq_df,
            ["video_id"],
            "seq",
            may_broadcast=should_broadcast(batch_df, last_seq_df),
        )
        new_commands_df = materialize(
            joined_df.filter(~null_to_false(col("seq") <= col("last_seq"))), "commands"
        )
        audit_df = materialize(
            replay.audit_commands(videos_df, new_commands_df, max_retries), "audit"
        )
        tables.append(COMMAND_AUDIT, audit_df)
        updated_df = tables.upsert(
            VIDEOS, replay.build_replayed_videos(videos_df, audit_df, clock())
        )
        tables.merge(LAST_COMMANDS, updated_df.selectExpr("id AS video_id", "last_seq"))

    return save_each_batch(commands, catalog, "commands", apply_batch)
