"""Table definitions: schemas, keys, defaults and constraints."""

import re
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gavelworks.domain import LANE_KEY, PENDING, RUN_STATUSES, RUNNING, VIDEO_STATUSES
from gavelworks.functions.dates import timestamp_literal


@dataclass(frozen=True)
class PartitionSpec:
    """Defines how a table is partitioned, so jobs read and rewrite only the partitions they need.

    `group` is a SQL expression for a path-safe name. Each group is hash-bucketed on `bucket_by`,
    with `buckets` buckets initially and one per `rows_per_bucket` rows after a resize. Partitions
    with rows matching the SQL predicate `flag` are flagged. `bulky` means rows are too large to
    shuffle just because another row in the partition changes. `keys_move` means a new row may
    replace rows in other partitions.
    """

    group: str | None = None
    bucket_by: str | None = None
    buckets: int = 1
    rows_per_bucket: int = 1_000_000
    flag: str | None = None
    bulky: bool = False
    keys_move: bool = False


def slug_prefix_sql(slug: str) -> str:
    """Return SQL for a slug's lane prefix (its first two segments), sanitized for use in paths."""
    return f"lower(regexp_replace(left(substring_index({slug}, '-', 2), 32), '[^A-Za-z0-9-]', '_'))"


def partition_by_day(time: str, keys_move: bool = False) -> PartitionSpec:
    """Return a spec that partitions by a timestamp column's UTC epoch day. Nulls go to day 0."""
    return PartitionSpec(
        f"string(nvl(floor(unix_seconds({time}) / 86400), 0))", keys_move=keys_move
    )


# A lane's label is the prefix of its generated slugs, plus a checksum to disambiguate lanes with
# the same prefix. A slug is thus in a lane with its prefix, or in a partition flagged as having
# nonstandard slugs.
_LANE_STEM = slug_prefix_sql("concat_ws('-', state, source)")
BY_LANE = PartitionSpec(
    f"concat({_LANE_STEM}, '.', lower(hex(crc32(concat_ws('/', state, source)))))",
    bucket_by="external_id",
    rows_per_bucket=100_000,
    flag=f"{slug_prefix_sql('slug')} != {_LANE_STEM}",
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Constraints are enforced by `operators.quality`, not by Parquet.

    Files are written with Bloom filters on the `looked_up_by` columns. The `numbered_by` column
    takes its values from the table's sequence.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    split: PartitionSpec = PartitionSpec()
    looked_up_by: tuple[str, ...] = ()
    numbered_by: str | None = None
    required: tuple[str, ...] = ()
    also_unique: tuple[tuple[str, ...], ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    domains: dict[str, list[str]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    stamped: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """Column names mapped to their Spark types, in schema order."""
        return dict(column.split() for column in re.split(r",\s", self.schema))

    @property
    def columns(self) -> list[str]:
        """Column names in schema order."""
        return list(self.types)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type."""
        return [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.types.items()
        ]

    def read(self, spark: SparkSession, *paths: str, **options) -> DataFrame:
        """Read Parquet with the declared schema, or return an empty DataFrame if given no paths."""
        if paths:
            return spark.read.schema(self.schema).options(**options).parquet(*paths)
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        return spark.range(1).selectExpr(*null_exprs).filter("false")

    def with_defaults(
        self, rows: DataFrame, as_of: datetime, *extra_cols: str
    ) -> DataFrame:
        """Select the table's columns and `extra_cols`, defaulting missing columns but not nulls."""
        default_values = self.defaults | dict.fromkeys(
            self.stamped, timestamp_literal(as_of)
        )
        missing_cols = {
            name: lit(default_values.get(name))
            for name in self.types.keys() - rows.columns
        }
        return rows.withColumns(missing_cols).selectExpr(*self.casts, *extra_cols)


VIDEOS = Table(
    "videos",
    """id string, state string, source string, external_id string, slug string, title string,
    hearing_date timestamp, video_page_url string, original_video_url string, s3_key string,
    status string, retry_count int, last_error string, created_at timestamp,
    updated_at timestamp""",
    key=("id",),
    sorted_by=("status",),
    split=BY_LANE,
    looked_up_by=("id", "slug"),
    required=("id", "state", "source", "external_id", "slug", "status"),
    also_unique=((*LANE_KEY, "external_id"), ("slug",)),
    max_lengths={"state": 2},
    domains={"status": VIDEO_STATUSES},
    defaults={"status": PENDING, "retry_count": 0},
    stamped=("created_at", "updated_at"),
)
TRANSCRIPTS = Table(
    "transcripts",
    """id string, video_id string, text string, raw_json string, provider string, language string,
    created_at timestamp""",
    key=("video_id",),
    split=PartitionSpec(
        bucket_by="video_id", buckets=16, rows_per_bucket=10_000, bulky=True
    ),
    required=("id", "video_id"),
    also_unique=(("id",),),
    stamped=("created_at",),
)
JOB_RUNS = Table(
    "job_runs",
    """id string, state string, source string, executor string, start_time timestamp,
    end_time timestamp, status string, items_discovered int, items_processed int,
    items_failed int, error_summary string""",
    key=("id",),
    sorted_by=("status",),
    split=partition_by_day("start_time"),
    looked_up_by=("id",),
    required=("id", "state", "source", "executor", "start_time"),
    max_lengths={"state": 15, "source": 15, "executor": 100},
    domains={"status": RUN_STATUSES},
    defaults={
        "status": RUNNING,
        "items_discovered": 0,
        "items_processed": 0,
        "items_failed": 0,
    },
    stamped=("start_time",),
)
JOB_LOGS = Table(
    "job_logs",
    "id bigint, run_id string, level string, message string, created_at timestamp",
    key=("id",),
    numbered_by="id",
    required=("id", "level", "message"),
    max_lengths={"level": 10},
    stamped=("created_at",),
)
CORE_TABLES = (VIDEOS, TRANSCRIPTS, JOB_RUNS, JOB_LOGS)

# The last two columns are optional. They are sent in listing requests to archives that need them.
LANES = Table(
    "lanes",
    """lane string, state string, source string, listing_url string, page_prefix string,
    media_prefix string, media_suffix string, archive_id string, headers map<string,string>""",
    key=("lane",),
)
MEDIA_OBJECTS = Table(
    "media_objects",
    "object_key string, n_bytes bigint, checksum string, modified_at timestamp",
    key=("object_key",),
)
MEDIA_AUDIO = Table(
    "media_audio", "audio_id bigint, object_key string, audio binary", key=("audio_id",)
)
SPEECH_MODEL = Table(
    "speech_model",
    "unit_id bigint, token string, language string, bias int, weights array<int>",
    key=("unit_id",),
)
CRAWL_REQUESTS = Table(
    "crawl_requests",
    "crawl_id bigint, state string, source string, crawled_at timestamp, days_back int",
    key=("crawl_id",),
)

# Feeds have at-least-once delivery: rows with the same key are exact duplicates.
LISTING_PAGES = Table(
    "listing_pages",
    """crawl_id bigint, page_no int, state string, source string, crawled_at timestamp,
    days_back int, status_code int, error_message string, body string""",
    key=("crawl_id", "page_no"),
)
ARCHIVE_REPLIES = Table(
    "archive_replies",
    """reply_id bigint, crawl_id bigint, page_no int, status_code int, error_message string,
    body string, replied_at timestamp""",
    key=("reply_id",),
)
VIDEO_FEED = Table(
    "video_feed",
    """seq bigint, state string, source string, external_id string, title string,
    hearing_date timestamp, video_page_url string, original_video_url string, seen_at timestamp""",
    key=("seq",),
)
MEDIA_REPLIES = Table(
    "media_replies",
    """reply_id bigint, url string, http_method string, status_code int, error_message string,
    n_bytes bigint, elapsed_ms int, replied_at timestamp""",
    key=("reply_id",),
)
SPEECH_RESPONSES = Table(
    "speech_responses",
    """response_id bigint, video_id string, media_url string, provider string, status_code int,
    error_message string, raw_json string, received_at timestamp""",
    key=("response_id",),
)
STATUS_COMMANDS = Table(
    "status_commands",
    """seq bigint, video_id string, command string, new_status string, allowed array<string>,
    s3_key string, last_error string, increment_retry boolean, reason string,
    issued_at timestamp""",
    key=("seq",),
)
RUN_OUTCOMES = Table(
    "run_outcomes",
    """outcome_id bigint, run_id string, video_id string, kind string, context string,
    status_code int, error_message string, happened_at timestamp""",
    key=("outcome_id",),
)
