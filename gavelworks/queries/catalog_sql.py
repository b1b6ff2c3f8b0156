"""DuckDB SQL equivalents of the catalog queries."""

from gavelworks.queries.discovery_sql import DISCOVER_VIDEOS
from gavelworks.queries.shared_sql import NOW, OBJECT_KEY, SLUG, stable_id
from gavelworks.sources.tables import CORE_TABLES

_VALID_RUN_PREDICATE = (
    "length(state) <= 15 AND length(source) <= 15 AND length(executor) <= 100"
)
_LOAD_FILTERS = {
    "videos": "length(state) <= 2",
    "transcripts": "video_id NOT IN (SELECT id FROM videos WHERE length(state) > 2)",
    "job_runs": _VALID_RUN_PREDICATE,
    "job_logs": f"""length(level) <= 10 AND NOT EXISTS (
        SELECT 1 FROM job_runs AS r WHERE r.id = run_id AND NOT ({_VALID_RUN_PREDICATE}))""",
}

CATALOG_SETUP = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type,
        count(*) AS n_rows, count(*) - count({name}) AS n_nulls,
        {f"coalesce(sum(length({name})), 0)" if data_type == "string" else "NULL"}::BIGINT
            AS total_chars,
        {f"max({name})" if data_type == "timestamp" else "NULL"}::TIMESTAMPTZ AS latest
    FROM {table.name} WHERE {_LOAD_FILTERS[table.name]}"""
    for table in CORE_TABLES
    for name, data_type in table.types.items()
)

VIDEO_SLUGS = f"SELECT DISTINCT seq, {SLUG} AS slug FROM video_feed"

_FEED_RECORDS = f"""
SELECT DISTINCT *, {SLUG} AS slug FROM video_feed
WHERE slug IS NOT NULL AND external_id IS NOT NULL AND length(state) <= 2
"""

LISTED_RECORDS = f"""
SELECT *, row_number() OVER (ORDER BY crawled_at, crawl_id, page_no, pos) AS seq
FROM ({DISCOVER_VIDEOS})
"""


def _with_slug_owners(records_sql: str) -> str:
    return f"""
    SELECT r.*, coalesce(v.state, first(r.state) OVER bearers) AS owner_state,
        coalesce(v.source, first(r.source) OVER bearers) AS owner_source,
        coalesce(v.external_id, first(r.external_id) OVER bearers) AS owner_external_id,
        v.id IS NOT NULL AS owner_in_catalog
    FROM ({records_sql}) AS r LEFT JOIN videos AS v USING (slug)
    WINDOW bearers AS (PARTITION BY slug ORDER BY seq)"""


_OWNS_SLUG_PREDICATE = (
    "[state, source, external_id] = [owner_state, owner_source, owner_external_id]"
)


def build_merge_sql(records_sql: str) -> str:
    """Build SQL that selects all columns of `videos` after upserting records in `seq` order."""
    return f"""
    WITH batch AS (
        SELECT *, first(hearing_date) OVER (PARTITION BY state, source, external_id ORDER BY seq)
            AS first_date
        FROM ({_with_slug_owners(records_sql)}) WHERE {_OWNS_SLUG_PREDICATE}
        QUALIFY seq = max(seq) OVER (PARTITION BY state, source, external_id))
    SELECT v.* REPLACE (b.slug AS slug, b.title AS title, b.video_page_url AS video_page_url,
        b.original_video_url AS original_video_url, {NOW} AS updated_at), 'updated' AS change
    FROM videos AS v JOIN batch AS b USING (state, source, external_id)
    UNION ALL BY NAME
    SELECT {stable_id("'video'", "state", "source", "external_id")} AS id, state, source,
        external_id, slug, title, first_date AS hearing_date, video_page_url, original_video_url,
        'pending' AS status, 0 AS retry_count, {NOW} AS created_at, {NOW} AS updated_at,
        'inserted' AS change
    FROM batch ANTI JOIN videos USING (state, source, external_id)
    UNION ALL BY NAME
    SELECT *, 'unchanged' AS change FROM videos ANTI JOIN batch USING (state, source, external_id)
    """


_MERGED_COLUMNS = """state, source, external_id, id, slug, title, hearing_date, video_page_url,
    original_video_url, status, retry_count, created_at, updated_at, change"""

SLUG_COLLISIONS = f"""
SELECT seq, slug, state, source, external_id, owner_state, owner_source, owner_external_id,
    owner_in_catalog
FROM ({_with_slug_owners(_FEED_RECORDS)}) WHERE NOT {_OWNS_SLUG_PREDICATE}
"""

UPSERT_VIDEOS = f"SELECT {_MERGED_COLUMNS} FROM ({build_merge_sql(_FEED_RECORDS)})"

SYNC_CATALOG_FROM_LISTINGS = (
    f"SELECT {_MERGED_COLUMNS} FROM ({build_merge_sql(LISTED_RECORDS)})"
)

VIDEO_METADATA_HISTORY = """
WITH seen AS (
    SELECT DISTINCT *, {'t': title, 'd': hearing_date, 'p': video_page_url, 'm': original_video_url}
        AS shown
    FROM video_feed WHERE state IS NOT NULL AND source IS NOT NULL AND external_id IS NOT NULL),
marked AS (
    SELECT *, shown IS DISTINCT FROM
        lag(shown) OVER (PARTITION BY state, source, external_id ORDER BY seq) AS starts
    FROM seen),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY state, source, external_id ORDER BY seq)
        AS version_no
    FROM marked),
versions AS (
    SELECT state, source, external_id, version_no::INT AS version_no, title, hearing_date,
        video_page_url, original_video_url, min(seq) AS first_seq, max(seq) AS last_seq,
        count(*) AS n_sightings, first(seen_at ORDER BY seq) AS valid_from
    FROM numbered GROUP BY ALL)
SELECT *, lead(valid_from) OVER later AS valid_to, lead(version_no) OVER later IS NULL AS is_current
FROM versions WINDOW later AS (PARTITION BY state, source, external_id ORDER BY version_no)
"""

LOOKUP_VIDEOS_AND_TRANSCRIPTS = """
SELECT video_id, v.id IS NOT NULL AS video_found, slug, title, hearing_date, status,
    t.id IS NOT NULL AS transcript_found, provider, language, text
FROM (SELECT DISTINCT video_id FROM run_outcomes WHERE video_id IS NOT NULL)
    LEFT JOIN transcripts AS t USING (video_id) LEFT JOIN videos AS v ON v.id = video_id
"""

LINKED_RECORDINGS = f"""
WITH RECURSIVE fields AS (
    SELECT id, unnest([1, 2, 3]) AS field,
        unnest([original_video_url, video_page_url, checksum]) AS content
    FROM videos LEFT JOIN media_objects ON object_key = {OBJECT_KEY}),
links AS (
    SELECT DISTINCT a.id AS here, b.id AS there
    FROM fields AS a JOIN fields AS b USING (field, content) WHERE content <> ''),
reach(id, member) AS (
    SELECT id, id FROM videos UNION SELECT id, there FROM reach JOIN links ON member = here)
SELECT reach.id, min(member) AS group_id, count(*) AS group_size,
    bool_or(status = 'completed') AS group_has_completed
FROM reach JOIN videos ON videos.id = member GROUP BY reach.id
"""
