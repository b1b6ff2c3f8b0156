"""DuckDB SQL versions of the ingest queries. Each stage reads the previous stage's output."""

from gavelworks.queries.catalog_sql import LISTED_RECORDS, build_merge_sql
from gavelworks.queries.discovery_sql import CRAWL_VERDICTS
from gavelworks.queries.lifecycle_sql import WORK_QUEUE, videos_after_reset
from gavelworks.queries.media_sql import (
    NUMBERED_REPLIES,
    PROBE_MEDIA,
    SKIP_STORED_MEDIA,
)
from gavelworks.queries.shared_sql import (
    MEDIA_URL,
    NOW,
    RETRYABLE,
    TRANSFER_VERDICT,
    has_text,
    stable_id,
)
from gavelworks.queries.transcripts_sql import TRANSCRIBE_MEDIA


def _with_table_overrides(query: str, **overrides: str) -> str:
    """Build a materialized CTE body that runs `query` with the given input tables replaced."""
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {source})" for name, source in overrides.items()
    )
    return f"MATERIALIZED (WITH {ctes} SELECT * FROM ({query}))"


def _prefixed_message_sql(context: str) -> str:
    return f"if(contains(message, '{context}'), message, '[{context}] ' || message)"


DOWNLOAD_STAGE = f"""
WITH transfers AS (
    SELECT *, {TRANSFER_VERDICT} AS verdict FROM ({NUMBERED_REPLIES})
    WHERE http_method = 'GET' AND try_no = 1),
tried AS (
    SELECT id, object_key,
        CASE WHEN NOT reachable THEN 'probe_failed' WHEN is_stored THEN 'already_stored'
            WHEN verdict = 'valid' THEN 'copied' ELSE coalesce(verdict, 'transfer_failed') END
            AS result,
        if(reachable, t.status_code, p.status_code) AS status_code,
        CASE WHEN NOT reachable THEN p.error_message WHEN verdict IS NULL THEN 'fetch failed'
            ELSE t.error_message END AS error_message,
        if(reachable, 'Not a recording: ' || coalesce(t.n_bytes, 0) || ' bytes received',
            'The host refused the probe') AS fallback
    FROM ({PROBE_MEDIA}) AS p JOIN ({SKIP_STORED_MEDIA}) USING (id)
        LEFT JOIN transfers AS t USING (url)),
judged AS (
    SELECT *, result IN ('already_stored', 'copied') AS worked, {RETRYABLE} AS retryable,
        coalesce(error_message, fallback) AS message
    FROM tried)
SELECT id, result,
    CASE WHEN worked THEN 'downloaded' WHEN retryable THEN 'failed' ELSE 'permanent_failure' END
        AS status,
    retry_count + if(NOT worked AND retryable, 1, 0) AS retry_count,
    if(worked, object_key, s3_key) AS s3_key,
    if(worked, NULL, {_prefixed_message_sql("Upload failed")}) AS last_error
FROM judged JOIN videos USING (id)
"""

TRANSFER_WITH_LANE_HEADERS = f"""
SELECT id, state, source, {MEDIA_URL} AS url,
    nullif(regexp_extract(page_prefix, '(?s)^.*?://[^/?#]*'), '') AS origin,
    origin || '/' AS referer, result
FROM ({DOWNLOAD_STAGE}) JOIN videos USING (id) LEFT JOIN lanes USING (state, source)
WHERE result NOT IN ('probe_failed', 'already_stored')
"""

TRANSCRIPTION_STAGE = f"""
WITH judged AS (
    SELECT v.id, status, retry_count, last_error,
        CASE WHEN outcome IS NULL THEN 'skipped' WHEN {has_text("t.text")} THEN 'reused'
            ELSE outcome END AS result,
        result IN ('no_answer', 'error') AND {RETRYABLE} AS retryable,
        CASE result WHEN 'bad_json' THEN 'The answer is not valid JSON'
            WHEN 'unsupported_provider' THEN 'The answer came from an unsupported provider'
            ELSE coalesce(error_message, '') END AS message,
        if(result = 'ok', a.text, t.text) AS text,
        if(result = 'ok', a.language, t.language) AS language
    FROM videos AS v LEFT JOIN ({TRANSCRIBE_MEDIA}) AS a USING (id)
        LEFT JOIN transcripts AS t ON video_id = v.id
    WHERE status = 'downloaded' AND retry_count < 5)
SELECT id, result,
    CASE WHEN result = 'skipped' THEN status WHEN result IN ('reused', 'ok') THEN 'completed'
        WHEN retryable THEN 'failed' ELSE 'permanent_failure' END AS status,
    retry_count + if(retryable, 1, 0) AS retry_count,
    CASE WHEN result = 'skipped' THEN last_error WHEN result IN ('reused', 'ok') THEN NULL
        ELSE {_prefixed_message_sql("Transcription Step")} END AS last_error,
    text, language
FROM judged
"""

# All videos after their work queues have been processed.
_PROCESSED = f"""
WITH queued AS MATERIALIZED (SELECT * FROM videos SEMI JOIN ({WORK_QUEUE}) USING (id)),
downloads AS {_with_table_overrides(DOWNLOAD_STAGE, videos="queued")},
downloaded AS MATERIALIZED (
    SELECT q.* REPLACE (coalesce(d.status, q.status) AS status,
        coalesce(d.s3_key, q.s3_key) AS s3_key)
    FROM queued AS q LEFT JOIN downloads AS d USING (id)),
transcriptions AS {_with_table_overrides(TRANSCRIPTION_STAGE, videos="downloaded")}
SELECT v.* REPLACE (coalesce(t.status, d.status, v.status) AS status,
        coalesce(t.retry_count, d.retry_count, v.retry_count) AS retry_count,
        coalesce(d.s3_key, v.s3_key) AS s3_key),
    v.id IN (SELECT id FROM queued) AS was_queued,
    CASE WHEN d.status <> 'downloaded' THEN 'download'
        WHEN t.status IN ('failed', 'permanent_failure') THEN 'transcription' END AS failed_stage,
    v.id IN (SELECT video_id FROM transcripts) OR t.result IS NOT DISTINCT FROM 'ok'
        AS has_transcript
FROM videos AS v LEFT JOIN downloads AS d USING (id) LEFT JOIN transcriptions AS t USING (id)
"""

PROCESS_WORK_QUEUE = f"""
SELECT id, state, source,
    CASE WHEN failed_stage IS NOT NULL THEN 'failed' WHEN status = 'completed' THEN 'completed'
        ELSE 'skipped' END AS outcome,
    failed_stage, status, retry_count, s3_key, has_transcript
FROM ({_PROCESSED}) WHERE was_queued
"""

INGEST_RESTART_AFTER_STOP = f"""
WITH claims AS MATERIALIZED (
    SELECT *, id IN (SELECT id FROM ({WORK_QUEUE})) AND (status IN ('pending', 'failed')
        OR status = 'downloaded' AND coalesce(s3_key, '') <> '') AS was_claimed
    FROM videos),
stopped AS MATERIALIZED (
    SELECT * REPLACE (if(was_claimed, {NOW}, updated_at) AS updated_at,
        if(was_claimed, if(status = 'downloaded', 'transcribing', 'downloading'), status) AS status)
    FROM claims),
released AS {_with_table_overrides(videos_after_reset(f"({NOW} + INTERVAL 11 HOUR)"), videos="stopped")},
finished AS {_with_table_overrides(_PROCESSED, videos="released")}
SELECT id, was_claimed, was_reset, status, retry_count, s3_key, has_transcript FROM finished
"""

_INGEST_CTES = f"""
released AS MATERIALIZED ({videos_after_reset(NOW)}),
records AS {_with_table_overrides(LISTED_RECORDS, lanes="healthy", listing_pages="own_pages")},
merged AS {_with_table_overrides(build_merge_sql("SELECT * FROM records"), videos="released")},
in_scope AS MATERIALIZED (SELECT * FROM merged SEMI JOIN healthy USING (state, source)),
finished AS {_with_table_overrides(_PROCESSED, videos="in_scope")}
"""

INGEST_ONE_LANE = f"""
WITH healthy AS (SELECT * FROM lanes WHERE state = 'XA' AND source = 'senate'),
own_pages AS (SELECT * REPLACE (7 AS days_back) FROM listing_pages), {_INGEST_CTES}
SELECT external_id, change = 'inserted' AS is_new, slug, title, hearing_date, status, retry_count,
    s3_key, has_transcript
FROM finished
"""

_RUN_ID = stable_id(
    "'run'", "state", "source", "'spark'", f"epoch_us({NOW})::VARCHAR", "'1'"
)

# CTEs for one ingest cycle over all lanes, for use in a WITH clause.
CYCLE_STAGES = f"""
broken AS (
    SELECT state, source, 'Listing crawl ' || crawl_id || ' is unusable: ' || verdict AS problem
    FROM ({CRAWL_VERDICTS})
    QUALIFY verdict <> 'ok' AND 1 = row_number() OVER (
        PARTITION BY state, source ORDER BY crawled_at DESC, crawl_id DESC)),
healthy AS (SELECT * FROM lanes ANTI JOIN broken USING (state, source)),
own_pages AS (SELECT * FROM listing_pages), {_INGEST_CTES}"""

INGEST_CYCLE = f"""
WITH {CYCLE_STAGES},
items AS (
    SELECT state, source, 'reset' AS kind FROM released WHERE was_reset
    UNION ALL SELECT state, source, 'discovered' FROM records
    UNION ALL SELECT state, source, if(failed_stage IS NULL, 'processed', 'failed')
    FROM finished WHERE was_queued)
SELECT state, source, {_RUN_ID} AS run_id,
    CASE WHEN problem IS NOT NULL THEN 'failed'
        WHEN bool_or(kind = 'failed') THEN 'completed_with_errors' ELSE 'completed' END AS status,
    count(*) FILTER (kind = 'reset') AS stuck_reset,
    count(*) FILTER (kind = 'discovered') AS items_discovered,
    count(*) FILTER (kind = 'processed') AS items_processed,
    count(*) FILTER (kind = 'failed') AS items_failed, problem AS error_summary
FROM lanes LEFT JOIN broken USING (state, source) LEFT JOIN items USING (state, source)
GROUP BY state, source, problem
"""

INGEST_LANES_SIDE_BY_SIDE = f"""
WITH {CYCLE_STAGES},
saved AS (
    SELECT state, source, status, has_transcript FROM finished
    UNION ALL SELECT state, source, status, id IN (SELECT video_id FROM transcripts)
    FROM videos ANTI JOIN healthy USING (state, source))
SELECT state, source, source AS executor, r.status, items_discovered, items_processed, items_failed,
    count(v.status) AS n_videos, count(*) FILTER (v.status = 'completed') AS n_completed,
    count(*) FILTER (has_transcript) AS n_transcripts
FROM ({INGEST_CYCLE}) AS r LEFT JOIN saved AS v USING (state, source)
GROUP BY ALL
"""
