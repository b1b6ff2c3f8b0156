"""DuckDB SQL versions of the media queries."""

from gavelworks.queries.shared_sql import (
    CLAIMABLE,
    FETCHED,
    MEDIA_URL,
    OBJECT_KEY,
    TRANSIENT_STATUS,
    RETRYABLE,
    TRANSFER_VERDICT,
)

NUMBERED_REPLIES = """
SELECT *, row_number() OVER (PARTITION BY url, http_method ORDER BY reply_id) AS try_no
FROM (SELECT DISTINCT * FROM media_replies)
"""

FETCH_WITH_BACKOFF = f"""
SELECT url, http_method,
    CASE WHEN {FETCHED} THEN 'ok' WHEN {TRANSIENT_STATUS} THEN 'exhausted' ELSE 'fatal' END
        AS outcome,
    try_no::INT AS attempts, status_code, error_message,
    [0, 500, 1500, 3500, 7500][try_no] AS backoff_ms
FROM ({NUMBERED_REPLIES}) WHERE try_no <= 5
WINDOW request AS (PARTITION BY url, http_method)
QUALIFY try_no = coalesce(
    min(try_no) FILTER (NOT {TRANSIENT_STATUS}) OVER request, max(try_no) OVER request)
"""

PROBE_MEDIA = f"""
SELECT id, url, coalesce(outcome = 'ok', false) AS reachable, coalesce(attempts, 0) AS attempts,
    status_code, if(outcome IS NULL, 'fetch failed', error_message) AS error_message
FROM (SELECT id, {MEDIA_URL} AS url FROM videos WHERE {CLAIMABLE})
    LEFT JOIN (SELECT * FROM ({FETCH_WITH_BACKOFF}) WHERE http_method = 'HEAD') USING (url)
"""

SKIP_STORED_MEDIA = f"""
SELECT id, object_key, modified_at IS NOT NULL AS is_stored, n_bytes
FROM (SELECT id, {OBJECT_KEY} AS object_key FROM videos) LEFT JOIN media_objects USING (object_key)
"""

VALIDATE_MEDIA = f"""
SELECT DISTINCT reply_id, url, {TRANSFER_VERDICT} AS verdict,
    sign(n_bytes) * ((abs(n_bytes)::HUGEINT * 100 + 524288) // 1048576) / 100 AS size_mib
FROM media_replies WHERE http_method = 'GET'
"""

FINISH_DOWNLOADS = f"""
SELECT id, coalesce(retry_count < 5, false) AS applied, if(applied, 'downloaded', status) AS status,
    if(applied, object_key, s3_key) AS s3_key, if(applied, NULL, last_error) AS last_error
FROM videos JOIN media_objects ON object_key = {OBJECT_KEY}
WHERE status = 'downloading' AND n_bytes >= 5242880
"""

RETRY_UNTIL_SETTLED = f"""
WITH RECURSIVE transfers AS MATERIALIZED (
    SELECT url, try_no, n_bytes,
        CASE WHEN {TRANSFER_VERDICT} = 'valid' THEN 'downloaded' WHEN {RETRYABLE} THEN 'failed'
            ELSE 'permanent_failure' END AS ending
    FROM ({NUMBERED_REPLIES}) WHERE http_method = 'GET'),
passes AS (
    SELECT id, {MEDIA_URL} AS url, 0 AS n_rounds, status, retry_count, NULL::BIGINT AS n_bytes
    FROM videos WHERE {CLAIMABLE}
    UNION ALL
    SELECT id, p.url, n_rounds + 1, coalesce(ending, 'failed'),
        retry_count + if(coalesce(ending, 'failed') = 'failed', 1, 0),
        if(ending = 'downloaded', t.n_bytes, NULL)
    FROM passes AS p LEFT JOIN transfers AS t ON t.url = p.url AND try_no = n_rounds + 1
    WHERE {CLAIMABLE})
SELECT * EXCLUDE (url) FROM passes WHERE NOT ({CLAIMABLE})
"""

HOST_RELIABILITY = f"""
SELECT lower(regexp_extract(url, '://([^/:?#]*)', 1)) AS host, http_method, count(*) AS n_replies,
    count(DISTINCT url) AS n_urls, count(*) FILTER ({FETCHED}) AS n_ok,
    count(*) FILTER ({TRANSIENT_STATUS}) AS n_retryable, n_replies - n_ok - n_retryable AS n_fatal,
    coalesce(sum(n_bytes), 0)::BIGINT AS total_bytes,
    list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(count(elapsed_ms) * 95 + 99) // 100]
        AS p95_elapsed_ms
FROM (SELECT DISTINCT * FROM media_replies) GROUP BY host, http_method
"""

_KEY_IN_URL = "nullif(regexp_extract(split_part(s3_key, '?', 1), '(?s)^https://[^/]*/(.*)', 1), '')"

STORAGE_RECONCILIATION = f"""
WITH naming AS (
    SELECT if(starts_with(s3_key, 'https://'), {_KEY_IN_URL}, s3_key) AS object_key,
        count(*) AS n_videos, min(id) AS video_id
    FROM videos WHERE object_key <> '' GROUP BY object_key)
SELECT object_key,
    CASE WHEN modified_at IS NULL THEN 'missing' WHEN n_videos IS NULL THEN 'unreferenced'
        WHEN n_bytes < 5242880 THEN 'undersized' ELSE 'ok' END AS finding,
    coalesce(n_videos, 0) AS n_videos, video_id, n_bytes
FROM naming FULL JOIN media_objects USING (object_key)
"""

REPAIR_SIGNED_LOCATIONS = f"""
SELECT id,
    CASE WHEN by_url.object_key IS NOT NULL THEN 'from_url'
        WHEN by_slug.object_key IS NOT NULL THEN 'from_slug' ELSE 'unresolved' END AS repair,
    s3_key AS old_s3_key, coalesce(by_url.object_key, by_slug.object_key, s3_key) AS s3_key, status
FROM videos LEFT JOIN media_objects AS by_url ON by_url.object_key = {_KEY_IN_URL}
    LEFT JOIN media_objects AS by_slug ON by_slug.object_key = {OBJECT_KEY}
WHERE starts_with(s3_key, 'https://')
    OR status IN ('downloaded', 'transcribing', 'completed') AND coalesce(s3_key, '') = ''
"""

STORAGE_USAGE_BY_MONTH = r"""
WITH placed AS (
    SELECT n_bytes,
        regexp_extract(object_key, '^videos/([^/]+)/([^/]+)/([0-9]{4}/[0-9]{2})/[^/]+\.mp4$',
            ['state', 'source', 'folder']) AS place,
        checksum IS NOT NULL AND object_key > min(object_key) OVER (PARTITION BY checksum)
            AS is_copy
    FROM media_objects),
months AS (
    SELECT place.state, place.source, replace(place.folder, '/', '-') AS hearing_month,
        count(*) AS n_objects, sum(n_bytes)::BIGINT AS total_bytes,
        sum(if(is_copy, n_bytes, 0))::BIGINT AS copy_bytes
    FROM placed GROUP BY ALL)
SELECT *, sum(total_bytes) OVER (PARTITION BY state, source ORDER BY hearing_month)::BIGINT
    AS running_bytes
FROM months
"""
