"""DuckDB SQL equivalents of the discovery queries. HTML parsing covers typical listing markup only."""

from gavelworks.queries.shared_sql import FETCHED, SLUG, SPACE, json_string, trimmed

_HREF = r"""(?i)^<a(?:[^>"]|"[^"]*")*?\shref\s*=\s*["'']?([^"''\s>]*)"""
_TAG = r"""<(?:[^>"]|"[^"]*")*>"""
_DECODED = """replace(replace(replace(
    regexp_replace(anchor, '{}', '', 'g'), '&nbsp;', chr(160)), '&#44;', ','), '&amp;', '&')"""

HTML_LISTING_LINKS = rf"""
WITH cleaned AS (
    SELECT DISTINCT crawl_id, page_no, regexp_extract_all(
        regexp_replace(body, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'),
        '(?is)<a\s.*?</a>') AS anchors
    FROM listing_pages WHERE source = 'house' AND {FETCHED}),
listed AS (
    SELECT crawl_id, page_no, unnest(anchors) AS anchor, generate_subscripts(anchors, 1) AS n
    FROM cleaned),
links AS (
    SELECT *, replace(regexp_extract(anchor, '{_HREF}', 1), '&amp;', '&') AS href,
        {trimmed(_DECODED.format(_TAG))} AS link_text
    FROM listed)
SELECT crawl_id, page_no,
    (row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY n) - 1)::INT AS pos, href, link_text
FROM links WHERE contains(href, '/VideoArchivePlayer?video=') AND link_text <> ''
"""

_MONTHS = "january|february|march|april|may|june|july|august|september|october|november|december"
_DATE = rf"^(?:[^\n\r]*?\b)??({_MONTHS})[a-z]*[{SPACE}]+(\d\d?),[{SPACE}]+(\d\d\d\d)"

LINK_HEARING_DATES = f"""
WITH texts AS (
    SELECT link_text, count(*) AS n_links,
        regexp_extract(lower(link_text), '{_DATE}', ['m', 'd', 'y']) AS found
    FROM ({HTML_LISTING_LINKS}) GROUP BY link_text)
SELECT link_text, n_links,
    try_strptime(found.m || ' ' || found.y, '%B %Y')::DATE + (TRY_CAST(found.d AS INT) - 1)
        AS hearing_date
FROM texts
"""

_JSON_PAGES = f"""
SELECT *, coalesce(json_type(document) = 'OBJECT', false) AS is_good FROM (
    SELECT DISTINCT crawl_id, page_no,
        CASE WHEN {FETCHED} AND json_valid(body) THEN body END AS document
    FROM listing_pages WHERE source = 'senate')
"""

JSON_LISTING_ITEMS = f"""
WITH files AS (
    SELECT crawl_id, page_no, unnest(files) AS file, generate_subscripts(files, 1) AS n
    FROM (SELECT *, json_extract(document, '$.allFiles[*]') AS files FROM ({_JSON_PAGES})))
SELECT crawl_id, page_no, (n - 1)::INT AS pos,
    {json_string("file", "$._id")} AS item_id,
    {json_string("file", "$.date")} AS date_text,
    {json_string("file", "$.original_date")} AS original_date_text,
    {json_string("file", "$.metadata.filename")} AS filename,
    {json_string("file", "$.metadata.duration")} AS duration_text
FROM files
"""

PAGE_FAILURE_BREAKER = f"""
WITH paired AS (
    SELECT *, NOT is_good AND NOT lag(is_good) OVER (PARTITION BY crawl_id ORDER BY page_no) AS ends
    FROM ({_JSON_PAGES}))
SELECT crawl_id, page_no,
    CASE WHEN page_no > 20 OR page_no > min(page_no) FILTER (ends) OVER (PARTITION BY crawl_id)
        THEN 'unread' WHEN is_good THEN 'read' ELSE 'failed' END AS verdict
FROM paired
"""

_CRAWLS = """
SELECT DISTINCT crawl_id, state, source, crawled_at,
    crawled_at - to_hours(24 * days_back) AS cutoff
FROM listing_pages
"""

_TIMED_ITEMS = rf"""
SELECT *, CASE WHEN regexp_matches(written, '^\d{{4}}-\d\d-\d\d(T.+)?$')
    THEN TRY_CAST(written AS TIMESTAMPTZ) END AS item_time
FROM (
    SELECT *, coalesce(nullif(date_text, ''), original_date_text) AS written
    FROM ({JSON_LISTING_ITEMS}))
"""

LISTING_CUTOFF = f"""
WITH items AS (
    SELECT *, count(*) FILTER (item_time < cutoff) OVER (PARTITION BY crawl_id ORDER BY page_no, pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS older_before
    FROM ({_TIMED_ITEMS}) JOIN ({PAGE_FAILURE_BREAKER}) USING (crawl_id, page_no)
        JOIN ({_CRAWLS}) USING (crawl_id)
    WHERE verdict = 'read')
SELECT crawl_id, page_no, pos, item_id, item_time,
    CASE WHEN older_before > 0 THEN 'after_stop' WHEN item_time < cutoff THEN 'stop'
        WHEN item_time IS NULL THEN 'undated' WHEN item_time = cutoff THEN 'at_cutoff'
        ELSE 'kept' END AS verdict
FROM items
"""

CRAWL_VERDICTS = f"""
SELECT crawl_id, state, source, crawled_at, count(*) AS n_pages,
    count(*) FILTER (NOT {FETCHED}) AS n_unfetched,
    CASE WHEN max(lane) IS NULL THEN 'unknown_lane'
        WHEN source = 'house' AND n_unfetched > 0 THEN 'fetch_failed'
        WHEN source = 'house' AND bool_or(coalesce(body, '') = '') THEN 'empty_page'
        ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT * FROM listing_pages) LEFT JOIN lanes USING (state, source)
GROUP BY crawl_id, state, source, crawled_at
"""

LISTING_PAGE_PROBLEMS = f"""
SELECT DISTINCT crawl_id, page_no, state, source,
    CASE WHEN lane IS NULL THEN 'unknown_lane' WHEN NOT {FETCHED} THEN 'fetch_failed'
        WHEN coalesce(body, '') = '' THEN 'empty_page' WHEN NOT is_good THEN 'invalid_json' END
        AS problem,
    status_code, error_message
FROM listing_pages LEFT JOIN lanes USING (state, source)
    LEFT JOIN ({_JSON_PAGES}) USING (crawl_id, page_no)
WHERE problem IS NOT NULL
"""


def _discovered_videos_sql(items_sql: str) -> str:
    return f"""
    SELECT crawl_id, page_no, pos, state, source, external_id, {SLUG} AS slug, title, hearing_date,
        page_prefix || page_path AS video_page_url,
        media_prefix || external_id || media_suffix AS original_video_url, crawled_at, cutoff
    FROM ({items_sql}) JOIN ({_CRAWLS}) USING (crawl_id) JOIN lanes USING (state, source)
    WHERE external_id <> '' AND hearing_date IS NOT NULL"""


_HOUSE_VIDEO_RECORDS = _discovered_videos_sql(rf"""
    SELECT crawl_id, page_no, pos, regexp_extract(href, 'video=([^&{SPACE}]+)', 1) AS external_id,
        regexp_replace(external_id, '\.mp4', '') AS title,
        hearing_date::TIMESTAMPTZ AS hearing_date, href AS page_path
    FROM ({HTML_LISTING_LINKS}) JOIN ({LINK_HEARING_DATES}) USING (link_text)""")

_SENATE_VIDEO_RECORDS = _discovered_videos_sql(rf"""
    SELECT crawl_id, page_no, pos, item_id AS external_id,
        regexp_replace(coalesce(nullif(filename, ''), 'Senate ' || right(item_id, 6)), '\.mp4', '')
            AS title,
        item_time AS hearing_date, item_id AS page_path
    FROM ({_TIMED_ITEMS})""")

DISCOVER_HOUSE_VIDEOS = f"""
SELECT * EXCLUDE (crawled_at, cutoff) FROM ({_HOUSE_VIDEO_RECORDS}) WHERE hearing_date >= cutoff
"""

DISCOVER_SENATE_VIDEOS = f"""
SELECT * EXCLUDE (crawled_at, cutoff) FROM ({_SENATE_VIDEO_RECORDS})
SEMI JOIN (SELECT * FROM ({LISTING_CUTOFF}) WHERE verdict = 'kept') USING (crawl_id, page_no, pos)
"""

DISCOVER_VIDEOS = f"""
SELECT crawled_at, found.* FROM (
    SELECT * FROM ({DISCOVER_HOUSE_VIDEOS}) UNION ALL SELECT * FROM ({DISCOVER_SENATE_VIDEOS})
) AS found JOIN ({_CRAWLS}) USING (crawl_id)
"""

MISSED_BY_LOOKBACK = f"""
SELECT state, source, external_id, min(hearing_date) AS hearing_date,
    min(crawled_at) AS first_listed_at, count(DISTINCT crawl_id) AS n_crawls
FROM ({_HOUSE_VIDEO_RECORDS} UNION ALL {_SENATE_VIDEO_RECORDS})
    ANTI JOIN ({DISCOVER_VIDEOS}) USING (state, source, external_id)
    ANTI JOIN videos USING (state, source, external_id)
GROUP BY state, source, external_id
"""

LIVE_ARCHIVE_CRAWL = f"""
WITH tries AS (
    SELECT *, coalesce(status_code IN (408, 425, 429, 499) OR status_code BETWEEN 500 AND 599, true)
        AS may_pass, row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY reply_id) AS try_no
    FROM (SELECT DISTINCT * FROM archive_replies) QUALIFY try_no <= 5),
last_tries AS (
    SELECT * FROM tries QUALIFY 1 = row_number() OVER (
        PARTITION BY crawl_id, page_no ORDER BY may_pass, if(may_pass, -reply_id, reply_id))),
possible AS MATERIALIZED (
    SELECT crawl_id, page_no, state, source, crawled_at, days_back,
        coalesce(try_no, 0)::INT AS attempts,
        [0, 0, 500, 1500, 3500, 7500][attempts + 1] AS backoff_ms,
        status_code, if(reply_id IS NULL, 'fetch failed', error_message) AS error_message, body
    FROM (
        SELECT *, unnest(range(1, if(source = 'senate', 21, 2)))::INT AS page_no
        FROM crawl_requests SEMI JOIN lanes USING (state, source))
    LEFT JOIN last_tries USING (crawl_id, page_no))
SELECT * FROM (
    WITH listing_pages AS (SELECT * FROM possible),
    stops AS (SELECT crawl_id, page_no AS stop FROM ({LISTING_CUTOFF}) WHERE verdict = 'stop')
    SELECT p.*, CASE WHEN source = 'house' THEN 'single_page' WHEN page_no = stop THEN 'cutoff'
        WHEN verdict = 'failed' AND lag(verdict) OVER crawl = 'failed' THEN 'failures'
        WHEN page_no = 20 THEN 'page_limit' END AS ending
    FROM listing_pages AS p
        LEFT JOIN ({PAGE_FAILURE_BREAKER}) USING (crawl_id, page_no)
        LEFT JOIN stops USING (crawl_id)
    WHERE verdict IS DISTINCT FROM 'unread' AND page_no <= coalesce(stop, 20)
    WINDOW crawl AS (PARTITION BY crawl_id ORDER BY page_no))
"""
