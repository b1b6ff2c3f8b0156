"""DuckDB SQL for the report queries."""

from gavelworks.queries.shared_sql import NOW, SLUG, STATUSES, has_text, trimmed


def _tenths_of_percent(numerator: str, denominator: str) -> str:
    return f"(2000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0)"


def _daily_run_stats(days: int) -> str:
    success_rate_tenths = _tenths_of_percent(
        "sum(items_processed)", "sum(items_processed + items_failed)"
    )
    return f"""
    SELECT state, source, start_time::DATE AS run_date, count(*) AS runs_count,
        sum(items_discovered)::BIGINT AS total_found, sum(items_processed)::BIGINT AS total_success,
        sum(items_failed)::BIGINT AS total_failures, ({success_rate_tenths}) / 10 AS success_rate_pct
    FROM job_runs WHERE start_time > {NOW} - INTERVAL {days} DAY GROUP BY state, source, run_date"""


DAILY_RUN_STATS = _daily_run_stats(30)

HEALTH_REPORT = f"""
WITH rated AS (
    SELECT *, coalesce(total_success, 0) AS ok, ok + coalesce(total_failures, 0) AS to_do,
        coalesce({_tenths_of_percent("ok", "to_do")}, 1000) AS tenths
    FROM ({_daily_run_stats(7)}))
SELECT state, source, run_date,
    row_number() OVER (ORDER BY run_date DESC, state, source)::INT AS row_no, runs_count AS runs,
    total_found AS found, to_do, total_success AS done, total_failures AS failed,
    tenths // 10 || '.' || tenths % 10 || '%' AS success_label,
    CASE WHEN ok = to_do THEN 'green' WHEN 100 * ok >= 80 * to_do THEN 'yellow' ELSE 'red' END
        AS band
FROM rated
"""

RUN_SUMMARY = """
SELECT id, state, source, status, items_discovered AS found, items_processed AS ok,
    items_failed AS fail, coalesce(ok, 0)::BIGINT + coalesce(fail, 0) AS need_work,
    (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS duration_seconds,
    if(duration_seconds >= 60, duration_seconds // 60 || 'm ' || duration_seconds % 60 || 's',
        coalesce(duration_seconds, 0) || 's') AS duration_label,
    error_summary
FROM job_runs
"""

_ONE_LINE = trimmed(
    r"regexp_replace(coalesce(last_error, 'No error logged'), '[\r\n]+', ' ', 'g')"
)

ABANDONED_VIDEOS = """
SELECT id, state, source, row_number() OVER (
        PARTITION BY state, source ORDER BY hearing_date DESC NULLS FIRST, id)::INT AS row_no,
    title, slug, retry_count, last_error, hearing_date
FROM videos WHERE status = 'failed' AND retry_count >= 5
"""

ABANDONED_REPORT = f"""
SELECT id, state, source, row_no, count(*) OVER (PARTITION BY state, source) AS lane_total,
    left(id, 8) AS short_id, slug, strftime(hearing_date, '%Y-%m-%d') AS hearing_day, retry_count,
    if(length(title) > 50, left(title, 47) || '...', title) AS short_title,
    if(length(one_line) > 40, left(one_line, 37) || '...', one_line) AS short_error
FROM (SELECT *, {_ONE_LINE} AS one_line FROM ({ABANDONED_VIDEOS}))
"""

LANE_BACKLOG = f"""
SELECT ['lane', 'state', NULL, 'all'][grouping(v.state, v.source) + 1] AS scope,
    coalesce(v.state, '*') AS state, coalesce(v.source, '*') AS source, count(*) AS n_videos,
    count(*) FILTER (status = 'completed') AS n_completed,
    count(*) FILTER (status = 'permanent_failure') AS n_permanent,
    count(*) FILTER (waits) AS n_waiting,
    count(*) FILTER (status = 'failed' AND retry_count >= 5) AS n_abandoned,
    count(*) FILTER (status IN ('downloading', 'transcribing')
        AND updated_at < {NOW} - INTERVAL 10 HOUR) AS n_stuck,
    min(hearing_date) FILTER (waits) AS oldest_waiting
FROM (
    SELECT *, status NOT IN ('completed', 'permanent_failure') AND retry_count < 5 AS waits
    FROM videos) AS v
GROUP BY ROLLUP (v.state, v.source)
"""

CATALOG_CONSISTENCY_AUDIT = f"""
WITH facts AS (
    SELECT *, status NOT IN ('completed', 'permanent_failure') AS unfinished,
        id IN (SELECT video_id FROM transcripts WHERE {has_text("text")}) AS has_text
    FROM videos),
findings AS (
    SELECT id, unnest([
        if(status = 'completed' AND NOT has_text, 'completed_without_text', NULL),
        if(unfinished AND has_text, 'text_but_unfinished', NULL),
        if(status IN ('downloaded', 'transcribing', 'completed') AND coalesce(s3_key, '') = '',
            'no_location', NULL),
        if(unfinished AND concat(video_page_url, original_video_url) = '', 'no_url', NULL),
        if(unfinished AND (retry_count IS NULL OR retry_count >= 5 AND status <> 'failed'),
            'never_listed', NULL)]) AS finding,
        state, source, status
    FROM facts)
SELECT * FROM findings WHERE finding IS NOT NULL
"""

_RULES = [
    ("video_feed", "state_null", "NULL", "state IS NULL"),
    ("video_feed", "source_null", "NULL", "source IS NULL"),
    ("video_feed", "external_id_null", "NULL", "external_id IS NULL"),
    ("video_feed", "state_too_long", "state", "length(state) > 2"),
    (
        "video_feed",
        "slug_null",
        "NULL",
        "state || source || title || hearing_date IS NULL",
    ),
    (
        "status_commands",
        "status_null",
        "NULL",
        "command = 'transition' AND new_status IS NULL",
    ),
    (
        "status_commands",
        "status_unknown",
        "new_status",
        f"command = 'transition' AND new_status NOT IN {STATUSES}",
    ),
]

CONSTRAINT_VIOLATIONS = " UNION ".join(f"""
    SELECT '{table}' AS table_name, seq, '{rule}' AS rule_name, {value}::VARCHAR AS bad_value
    FROM {table} WHERE {condition}""" for table, rule, value, condition in _RULES)

DUPLICATE_KEYS = f"""
WITH keyed(key_name, state, source, key_value, number) AS (
    SELECT 'natural_key', state, source, external_id, seq FROM video_feed
    UNION SELECT 'slug', '', '', {SLUG}, seq FROM video_feed
    UNION SELECT 'transcript_video', '', '', video_id, response_id FROM speech_responses
    WHERE status_code = 200)
SELECT key_name, state, source, key_value, count(*) AS n_rows, min(number) AS first_no,
    max(number) AS last_no
FROM keyed WHERE state || source || key_value IS NOT NULL GROUP BY ALL HAVING n_rows > 1
"""

_FOREIGN_KEYS = [
    ("transcripts", "video_id", "videos"),
    ("speech_responses", "video_id", "videos"),
    ("status_commands", "video_id", "videos"),
    ("run_outcomes", "video_id", "videos"),
    ("job_logs", "run_id", "job_runs"),
    ("run_outcomes", "run_id", "job_runs"),
]

ORPHAN_REFERENCES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) FILTER ({column} IS NULL) AS n_nulls, count(lost) AS n_orphans,
        count(DISTINCT lost) AS n_missing_ids, min(lost) AS first_missing_id
    FROM (
        SELECT DISTINCT *, if({column} IN (SELECT id FROM {parent}), NULL, {column}) AS lost
        FROM {table})""" for table, column, parent in _FOREIGN_KEYS)
