"""DuckDB SQL versions of the lifecycle queries."""

from gavelworks.queries.shared_sql import (
    CLAIMABLE,
    ERROR_RULE,
    NOW,
    RETRYABLE,
    STATUSES,
    IN_PROGRESS_STATUSES,
)

WORK_QUEUE = """
SELECT id, state, source, row_number() OVER (
        PARTITION BY state, source ORDER BY hearing_date NULLS LAST, external_id)::INT
        AS queue_position,
    external_id, hearing_date, status, retry_count
FROM videos WHERE status NOT IN ('completed', 'permanent_failure') AND retry_count < 5
QUALIFY queue_position <= 1000
"""

APPLY_TRANSITIONS = f"""
WITH tried AS (
    SELECT *, count(*) OVER (PARTITION BY video_id) - 1 AS n_deferred
    FROM (SELECT DISTINCT * FROM status_commands)
    WHERE command = 'transition' AND video_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY video_id))
SELECT video_id, seq, n_deferred,
    CASE WHEN v.id IS NULL THEN 'missing'
        WHEN NOT list_contains(allowed, v.status) THEN 'wrong_status'
        WHEN coalesce(v.retry_count, 5) >= 5 THEN 'no_retries'
        WHEN new_status IN {STATUSES} THEN 'applied' ELSE 'invalid_status' END AS verdict,
    if(verdict = 'applied', new_status, v.status) AS status,
    if(verdict = 'applied', coalesce(c.s3_key, v.s3_key), v.s3_key) AS s3_key,
    if(verdict = 'applied', c.last_error, v.last_error) AS last_error,
    v.retry_count + if(verdict = 'applied' AND increment_retry, 1, 0) AS retry_count,
    if(verdict = 'applied', {NOW}, v.updated_at) AS updated_at
FROM tried AS c LEFT JOIN videos AS v ON v.id = video_id
"""

CLAIM_DOWNLOADS = f"""
SELECT video_id,
    CASE WHEN id IS NULL THEN 'missing' WHEN {CLAIMABLE} THEN 'claimed'
        WHEN s3_key <> '' AND status IN ('downloaded', 'transcribing', 'completed')
            THEN 'already_stored'
        ELSE 'skipped' END AS route,
    if(route = 'already_stored', s3_key, NULL) AS stored_at,
    if(route = 'claimed', 'downloading', status) AS status,
    if(route = 'claimed', NULL, last_error) AS last_error,
    if(route = 'claimed', {NOW}, updated_at) AS updated_at
FROM (
    SELECT DISTINCT video_id FROM status_commands
    WHERE command = 'transition' AND new_status = 'downloading' AND video_id IS NOT NULL
) LEFT JOIN videos ON id = video_id
"""

CLAIM_TRANSCRIPTIONS = f"""
WITH requests AS (
    SELECT video_id, coalesce(first(s3_key ORDER BY seq), '') AS location FROM status_commands
    WHERE command = 'transition' AND new_status = 'transcribing' AND video_id IS NOT NULL
    GROUP BY video_id),
judged AS (
    SELECT *, status IN ('downloaded', 'failed') AND retry_count < 5 AS claimed,
        location = '' AND (claimed OR status IN {IN_PROGRESS_STATUSES} AND retry_count < 5) AS fails
    FROM requests LEFT JOIN videos ON id = video_id)
SELECT video_id,
    CASE WHEN location = '' THEN 'no_location' WHEN claimed THEN 'claimed'
        WHEN id IS NULL THEN 'missing' WHEN status = 'completed' THEN 'already_completed'
        ELSE 'skipped' END AS route,
    CASE WHEN fails THEN 'permanent_failure' WHEN claimed THEN 'transcribing' ELSE status END
        AS status,
    retry_count,
    CASE WHEN fails THEN '[Pre-flight Check] Valid presigned S3 URL is required.'
        WHEN claimed THEN NULL ELSE last_error END AS last_error
FROM judged
"""

CLASSIFY_ERRORS = f"""
SELECT DISTINCT outcome_id, {ERROR_RULE} AS rule_no, rule_no IN (1, 4) AS retryable
FROM run_outcomes WHERE kind = 'failed'
"""

RECORD_FAILURES = f"""
WITH errors AS (
    SELECT DISTINCT video_id, outcome_id, context, coalesce(error_message, '') AS message,
        {RETRYABLE} AS retryable
    FROM run_outcomes WHERE kind = 'failed'
    QUALIFY outcome_id = min(outcome_id) OVER (PARTITION BY video_id))
SELECT video_id, outcome_id, coalesce(status IN {IN_PROGRESS_STATUSES} AND retry_count < 5, false) AS applied,
    if(applied, if(retryable, 'failed', 'permanent_failure'), status) AS status,
    retry_count + if(applied AND retryable, 1, 0) AS retry_count,
    CASE WHEN NOT applied THEN last_error
        WHEN context IS NULL OR contains(message, context) THEN message
        ELSE '[' || context || '] ' || message END AS last_error,
    if(applied, {NOW}, updated_at) AS updated_at
FROM errors JOIN videos ON id = video_id
"""


def videos_after_reset(now: str) -> str:
    """Build SQL that selects all `videos` columns plus `was_reset`, with stuck videos reset."""
    return f"""
    SELECT * REPLACE (
        if(was_reset, 'failed', status) AS status,
        if(was_reset, 'Auto-Reset: Job stuck in processing state', last_error) AS last_error,
        if(was_reset, {now}, updated_at) AS updated_at)
    FROM (
        SELECT *, coalesce(status IN ('downloading', 'transcribing')
            AND updated_at < {now} - INTERVAL 10 HOUR, false) AS was_reset
        FROM videos)"""


RESET_STUCK_VIDEOS = f"""
SELECT id, state, source, was_reset,
    count(*) FILTER (was_reset) OVER (PARTITION BY state, source) AS lane_resets,
    status, retry_count, last_error, updated_at
FROM ({videos_after_reset(NOW)})
"""

RESET_RETRIES = f"""
SELECT id, video_id IS NOT NULL AS was_reset,
    was_reset AND coalesce(retry_count, 5) >= 5 AND status NOT IN ('completed', 'permanent_failure')
        AS revived,
    status, if(was_reset, 0, retry_count) AS retry_count, last_error,
    if(was_reset, {NOW}, updated_at) AS updated_at
FROM videos LEFT JOIN (
    SELECT DISTINCT video_id FROM status_commands WHERE command = 'reset_retries') ON id = video_id
"""

MARK_PERMANENT_FAILURES = """
SELECT id, status AS previous_status, 'permanent_failure' AS status,
    'Manual Review: ' || coalesce(reason, '') AS last_error, retry_count, updated_at
FROM videos JOIN (
    SELECT video_id, last(reason ORDER BY seq) AS reason FROM status_commands
    WHERE command = 'give_up' GROUP BY video_id) ON id = video_id
"""

DELETE_VIDEOS_CASCADE = """
SELECT v.id, slug, status, t.id AS transcript_id
FROM videos AS v LEFT JOIN transcripts AS t ON t.video_id = v.id
WHERE NOT EXISTS (SELECT 1 FROM status_commands AS c WHERE command = 'delete' AND c.video_id = v.id)
"""

# Each video's state history during command replay; step 0 is the initial state.
COMMAND_TRAIL = f"""
WITH RECURSIVE commands AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY seq) AS step
    FROM (SELECT DISTINCT * FROM status_commands)
    WHERE command IN ('transition', 'reset_retries', 'give_up')),
trail AS (
    SELECT id, 0::BIGINT AS step, NULL::BIGINT AS seq, NULL::BOOLEAN AS applied,
        status AS status_before, status, retry_count, s3_key, last_error
    FROM videos
    UNION ALL
    SELECT id, step, seq, moves OR command <> 'transition', status,
        CASE WHEN moves THEN new_status WHEN command = 'give_up' THEN 'permanent_failure'
            ELSE status END,
        if(command = 'reset_retries', 0, retry_count + if(moves AND increment_retry, 1, 0)),
        if(moves, coalesce(s3_key, old_key), old_key),
        CASE WHEN moves THEN last_error
            WHEN command = 'give_up' THEN 'Manual Review: ' || coalesce(reason, '')
            ELSE old_error END
    FROM (
        SELECT c.*, id, status, retry_count, t.s3_key AS old_key, t.last_error AS old_error,
            coalesce(command = 'transition' AND retry_count < 5 AND new_status IN {STATUSES}
                AND (allowed IS NULL OR list_contains(allowed, status)), false) AS moves
        FROM trail AS t JOIN commands AS c ON video_id = id AND c.step = t.step + 1))
SELECT * FROM trail
"""

REPLAY_STATUS_COMMANDS = f"""
SELECT id, status, retry_count, s3_key, last_error,
    count(*) FILTER (applied) OVER video AS n_applied,
    count(*) FILTER (NOT applied) OVER video AS n_rejected
FROM ({COMMAND_TRAIL}) WINDOW video AS (PARTITION BY id) QUALIFY step = max(step) OVER video
"""
