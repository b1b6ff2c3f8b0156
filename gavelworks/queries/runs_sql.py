"""DuckDB SQL for the job run and log queries."""

from gavelworks.queries.shared_sql import NOW

APPEND_RUN_LOGS = f"""
SELECT outcome_id, run_id,
    (SELECT coalesce(max(id), 0) FROM job_logs) + row_number() OVER (ORDER BY outcome_id) AS log_id,
    (SELECT count(*) FROM job_logs WHERE job_logs.run_id = o.run_id)
        + row_number() OVER (PARTITION BY run_id ORDER BY outcome_id) AS line_no,
    'ERROR' AS level, coalesce(error_message, '') AS message,
    coalesce(happened_at, {NOW}) AS created_at
FROM (SELECT DISTINCT * FROM run_outcomes) AS o
WHERE kind IN ('failed', 'fatal') AND run_id IN (SELECT id FROM job_runs)
"""

OUTCOME_COUNTS = """
SELECT run_id, count(*) FILTER (kind = 'discovered') AS discovered,
    count(*) FILTER (kind IN ('completed', 'skipped')) AS processed,
    count(*) FILTER (kind = 'failed') AS failed, bool_or(kind = 'fatal') AS crashed,
    first(error_message ORDER BY outcome_id) FILTER (kind = 'fatal') AS fatal_error,
    max(happened_at) AS last_outcome_at
FROM (SELECT DISTINCT * FROM run_outcomes) WHERE run_id IS NOT NULL GROUP BY run_id
"""

RUN_COUNTERS = f"""
SELECT id, coalesce(discovered, 0) AS items_discovered, coalesce(processed, 0) AS items_processed,
    coalesce(failed, 0) AS items_failed,
    r.items_discovered IS DISTINCT FROM coalesce(discovered, 0)
        OR r.items_processed IS DISTINCT FROM coalesce(processed, 0)
        OR r.items_failed IS DISTINCT FROM coalesce(failed, 0) AS was_stale
FROM job_runs AS r LEFT JOIN ({OUTCOME_COUNTS}) ON run_id = id WHERE status = 'running'
"""

FINALIZE_RUNS = f"""
SELECT id, true AS was_closed,
    CASE WHEN crashed THEN 'failed' WHEN failed > 0 THEN 'completed_with_errors'
        ELSE 'completed' END AS status,
    {NOW} AS end_time, coalesce(discovered, 0) AS items_discovered,
    coalesce(processed, 0) AS items_processed, coalesce(failed, 0) AS items_failed,
    fatal_error AS error_summary
FROM job_runs LEFT JOIN ({OUTCOME_COUNTS}) ON run_id = id WHERE status = 'running'
UNION ALL
SELECT id, false, status, end_time, items_discovered, items_processed, items_failed, error_summary
FROM job_runs WHERE status IS DISTINCT FROM 'running'
"""

UNIQUE_ERROR_DIGEST = r"""
SELECT trim(regexp_replace(regexp_replace(regexp_replace(message,
        '(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}', '<id>', 'g'),
        '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS signature,
    count(*) AS n_lines, count(DISTINCT run_id) AS n_runs,
    count(DISTINCT [state, source]) FILTER (r.id IS NOT NULL) AS n_lanes,
    min(created_at) AS first_seen, max(created_at) AS last_seen, arg_min(message, l.id) AS example
FROM job_logs AS l LEFT JOIN job_runs AS r ON r.id = run_id
WHERE level = 'ERROR' GROUP BY signature
"""

COLLAPSE_REPEATED_LOGS = """
WITH blocked AS (
    SELECT *, if(run_id IS NULL, id, row_number() OVER (PARTITION BY run_id ORDER BY id)
        - row_number() OVER (PARTITION BY run_id, level, message ORDER BY id)) AS block
    FROM job_logs)
SELECT min(id) AS first_id, max(id) AS last_id, run_id, level, message, count(*) AS n_lines,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM blocked GROUP BY run_id, level, message, block
"""

RUN_LOG_RECONCILIATION = r"""
WITH lines AS (
    SELECT *, TRY_CAST(regexp_extract(message, '^Discovered (\d{1,9}) videos\.$', 1) AS INT) AS n,
        TRY_CAST(regexp_extract(message, '^Found (\d{1,9}) videos requiring processing\.$', 1)
            AS INT) AS queue
    FROM job_logs)
SELECT r.id AS run_id, arg_max(n, l.id) FILTER (n IS NOT NULL) AS logged_found,
    arg_max(queue, l.id) FILTER (queue IS NOT NULL) AS logged_queue,
    count(*) FILTER (level = 'ERROR' AND starts_with(message, 'Video ')) AS logged_failures,
    coalesce(logged_found = items_discovered, false) AS found_agrees,
    coalesce(logged_queue = items_processed::BIGINT + items_failed, false) AS queue_agrees,
    coalesce(logged_failures = items_failed, false) AS failures_agree
FROM job_runs AS r LEFT JOIN lines AS l ON l.run_id = r.id
WHERE status IN ('completed', 'completed_with_errors')
GROUP BY r.id, items_discovered, items_processed, items_failed
"""

RUN_PHASE_DURATIONS = """
WITH milestones AS (
    SELECT run_id,
        epoch_us(min(created_at) FILTER (starts_with(message, 'Starting Discovery Phase'))) AS a,
        epoch_us(min(created_at) FILTER (starts_with(message, 'Discovered '))) AS b,
        epoch_us(min(created_at) FILTER (starts_with(message, 'Found '))) AS c
    FROM job_logs GROUP BY run_id)
SELECT id AS run_id, state, source, (a - epoch_us(start_time)) // 1000 AS maintenance_ms,
    (b - a) // 1000 AS discovery_ms, (epoch_us(end_time) - c) // 1000 AS processing_ms
FROM job_runs LEFT JOIN milestones ON milestones.run_id = id
"""

OVERLAPPING_RUNS = """
WITH spans AS (
    SELECT id, state, source, start_time AS opened,
        coalesce(end_time, start_time + INTERVAL 10 HOUR) AS closed
    FROM job_runs WHERE closed > opened)
SELECT a.id, state, source,
    count(*) FILTER (b.opened <= a.opened AND b.closed > a.opened) - 1 AS active_at_start,
    count(*) FILTER (b.opened < a.closed AND b.closed > a.opened) - 1 AS n_overlapping
FROM spans AS a JOIN spans AS b USING (state, source) GROUP BY a.id, state, source
"""

LANE_FAILURE_STREAKS = """
WITH closed AS (
    SELECT *, count(*) FILTER (status <> 'failed') OVER lane AS streak,
        lead(start_time) OVER lane AS next_start
    FROM job_runs WHERE status <> 'running'
    WINDOW lane AS (PARTITION BY state, source ORDER BY start_time, id))
SELECT first(id ORDER BY start_time, id) AS first_run_id, state, source, count(*) AS n_runs,
    min(start_time) AS first_start, max(start_time) AS last_start,
    last(next_start ORDER BY start_time, id) AS recovered_at,
    last(error_summary ORDER BY start_time, id) AS last_error
FROM closed WHERE status = 'failed' GROUP BY state, source, streak HAVING n_runs >= 2
"""

LOOKBACK_COVERAGE_GAPS = """
WITH neighbors AS (
    SELECT *, lead(start_time) OVER (PARTITION BY state, source ORDER BY start_time) AS later
    FROM (
        SELECT DISTINCT state, source, start_time FROM job_runs
        WHERE status IN ('completed', 'completed_with_errors')))
SELECT state, source, start_time AS gap_start, later - INTERVAL 24 HOUR AS gap_end,
    ceil((epoch_us(later) - epoch_us(start_time)) / 86400e6)::INT AS days_back_needed,
    (SELECT count(*) FROM job_runs AS r WHERE r.state = n.state AND r.source = n.source
        AND r.start_time > n.start_time AND r.start_time < n.later) AS n_other_runs
FROM neighbors AS n WHERE later > start_time + INTERVAL 24 HOUR
"""
