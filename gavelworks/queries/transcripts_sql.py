"""DuckDB SQL for the transcript queries."""

from gavelworks.queries.media_sql import STORAGE_RECONCILIATION
from gavelworks.queries.shared_sql import (
    MEDIA_URL,
    NOW,
    OBJECT_KEY,
    has_text,
    json_string,
    stable_id,
)

_CHANNEL = "$.results.channels[0]"

PARSED_RESPONSES = f"""
SELECT *, document IS NOT NULL AS is_good,
    coalesce({json_string("document", f"{_CHANNEL}.alternatives[0].transcript")}, '') AS text,
    coalesce({json_string("document", f"{_CHANNEL}.detected_language")}, 'en') AS language
FROM (
    SELECT DISTINCT *, if(status_code = 200 AND json_valid(raw_json), raw_json, NULL) AS document
    FROM speech_responses)
"""

EXTRACT_TRANSCRIPTS = f"""
SELECT response_id, video_id, text, language FROM ({PARSED_RESPONSES}) WHERE is_good
"""

SKIP_TRANSCRIBED = f"""
SELECT v.id,
    CASE WHEN t.id IS NULL THEN 'absent' WHEN {has_text("text")} THEN 'present' ELSE 'blank' END
        AS transcript_state,
    transcript_state <> 'present' AS needs_transcription,
    if(needs_transcription, status, 'completed') AS status,
    if(needs_transcription, last_error, NULL) AS last_error
FROM videos AS v LEFT JOIN transcripts AS t ON video_id = v.id
WHERE status IN ('downloaded', 'transcribing') AND retry_count < 5
"""

_TRANSCRIPTION_RESULTS = f"""
SELECT id,
    CASE WHEN response_id IS NULL THEN 'no_answer'
        WHEN provider <> 'asr_main' THEN 'unsupported_provider'
        WHEN status_code IS DISTINCT FROM 200 THEN 'error' WHEN is_good THEN 'ok'
        ELSE 'bad_json' END AS outcome,
    response_id, status_code,
    if(response_id IS NULL, 'fetch failed', error_message) AS error_message,
    if(outcome = 'ok', text, NULL) AS text, if(outcome = 'ok', language, NULL) AS language
FROM videos LEFT JOIN (
    SELECT * FROM ({PARSED_RESPONSES})
    QUALIFY response_id = min(response_id) OVER (PARTITION BY media_url)) ON media_url = {MEDIA_URL}
"""

TRANSCRIBE_MEDIA = f"{_TRANSCRIPTION_RESULTS} WHERE status = 'downloaded' AND s3_key <> '' AND retry_count < 5"

TRANSCRIBE_STORE = f"""
WITH own_keys AS (
    SELECT id, {OBJECT_KEY} AS object_key FROM videos
    UNION SELECT id, if(s3_key LIKE 'https://%',
        regexp_extract(s3_key, '^https://[^/?]*/([^?]*)', 1), s3_key) FROM videos),
kept AS (
    SELECT id, object_key,
        min(id) OVER (PARTITION BY coalesce(nullif(checksum, ''), object_key)) AS transcribed_as
    FROM own_keys JOIN media_objects USING (object_key))
SELECT kept.*, answers.* EXCLUDE (id)
FROM kept JOIN ({_TRANSCRIPTION_RESULTS}) AS answers ON answers.id = transcribed_as
"""

LATEST_USABLE_RESPONSES = f"""
SELECT * FROM ({PARSED_RESPONSES}) WHERE is_good AND video_id IN (SELECT id FROM videos)
QUALIFY response_id = max(response_id) OVER (PARTITION BY video_id)
"""

UPSERT_TRANSCRIPTS = f"""
WITH winners AS ({LATEST_USABLE_RESPONSES})
SELECT video_id, coalesce(id, {stable_id("'transcript'", "video_id")}) AS id, w.provider,
    w.language, w.text, w.raw_json, {NOW} AS created_at,
    if(t.id IS NULL, 'inserted', 'replaced') AS change
FROM winners AS w LEFT JOIN transcripts AS t USING (video_id)
UNION ALL
SELECT video_id, id, provider, language, text, raw_json, created_at, 'unchanged'
FROM transcripts ANTI JOIN winners USING (video_id)
"""

FINISH_TRANSCRIPTIONS = f"""
SELECT id, coalesce(retry_count < 5, false) AS applied, if(applied, 'completed', status) AS status,
    if(applied, NULL, last_error) AS last_error, language, text
FROM videos JOIN ({LATEST_USABLE_RESPONSES}) ON video_id = id WHERE status = 'transcribing'
"""

_HEARING_MONTH = "coalesce(strftime(hearing_date, '%Y-%m'), 'unknown') AS hearing_month"

TRANSCRIPT_TURNAROUND = f"""
WITH waits AS (
    SELECT state, source, {_HEARING_MONTH}, video_id, if(t.created_at >= v.created_at,
        (epoch_us(t.created_at) - epoch_us(v.created_at)) // 1000000, NULL) AS delay
    FROM videos AS v LEFT JOIN transcripts AS t ON video_id = v.id AND {has_text("text")})
SELECT state, source, hearing_month, count(*) AS n_videos, count(video_id) AS n_transcribed,
    n_transcribed / n_videos AS coverage,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_seconds,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) * 9 + 9) // 10] AS p90_seconds
FROM waits GROUP BY state, source, hearing_month
"""


def _number(path: str) -> str:
    is_number = f"json_type(document, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"if({is_number}, TRY_CAST(document ->> '{path}' AS DOUBLE), NULL)"


SPEECH_USAGE = f"""
WITH calls AS (
    SELECT *, {_number("$.metadata.duration")} AS duration,
        {_number(f"{_CHANNEL}.alternatives[0].confidence")} AS confidence,
        is_good AND media_url IS NOT NULL
            AND response_id > min(response_id) OVER (PARTITION BY media_url, is_good) AS is_repeat
    FROM ({PARSED_RESPONSES}))
SELECT provider, coalesce(strftime(received_at, '%Y-%m-%d'), 'unknown') AS usage_day,
    count(*) AS n_calls, count(*) FILTER (NOT is_good) AS n_errors,
    coalesce(sum(duration), 0) AS audio_seconds, count(*) FILTER (is_repeat) AS n_repeats,
    coalesce(sum(duration) FILTER (is_repeat), 0) AS repeat_seconds,
    avg(confidence) AS mean_confidence
FROM calls GROUP BY provider, usage_day
"""

TRANSCRIPT_SEARCH_INDEX = r"""
WITH words AS (
    SELECT video_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place
    FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS terms FROM transcripts))
SELECT term, video_id, count(*)::INT AS occurrences, min(place)::INT AS first_position,
    count(*) OVER (PARTITION BY term) AS n_videos
FROM words GROUP BY term, video_id
"""

TRANSCRIPT_SEARCH = f"""
WITH postings AS ({TRANSCRIPT_SEARCH_INDEX}),
lengths AS (
    SELECT video_id, sum(occurrences) / avg(sum(occurrences)) OVER () AS relative_length,
        count(*) OVER () AS n_documents
    FROM postings GROUP BY video_id),
searches AS (
    SELECT search_text, unnest(string_split(search_text, ' ')) AS term
    FROM unnest(['water budget', 'school library funding', 'comisión votación']) AS s(search_text)),
scores AS (
    SELECT search_text, video_id, sum(ln(1 + (n_documents - n_videos + 0.5) / (n_videos + 0.5))
        * 2.2 * occurrences / (occurrences + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM searches JOIN postings USING (term) JOIN lengths USING (video_id) GROUP BY ALL)
SELECT search_text, row_number() OVER (
        PARTITION BY search_text ORDER BY round(score, 9) DESC, video_id)::INT AS result_no,
    video_id, score, slug, title
FROM scores JOIN videos ON id = video_id QUALIFY result_no <= 10
"""

TRANSCRIPT_EXPORT = f"""
SELECT video_id, state, source, {_HEARING_MONTH}, slug, title, hearing_date, video_page_url,
    language, text
FROM videos JOIN transcripts ON video_id = videos.id
WHERE status = 'completed' AND {has_text("text")}
"""

SPEECH_TO_TEXT = f"""
WITH frames AS (
    SELECT object_key, generate_subscripts(pieces, 1) AS frame_no, unnest(pieces) AS digits
    FROM (SELECT object_key, regexp_extract_all(hex(audio), '.{{64}}') AS pieces FROM media_audio)),
sounds AS MATERIALIZED (
    SELECT digits, [(('0x' || digits[n:n + 1])::INT + 128) % 256 - 128 FOR n IN range(1, 64, 2)]
        ::DOUBLE[] AS samples
    FROM (SELECT DISTINCT digits FROM frames)),
best AS (
    SELECT digits,
        min({{loss: -bias - list_dot_product(samples, weights), unit: unit_id}}).unit AS unit_id
    FROM sounds, (SELECT unit_id, bias, weights::DOUBLE[] AS weights FROM speech_model)
    GROUP BY digits),
said AS (
    SELECT *, coalesce(lag(token) OVER (PARTITION BY object_key ORDER BY frame_no), '.') AS before
    FROM (
        SELECT * FROM frames JOIN best USING (digits)
        QUALIFY unit_id IS DISTINCT FROM
            lag(unit_id) OVER (PARTITION BY object_key ORDER BY frame_no))
    JOIN speech_model USING (unit_id) WHERE token <> ''),
texts AS (
    SELECT object_key, ltrim(string_agg(if(token IN ('.', ','), '', ' ')
        || if(before = '.', upper(token[1]) || token[2:], token), '' ORDER BY frame_no)) AS heard
    FROM said GROUP BY object_key),
languages AS (
    SELECT object_key, language AS commonest FROM said WHERE language <> ''
    GROUP BY object_key, language
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY count(*) DESC, language) = 1)
SELECT object_key, video_id, if(audio IS NULL, 'no_audio', 'ok') AS outcome,
    octet_length(audio) // 32 AS n_frames, if(audio IS NULL, NULL, coalesce(heard, '')) AS text,
    if(audio IS NULL, NULL, coalesce(commonest, 'en')) AS language
FROM media_objects LEFT JOIN media_audio USING (object_key) LEFT JOIN texts USING (object_key)
    LEFT JOIN languages USING (object_key) JOIN ({STORAGE_RECONCILIATION}) USING (object_key)
"""
