"""SQL expressions shared by the DuckDB queries.

The queries are written for clarity, using plain window functions, subqueries and recursive CTEs.
They expect one view per table and a UTC session time zone.
"""

NOW = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"
SPACE = r"\t-\r \x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}"
STATUSES = """('pending', 'downloading', 'downloaded', 'transcribing', 'completed', 'failed',
    'permanent_failure')"""
IN_PROGRESS_STATUSES = "('pending', 'downloading', 'downloaded', 'transcribing')"
CLAIMABLE = "status IN ('pending', 'failed') AND retry_count < 5"
MEDIA_URL = "coalesce(nullif(original_video_url, ''), video_page_url)"
OBJECT_KEY = """'videos/' || state || '/' || source || '/'
    || coalesce(strftime(hearing_date, '%Y/%m'), '1970/01') || '/' || slug || '.mp4'"""
FETCHED = "coalesce(status_code BETWEEN 200 AND 299, false)"
TRANSIENT_STATUS = """(status_code IS NULL OR status_code IN (408, 425, 429, 499)
    OR status_code BETWEEN 500 AND 599)"""
TRANSFER_VERDICT = f"""CASE WHEN coalesce(n_bytes, 0) <= 0 THEN 'no_data'
    WHEN error_message IS NOT NULL OR NOT {FETCHED} THEN 'transfer_failed'
    WHEN n_bytes < 5242880 THEN 'too_small' ELSE 'valid' END"""

_CODE = """coalesce(nullif(status_code, 0),
    TRY_CAST(regexp_extract(error_message, '(?i)status ([0-9]+)', 1) AS HUGEINT))"""
ERROR_RULE = f"""CASE WHEN {_CODE} IN (408, 425, 429, 499) OR {_CODE} BETWEEN 500 AND 599 THEN 1
    WHEN {_CODE} BETWEEN 400 AND 499 THEN 2
    WHEN regexp_matches(lower(error_message), 'http error (400|401|403|404)') THEN 3
    WHEN regexp_matches(lower(error_message),
        'econnreset|etimedout|enotfound|econnrefused|eai_again|fetch failed|socket hang up') THEN 4
    ELSE 5 END"""
RETRYABLE = f"({ERROR_RULE} IN (1, 4))"


def trimmed(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace from `expr`."""
    return f"regexp_replace({expr}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def has_text(expr: str) -> str:
    """Return a SQL predicate that checks whether `expr` contains a non-whitespace character."""
    return f"coalesce(regexp_matches({expr}, '[^{SPACE}]'), false)"


def json_string(document: str, path: str) -> str:
    """Return SQL that extracts the string at `path` from valid JSON, or null if there is none."""
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN {document} ->> '{path}' END"


def stable_id(*parts: str) -> str:
    """Return SQL for the deterministic ID that the library derives from an entity type and key."""
    digest = f"sha256(to_json([{', '.join(parts)}])::VARCHAR)"
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return rf"regexp_replace({digest}, '{uuid_pattern}', '\1-\2-8\3-8\4-\5')"


_PLAIN_TITLE = trimmed(
    f"regexp_replace(strip_accents(lower(title)), '[^a-z0-9{SPACE}-]', '', 'g')"
)
SLUG = f"""lower(state) || '-' || lower(source) || '-'
    || regexp_replace(regexp_replace({_PLAIN_TITLE}, '[{SPACE}]+', '-', 'g'), '-+', '-', 'g')
    || '-' || strftime(hearing_date, '%Y-%m-%d')"""
