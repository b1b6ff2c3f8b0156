"""Domain constants: keys, statuses and default limits."""

from dataclasses import dataclass

# A lane is the archive of one legislative chamber in one state.
LANE_KEY = ["state", "source"]
NATURAL_KEY = [*LANE_KEY, "external_id"]
Lane = tuple[str, str]

# House archives are a single HTML page; senate archives are paginated JSON, newest first.
HOUSE = "house"
SENATE = "senate"

# Video statuses, in lifecycle order.
PENDING = "pending"
DOWNLOADING = "downloading"
DOWNLOADED = "downloaded"
TRANSCRIBING = "transcribing"
COMPLETED = "completed"
FAILED = "failed"
PERMANENT_FAILURE = "permanent_failure"

ACTIVE_STATUSES = [PENDING, DOWNLOADING, DOWNLOADED, TRANSCRIBING]
VIDEO_STATUSES = [*ACTIVE_STATUSES, COMPLETED, FAILED, PERMANENT_FAILURE]
CLAIMABLE_STATUSES = [PENDING, FAILED]
IN_FLIGHT_STATUSES = [DOWNLOADING, TRANSCRIBING]
STORED_STATUSES = [DOWNLOADED, TRANSCRIBING, COMPLETED]
TERMINAL_STATUSES = [COMPLETED, PERMANENT_FAILURE]

# Run statuses.
RUNNING = "running"
COMPLETED_WITH_ERRORS = "completed_with_errors"
RUN_STATUSES = [RUNNING, COMPLETED, FAILED, COMPLETED_WITH_ERRORS]
SUCCESSFUL_RUN_STATUSES = [COMPLETED, COMPLETED_WITH_ERRORS]

# Outcome types within a run, in addition to COMPLETED and FAILED.
DISCOVERED = "discovered"
SKIPPED = "skipped"
FATAL = "fatal"

# Log levels.
INFO = "INFO"
WARN = "WARN"
ERROR = "ERROR"

MAX_RETRIES = 5
STUCK_HOURS = 10
QUEUE_LIMIT = 1000
MAX_PAGES = 20
MAX_PAGE_FAILURES = 2
MIB = 1024 * 1024
MIN_MEDIA_BYTES = 5 * MIB


@dataclass(frozen=True)
class Limits:
    """Retry limit, stuck-video timeout and per-lane queue limit for a processing pass."""

    max_retries: int = MAX_RETRIES
    stuck_hours: float = STUCK_HOURS
    queue_limit: int = QUEUE_LIMIT
