"""Progress tracking for the job runs of one processing pass over a set of lanes."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    format_string,
    isnotnull,
    isnull,
    lit,
    posexplode,
    shiftrightunsigned,
    when,
    xxhash64,
)

from gavelworks.domain import (
    DISCOVERED,
    ERROR,
    FAILED,
    FATAL,
    INFO,
    LANE_KEY,
    WARN,
    Lane,
)
from gavelworks.functions.binding import named_struct
from gavelworks.functions.dates import timestamp_literal
from gavelworks.functions.tallies import to_counter, count_by_key
from gavelworks.functions.text import null_to_empty
from gavelworks.operators import logs, runs
from gavelworks.operators.discovery import LISTING_ORDER
from gavelworks.operators.runs import COUNTED_KINDS
from gavelworks.plans import bookkeeping
from gavelworks.plans.processing import Worker
from gavelworks.session import create_local_df, run_concurrently
from gavelworks.sources.catalog import Tables
from gavelworks.sources.folders import observe_metrics
from gavelworks.sources.tables import JOB_RUNS, RUN_OUTCOMES

_RELEASED = "released"
_QUEUED = "queued"
_TOTALS = COUNTED_KINDS | {"stuck_reset": [_RELEASED], "n_queued": [_QUEUED]}
_N_KINDS = sum(map(len, COUNTED_KINDS.values()))


class ProgressTracker:
    """Tracks one open run per lane, committing outcomes together with the updated run counters.

    Outcomes are counted during the write, so the driver stores only per-lane totals.
    """

    def __init__(self, worker: Worker, lanes: list[Lane]):
        self.errors: dict[Lane, str] = {}
        self._catalog = worker.catalog
        self._clock = worker.clock
        self._lanes = lanes
        self._counts = self._drafted = Counter()
        pass_number = worker.catalog.current().reserve(JOB_RUNS, 1) + 1
        self._opening = (worker.name, worker.clock(), pass_number)
        self._holder = f"pass {pass_number}"
        self._catalog.commit(lambda tables: self._hold(tables.create(RUN_OUTCOMES)))

    @property
    def runs(self) -> DataFrame:
        """The runs as of the last commit, with `stuck_reset` and each lane's `fatal_error`, if any."""
        return self._runs(self._counts).drop("n_queued")

    @property
    def healthy(self) -> list[Lane]:
        """The lanes that have not failed."""
        return [lane for lane in self._lanes if lane not in self.errors]

    @contextmanager
    def stage(self) -> Iterator[None]:
        """Wrap the commit of a step below, applying its pending counts only if it succeeds."""
        yield
        self._counts = self._drafted

    def fail(self, lanes: Iterable[Lane], message: str) -> None:
        """Record a fatal error for each of the given lanes that has not already failed."""
        self.errors |= dict.fromkeys({*lanes} & {*self.healthy}, message)

    def per_lane(self, condition: Column | bool = True) -> Column:
        """Return an aggregate that counts matching rows per lane; read it with `to_counter`."""
        return count_by_key(LANE_KEY, len(self._lanes), condition)

    def record_discovery(
        self, tables: Tables, records: DataFrame, released_counts: Counter
    ) -> None:
        """Commit step: record one outcome per discovered record and the videos released per lane."""
        outcomes = self._outcomes(records, lit(DISCOVERED), *LISTING_ORDER)
        self._drafted = (
            self._counts
            + self._append(tables, outcomes)
            + _key_counts_by_kind(_RELEASED, released_counts)
        )
        self._hold(tables)

    def record_videos(self, tables: Tables, reports: DataFrame) -> None:
        """Commit step: record a processing stage's outcomes and log each failure."""
        with_context = reports.withColumn(
            "context", when(col("outcome") == FAILED, col("stage"))
        )
        outcomes = self._outcomes(with_context, col("outcome"), "video_id")
        cause = concat(
            lit("["), "context", lit("] "), null_to_empty(col("error_message"))
        )
        message = format_string(logs.VIDEO_FAILED_TEMPLATE, "video_id", cause)
        log_record = when(
            col("kind") == FAILED, _log_record(ERROR, message, col("happened_at"))
        )
        new_counts = self._append(tables, outcomes)
        self._drafted = self._counts + new_counts
        n_failed = sum(new_counts[*lane, FAILED] for lane in self._lanes)
        run_concurrently(
            tables.spark,
            lambda: self._hold(tables),
            lambda: _append_logs(tables, outcomes, n_failed, log_record),
        )

    def log_start(
        self,
        tables: Tables,
        queued_counts: Counter,
        discovery_start: datetime,
        discovery_end: datetime,
    ) -> None:
        """Commit step: log each run's start, stalled-video check, discovery and queue size."""
        run_start = col("start_time")
        discovery_start_col = timestamp_literal(discovery_start)
        is_healthy = isnull("fatal_error")
        released_msg = format_string("Released %d stalled videos", "stuck_reset")
        discovered_msg = format_string(
            logs.DISCOVERY_ENDED_TEMPLATE, "items_discovered"
        )
        queued_msg = format_string(logs.QUEUE_SIZE_TEMPLATE, "n_queued")
        _append_logs(
            tables,
            self._runs(
                self._counts + _key_counts_by_kind(_QUEUED, queued_counts)
            ).withColumnRenamed("id", "run_id"),
            len(self._lanes),
            _log_record(
                INFO, format_string("Run opened for %s-%s", *LANE_KEY), run_start
            ),
            _log_record(INFO, "Looking for stalled videos", run_start),
            when(
                col("stuck_reset") == 0,
                _log_record(INFO, "Nothing has stalled", discovery_start_col),
            ),
            when(
                col("stuck_reset") > 0,
                _log_record(WARN, released_msg, discovery_start_col),
            ),
            _log_record(INFO, logs.DISCOVERY_STARTED_TEMPLATE, discovery_start_col),
            when(
                is_healthy,
                _log_record(INFO, discovered_msg, timestamp_literal(discovery_end)),
            ),
            when(
                is_healthy,
                _log_record(INFO, queued_msg, timestamp_literal(self._clock())),
            ),
        )

    def close(self) -> DataFrame:
        """Close all runs with their current counters and return them with the schema of `runs`."""
        now, open_runs = self._clock(), self.runs
        errors = open_runs.select(
            *LANE_KEY, col("fatal_error").alias("error_message")
        ).dropna()
        fatal_outcomes = self._outcomes(errors, lit(FATAL))
        log_record = _log_record(
            ERROR, concat(lit("Run aborted: "), "error_message"), timestamp_literal(now)
        )
        closed_runs = runs.closed(
            open_runs, isnotnull("fatal_error"), col("fatal_error"), now
        )

        def write_closed_runs(tables: Tables) -> None:
            partitions = tables.held_parts(JOB_RUNS, self._holder) or None
            writes = [lambda: tables.merge(JOB_RUNS, closed_runs, partitions)]
            if self.errors:
                writes += [
                    lambda: self._append(tables, fatal_outcomes),
                    lambda: _append_logs(
                        tables, fatal_outcomes, len(self.errors), log_record
                    ),
                ]
            run_concurrently(tables.spark, *writes)

        self._catalog.commit(write_closed_runs)
        return closed_runs

    def _runs(self, counts: Counter) -> DataFrame:
        def build_row(lane: Lane) -> tuple:
            totals = (
                sum(counts[*lane, kind] for kind in kinds) for kinds in _TOTALS.values()
            )
            return *lane, *totals, self.errors.get(lane)

        totals_ddl = "".join(f"{name} bigint, " for name in _TOTALS)
        schema = f"state string, source string, {totals_ddl}fatal_error string"
        lanes = create_local_df(
            self._catalog.spark, schema, map(build_row, self._lanes)
        )
        # Compute the IDs in a task; threads evaluating them on the driver would share a JSON writer.
        return runs.open_runs(lanes.coalesce(1), *self._opening)

    def _outcomes(self, df: DataFrame, kind: Column, *key_columns: str) -> DataFrame:
        """Build outcomes with deterministic IDs (run, kind and row key), so retries reproduce them."""
        run_id = runs.run_id(*self._opening)
        now = timestamp_literal(self._clock())
        outcomes = df.withColumns({"run_id": run_id, "kind": kind, "happened_at": now})
        outcome_id = shiftrightunsigned(xxhash64("run_id", "kind", *key_columns), 1)
        return outcomes.withColumn("outcome_id", outcome_id)

    def _append(self, tables: Tables, outcomes: DataFrame) -> Counter:
        """Append outcomes and return their counts by lane and kind."""
        observed_df, get_metrics = observe_metrics(
            outcomes, n=count_by_key([*LANE_KEY, "kind"], _N_KINDS * len(self._lanes))
        )
        tables.append(
            RUN_OUTCOMES, RUN_OUTCOMES.with_defaults(observed_df, self._clock())
        )
        return to_counter(get_metrics()["n"])

    def _hold(self, tables: Tables) -> None:
        tables.hold(
            JOB_RUNS, self._runs(self._drafted).select(JOB_RUNS.columns), self._holder
        )


def _key_counts_by_kind(kind: str, lane_counts: Counter) -> Counter:
    return Counter({(*lane, kind): count for lane, count in lane_counts.items()})


def _log_record(level: str, message: Column | str, created_at: Column) -> Column:
    return named_struct(level=lit(level), message=lit(message), created_at=created_at)


def _append_logs(
    tables: Tables, df: DataFrame, n_rows: int, *log_records: Column
) -> None:
    """Append each row's non-null log records under its `run_id`; `n_rows` rows produce records."""
    exploded = posexplode(array_compact(array(*log_records))).alias("line_no", "line")
    logs_df = df.select("run_id", exploded).select("run_id", "line_no", "line.*")
    order = ["run_id", "line_no", "message"]
    bookkeeping.append_few_logs(
        tables, logs_df, order, at_most=n_rows * len(log_records)
    )
