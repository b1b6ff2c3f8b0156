"""Replay a backlog of commands, validating each against the state produced by earlier ones.

Replay is a sequential fold, and a video can have any number of commands. However, validation reads
only the status and retry count, which have low cardinality, so a block of commands can be reduced
to a small map from start state to end state. Blocks are reduced in parallel, the maps are composed
recursively in the same way, and each block is then replayed from its known start state.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    flatten,
    inline,
    least,
    lit,
    map_from_arrays,
    nvl2,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from gavelworks.domain import MAX_RETRIES, PERMANENT_FAILURE, VIDEO_STATUSES
from gavelworks.functions.binding import null_to_false, named_struct
from gavelworks.functions.dates import timestamp_literal
from gavelworks.functions.numbers import integer_divide
from gavelworks.operators.lifecycle import (
    TRANSITION_FIELDS,
    manual_review_error,
    check_transition,
)
from gavelworks.operators.ordered import with_running_sums, with_range_buckets
from gavelworks.operators.skew import salted_join
from gavelworks.session import should_broadcast
from gavelworks.sources.folders import materialize

TRANSITION = "transition"
RESET_RETRIES = "reset_retries"
GIVE_UP = "give_up"
DELETE = "delete"

# Commands per block. Splitting is only worth the overhead when a video spans several blocks.
BLOCK_SIZE = 128
_SPLIT_THRESHOLD_BLOCKS = 8

_TransitionFn = Callable[[Column, Column], Column]


def audit_commands(
    videos: DataFrame,
    commands: DataFrame,
    max_retries: int = MAX_RETRIES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each distinct command for a known video with its outcome and before/after state.

    Deletes are not state transitions and are handled by `maintenance.delete_videos`.
    """
    fields = struct("seq", "command", *TRANSITION_FIELDS, "reason")
    steps = (
        commands.filter(col("command").isin(TRANSITION, RESET_RETRIES, GIVE_UP))
        .filter(col("video_id").isNotNull())
        .select("video_id", col("seq").alias("place"), fields.alias("step"))
        .distinct()
    )
    max_steps = steps.groupBy("video_id").count().agg(F.max("count")).first()[0] or 0
    start_states = videos.selectExpr(
        "id AS video_id", "struct(status, retry_count) AS start"
    )
    max_blocks = ceil(max_steps / block_size)
    may_broadcast = should_broadcast(videos, commands)
    if max_blocks > _SPLIT_THRESHOLD_BLOCKS:
        split_blocks = _split_into_blocks(steps, block_size, may_broadcast)
        blocks = salted_join(
            split_blocks,
            start_states,
            ["video_id"],
            ["block_no"],
            "inner",
            may_broadcast,
        )
    else:
        start_states = start_states if may_broadcast else start_states.hint("merge")
        blocks = _collect_blocks(steps, lit(0), "video_id").join(
            start_states, "video_id"
        )
        max_blocks = 1

    transition_fn = partial(_next_state, max_retries=max_retries)
    states = _reachable_states(col("start"), max_retries, max_steps)
    traced = _trace_states(blocks, transition_fn, states, max_blocks, block_size)
    state_before = col("before")
    step = col("step")
    return traced.select(
        "video_id",
        "step.*",
        _is_applicable(state_before, step, max_retries).alias("applied"),
        col("before.status").alias("status_before"),
        col("after.status").alias("status_after"),
        col("after.retry_count").alias("retry_count_after"),
    )


def build_replayed_videos(
    videos: DataFrame, audit: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the final state of each audited video, with `n_applied` and `n_rejected` counts."""
    command = col("command")
    applied = col("applied")
    reason = col("reason")
    reported_error = col("last_error")
    error = when(command == GIVE_UP, manual_review_error(reason)).otherwise(
        reported_error
    )

    def get_latest_applied(condition: Column, value: Column) -> Column:
        return F.max(
            when(applied & condition, named_struct(seq=col("seq"), value=value))
        )

    sets_location = (command == TRANSITION) & col("s3_key").isNotNull()
    changes = audit.groupBy(col("video_id").alias("id")).agg(
        F.max(struct("seq", "status_after", "retry_count_after")).alias("end"),
        get_latest_applied(sets_location, col("s3_key")).alias("location"),
        get_latest_applied(command != RESET_RETRIES, error).alias("error"),
        bool_or(applied & (command != GIVE_UP)).alias("is_touched"),
        count_if(applied).alias("n_applied"),
        count_if(~applied).alias("n_rejected"),
    )
    updated_columns = {
        "status": col("end.status_after"),
        "retry_count": col("end.retry_count_after"),
        "s3_key": coalesce("location.value", "s3_key"),
        "last_error": nvl2("error", "error.value", "last_error"),
        "updated_at": when(col("is_touched"), timestamp_literal(as_of)).otherwise(
            col("updated_at")
        ),
        "last_seq": col("end.seq"),
    }
    changes = changes if should_broadcast(videos, audit) else changes.hint("merge")
    updated = videos.join(changes, "id").withColumns(updated_columns)
    return updated.drop("end", "location", "error", "is_touched")


def _is_applicable(state: Column, step: Column, max_retries: int) -> Column:
    outcome = check_transition(step, state["status"], state["retry_count"], max_retries)
    return (step["command"] != TRANSITION) | (outcome == "applied")


def _next_state(state: Column, step: Column, max_retries: int) -> Column:
    command = step["command"]
    retries = state["retry_count"]
    new_state = _state(
        step["new_status"], retries + null_to_false(step["increment_retry"]).cast("int")
    )
    return (
        when(command == RESET_RETRIES, _state(state["status"], lit(0)))
        .when(command == GIVE_UP, _state(lit(PERMANENT_FAILURE), retries))
        .when(_is_applicable(state, step, max_retries), new_state)
        .otherwise(state)
    )


def _state(status: Column, retry_count: Column) -> Column:
    return named_struct(status=status, retry_count=retry_count)


def _reachable_states(start_state: Column, max_retries: int, max_steps: int) -> Column:
    """Enumerate the reachable states. Retry counts only reset to 0 or increment up to the limit."""
    initial_count = start_state["retry_count"]
    min_count = least(initial_count, lit(0))
    nonpositive_counts = sequence(
        min_count, least(min_count + max_steps, lit(0)).cast("int")
    )
    counts_within_limit = array_union(
        nonpositive_counts, sequence(lit(0), lit(max_retries))
    )
    counts = array_union(counts_within_limit, array(initial_count))
    statuses = array_union(lit(VIDEO_STATUSES), array(start_state["status"]))
    return flatten(
        transform(statuses, lambda s: transform(counts, lambda n: _state(s, n)))
    )


def _split_into_blocks(
    steps: DataFrame, block_size: int, may_broadcast: bool
) -> DataFrame:
    """Split each video's steps into blocks. `span` holds the video's block count."""
    bucketed = with_range_buckets(steps, col("place"))
    bucketed = bucketed if may_broadcast else bucketed.hint("merge")
    numbered = with_running_sums(bucketed, ["video_id"], ["place"], number=lit(1))
    with_span = numbered.withColumn("span", F.ceil(col("number_total") / block_size))
    blocks = _collect_blocks(
        with_span, integer_divide(col("number") - 1, block_size), "video_id", "span"
    )
    return materialize(blocks, "command-blocks")


def _collect_blocks(steps: DataFrame, block_no: Column, *keys: str) -> DataFrame:
    """Collect each block into one row with sorted `steps`. Callers must bound the block size."""
    sorted_steps = array_sort(
        collect_list(struct("place", "step")),
        lambda a, b: when(a["place"] < b["place"], -1).otherwise(1),
    )
    numbered = steps.withColumn("block_no", block_no)
    return numbered.groupBy(*keys, "block_no").agg(sorted_steps.alias("steps"))


def _trace_states(
    blocks: DataFrame,
    transition_fn: _TransitionFn,
    states: Column,
    max_blocks: int,
    block_size: int,
) -> DataFrame:
    """Return one row per step, with its position (`place`) and its `before` and `after` states."""
    start_state = col("start")
    if max_blocks > 1:
        block_starts = _compute_block_start_states(
            blocks, transition_fn, states, max_blocks, block_size
        )
        blocks = blocks.join(block_starts, ["video_id", "block_no"], "left")
        start_state = coalesce("entry", "start")
    history_expr = aggregate(
        "steps.step",
        array(start_state).cast("array<struct<status: string, retry_count: int>>"),
        lambda acc, step: array_append(acc, transition_fn(element_at(acc, -1), step)),
    )
    history = col("trail")
    steps_with_states = transform(
        "steps",
        lambda item, i: item.withField("before", history[i]).withField(
            "after", history[i + 1]
        ),
    )
    return blocks.withColumn("trail", history_expr).select(
        "video_id", inline(steps_with_states)
    )


def _compute_block_start_states(
    blocks: DataFrame,
    transition_fn: _TransitionFn,
    states: Column,
    max_blocks: int,
    block_size: int,
) -> DataFrame:
    """Compute the start state of each block for videos with more than one block."""
    end_states = transform(
        states,
        lambda state: aggregate(
            "steps.step", state, lambda acc, step: transition_fn(acc, step)
        ),
    )
    state_maps = blocks.filter(col("span") > 1).select(
        "video_id",
        "start",
        F.ceil(col("span") / block_size).alias("span"),
        col("block_no").alias("place"),
        map_from_arrays(states, end_states).alias("step"),
    )
    parent_blocks = _collect_blocks(
        state_maps,
        integer_divide(col("place"), block_size),
        "video_id",
        "start",
        "span",
    )
    traced = _trace_states(
        materialize(parent_blocks, "command-blocks"),
        lambda state, state_map: try_element_at(state_map, state),
        states,
        ceil(max_blocks / block_size),
        block_size,
    )
    return traced.selectExpr("video_id", "place AS block_no", "before AS entry")
