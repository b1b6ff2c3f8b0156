"""Skew-tolerant window operations on ordered groups.

A window sends an entire group to one task, and a single lane, run or video can account for a third
of a table. To avoid this, rows are first split into range buckets (the `SLICE` column) by sort
order. One window runs within each bucket, a second runs over one summary row per bucket, and the
results are combined. The output matches a plain window regardless of the bucket boundaries. Group
keys must not be null.
"""

import math
from collections import Counter
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gavelworks.operators.skew import repartition_by_keys, with_skew_flag
from gavelworks.session import task_count
from gavelworks.sources.folders import materialize

SLICE = "_slice"

_MAX_TIE_CUTS = 1024
_VALUES_PER_SLICE_BITS = 12

# Groups of up to this many rows are too small to skew a task and do not benefit from bucketing.
_UNCUT_GROUP_ROWS = 1000


def with_range_buckets(
    rows: DataFrame, position: Column, tie_break: Column | None = None
) -> DataFrame:
    """Assign rows to range buckets of roughly equal size by a numeric, non-null `position`.

    Boundaries are approximate quantiles, computed in one pass over that column. If a single position
    spans several buckets, its rows are split further at a sample of their `tie_break` strings.
    """
    positioned = rows.withColumn("_position", position.cast("double"))
    n_buckets = 4 * task_count(rows.sparkSession)
    quantiles = positioned.approxQuantile(
        "_position", [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="_position", outputCol="_bucket"
    ).transform(positioned)
    bucket_id = col("_bucket").cast("int")
    skewed_positions = [
        value for value, frequency in Counter(quantiles).items() if frequency > 1
    ]
    if skewed_positions and tie_break is not None:
        is_skewed = col("_position").isin(skewed_positions)
        tie_candidates = (
            positioned.filter(is_skewed)
            .select(tie_break.alias("tie"))
            .orderBy(xxhash64("tie"))
        )
        tie_splits = lit(
            [row.tie for row in tie_candidates.take(min(n_buckets, _MAX_TIE_CUTS))]
        )
        sub_bucket = size(F.filter(tie_splits, lambda split: split <= tie_break))
        bucket_id = struct(
            bucket_id, ~is_skewed, when(is_skewed, sub_bucket).otherwise(0)
        )
    return bucketed.withColumn(SLICE, bucket_id).drop("_position", "_bucket")


def with_running_sums(
    bucketed: DataFrame, keys: list[str], order_by: list[str], **values: Column
) -> DataFrame:
    """Add each value's inclusive running sum, and its group total as `NAME_total`."""
    return _with_running_aggregate(
        bucketed, keys, order_by, values, F.sum, lambda acc, x: zeroifnull(acc) + x
    )


def with_running_max(
    bucketed: DataFrame, keys: list[str], order_by: list[str], **values: Column
) -> DataFrame:
    """Add each value's inclusive running maximum, and its group maximum as `NAME_total`."""
    return _with_running_aggregate(bucketed, keys, order_by, values, F.max, greatest)


def with_row_numbers(bucketed: DataFrame, order_by: list[str], name: str) -> DataFrame:
    """Add a global, 1-based row number. Only the bucket sizes are shuffled to a single partition."""
    numbered = with_running_sums(bucketed, [], order_by, **{name: lit(1)})
    return numbered.drop(f"{name}_total")


def with_value_ranks(
    histogram: DataFrame, keys: list[str], value: str, count: str
) -> DataFrame:
    """Add cumulative counts for `exact_percentile`. Expects one row per group and integer value."""
    bucket_id = zeroifnull(shiftright(col(value).cast("long"), _VALUES_PER_SLICE_BITS))
    weight = when(col(value).isNotNull(), col(count)).otherwise(0)
    return with_running_sums(
        histogram.withColumn(SLICE, bucket_id), keys, [value], _rank=weight
    )


def exact_percentile(value: str, percent: int) -> Column:
    """Build an aggregate for the nearest-rank percentile of `value`, ignoring nulls."""
    meets_threshold = col("_rank") * 100 >= col("_rank_total") * percent
    return F.min(when(meets_threshold, col(value)))


def collapse_streaks(
    bucketed: DataFrame,
    keys: list[str],
    order_by: list[str],
    compare_columns: list[str],
    mark: Column,
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Collapse consecutive rows with equal `compare_columns` into one row (gaps and islands).

    Besides `keys` and `compare_columns`, each streak has `stretch_no` (1-based within its group),
    `n_rows`, and the `mark` of its `first` row, its `last` row and the `next` row after it. `mark`
    must be non-null and sort consistently with `order_by`. Each entry in `aggregates` pairs `F.min`
    or `F.max` with a column.
    """
    value = struct(*compare_columns)
    aggregates = {"first": (F.min, mark), "last": (F.max, mark), **aggregates}
    partial_streaks = _pieces(
        repartition_by_keys(bucketed, *keys, SLICE),
        [*keys, SLICE],
        order_by,
        compare_columns,
        mark,
        aggregates,
    )

    # Only the first and last streak in a bucket can cross a bucket boundary.
    local_streak_no = col("_piece")
    is_boundary = (local_streak_no == 1) | col("_is_tail")
    group_window = Window.partitionBy(*keys).orderBy(SLICE, "_piece")
    is_continuation = value.eqNullSafe(lag(value).over(group_window))
    next_mark = when(col("_is_tail"), lead("first").over(group_window)).otherwise(
        col("next")
    )
    streak_increment = (
        when(local_streak_no > 1, local_streak_no - 1)
        .when(is_continuation, 0)
        .otherwise(1)
    )
    boundary_streaks = (
        repartition_by_keys(partial_streaks.filter(is_boundary), *keys)
        .withColumns({"_begun": streak_increment, "next": next_mark})
        .withColumn(
            "stretch_no", F.sum("_begun").over(_cumulative_frame(group_window, 0))
        )
    )
    merged_streaks = boundary_streaks.groupBy(
        *keys, *compare_columns, "stretch_no"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        max_by("next", SLICE).alias("next"),
        *(agg_fn(col(name)).alias(name) for name, (agg_fn, _) in aggregates.items()),
    )
    bucket_offsets = boundary_streaks.groupBy(*keys, SLICE).agg(
        F.min("stretch_no").alias("_head_no")
    )
    interior_streaks = (
        partial_streaks.filter(~is_boundary)
        .join(bucket_offsets, [*keys, SLICE], "left")
        .withColumn("stretch_no", col("_head_no") + local_streak_no - 1)
    )
    return merged_streaks.unionByName(interior_streaks.select(merged_streaks.columns))


def collapse_feed_streaks(
    feed: DataFrame,
    keys: list[str],
    position: str,
    compare_columns: list[str],
    mark: Column,
) -> DataFrame:
    """Deduplicate `feed` and collapse it like `collapse_streaks`, ordered by a numeric `position`.

    Only skewed groups are bucketed and recombined. All other groups are deduplicated and collapsed
    in a single shuffle.
    """
    flagged = with_skew_flag(feed, keys, _UNCUT_GROUP_ROWS)
    skewed_rows = materialize(
        flagged.filter("is_crowded").select(feed.columns).distinct(), "crowded"
    )
    skewed_streaks = collapse_streaks(
        with_range_buckets(skewed_rows, col(position)),
        keys,
        [position],
        compare_columns,
        mark,
    )

    # Sort by all columns so duplicates are adjacent, avoiding the extra shuffle of `distinct`.
    sort_columns = [
        position,
        *(name for name in feed.columns if name not in (position, *keys)),
    ]
    row = struct(*sort_columns)
    group_window = Window.partitionBy(*keys).orderBy(*sort_columns)
    unskewed_rows = (
        repartition_by_keys(
            flagged.filter("NOT is_crowded").select(feed.columns), *keys
        )
        .withColumn("_is_copy", row.eqNullSafe(lag(row).over(group_window)))
        .filter("NOT _is_copy")
    )
    aggregates = {"first": (F.min, mark), "last": (F.max, mark)}
    unskewed_streaks = _pieces(
        unskewed_rows, keys, [position], compare_columns, mark, aggregates
    ).withColumns(
        {"stretch_no": col("_piece"), "next": when(~col("_is_tail"), col("next"))}
    )
    return skewed_streaks.unionByName(unskewed_streaks.select(skewed_streaks.columns))


def _pieces(
    rows: DataFrame,
    keys: list[str],
    order_by: list[str],
    compare_columns: list[str],
    mark: Column,
    aggregates: dict[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Return one row per streak in each group, numbered by `_piece`. `_is_tail` flags the last one."""
    value = struct(*compare_columns)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    is_streak_start = ~value.eqNullSafe(lag(value).over(group_window))
    return (
        rows.withColumns(
            {"_starts": is_streak_start, "next": lead(mark).over(group_window)}
        )
        .withColumn(
            "_piece", count_if("_starts").over(_cumulative_frame(group_window, 0))
        )
        .groupBy(*keys, "_piece", *compare_columns)
        .agg(
            F.count("*").alias("n_rows"),
            F.max("next").alias("next"),
            bool_or(isnull("next")).alias("_is_tail"),
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in aggregates.items()
            ),
        )
    )


def _with_running_aggregate(
    bucketed: DataFrame,
    keys: list[str],
    order_by: list[str],
    values: dict[str, Column],
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    preceding_window = _cumulative_frame(Window.partitionBy(*keys).orderBy(SLICE), -1)
    group_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_summaries = (
        bucketed.groupBy(*keys, SLICE)
        .agg(*(agg_fn(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            SLICE,
            *(
                agg_fn(col(name)).over(preceding_window).alias(f"_before_{name}")
                for name in values
            ),
            *(
                agg_fn(col(name)).over(group_window).alias(f"{name}_total")
                for name in values
            ),
        )
    )
    bucket_window = _cumulative_frame(
        Window.partitionBy(*keys, SLICE).orderBy(*order_by), 0
    )
    running_columns = {
        name: combine_fn(col(f"_before_{name}"), agg_fn(value).over(bucket_window))
        for name, value in values.items()
    }
    joined = bucketed.join(bucket_summaries, [*keys, SLICE])
    return joined.withColumns(running_columns).drop(
        SLICE, *(f"_before_{name}" for name in values)
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
