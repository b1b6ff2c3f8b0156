"""Test that skew-aware operators match plain Python and distribute hot keys across partitions."""

import random
from collections import Counter
from itertools import accumulate, groupby
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, zeroifnull

from gavelworks.operators import ordered, skew
from tests.support import collect_dicts, collect_mapping, collect_tuples

SCHEMA = "key string, n bigint, value int"


def skewed_rows(seed, n_rows=600):
    """Generate rows where about half share a key and values repeat in streaks of varying length."""
    rng, rows, value = random.Random(seed), [], 0
    for n in range(n_rows):
        if rng.random() < (0.6 if n % 200 < 100 else 0.02):
            value = rng.choice([None, 1, 2, -9000, 70_000])
        rows.append((rng.choice(["hot", f"k{rng.randrange(40)}"]), n * n, value))
    return rows


def group_by_key(rows):
    return {
        key: list(group) for key, group in groupby(sorted(rows), lambda row: row[0])
    }


def test_running_sums_and_totals(frame):
    rows = skewed_rows(1)
    bucketed = ordered.with_range_buckets(frame(SCHEMA, rows), col("n"))
    result = ordered.with_running_sums(
        bucketed, ["key"], ["n"], so_far=zeroifnull("value")
    )
    expected = {}
    for group in group_by_key(rows).values():
        sums = list(accumulate(value or 0 for *_, value in group))
        expected |= {
            row[1]: (running_sum, sums[-1]) for row, running_sum in zip(group, sums)
        }
    assert collect_mapping(result, "n", "so_far", "so_far_total") == expected


@pytest.mark.parametrize("seed", [2, 3])
def test_collapses_streaks_across_buckets(frame, seed):
    rows = skewed_rows(seed)
    bucketed = ordered.with_range_buckets(frame(SCHEMA, rows), col("n"))
    result = ordered.collapse_streaks(bucketed, ["key"], ["n"], ["value"], col("n"))
    expected = {}
    for group in group_by_key(rows).values():
        streaks = [
            [row[1] for row in run] for _, run in groupby(group, lambda row: row[2])
        ]
        for streak_no, (streak, next_streak) in enumerate(
            zip(streaks, [*streaks[1:], [None]]), 1
        ):
            expected[streak[0]] = (streak_no, len(streak), streak[-1], next_streak[0])
    assert (
        collect_mapping(result, "first", "stretch_no", "n_rows", "last", "next")
        == expected
    )


@pytest.mark.parametrize("uncut_rows", [0, 100, 10_000])
def test_feed_streaks_ignore_duplicates_at_any_split_threshold(frame, uncut_rows):
    rows = skewed_rows(2)
    streak_args = (["value"], col("n"))
    bucketed = ordered.with_range_buckets(frame(SCHEMA, rows), col("n"))
    expected = collect_tuples(
        ordered.collapse_streaks(bucketed, ["key"], ["n"], *streak_args)
    )
    feed = frame(SCHEMA, rows + rows[::3] + rows[-1:] * 5)
    with patch.object(ordered, "_UNCUT_GROUP_ROWS", uncut_rows):
        assert (
            collect_tuples(
                ordered.collapse_feed_streaks(feed, ["key"], "n", *streak_args)
            )
            == expected
        )


def get_hot_keys(frame, max_rows):
    df = frame(
        SCHEMA, [(key, 0, 0) for key in ["hot", None] * 3 + ["two", "two", "one"]]
    )
    flagged = skew.with_skew_flag(df, ["key"], max_rows)
    assert flagged.count() == 9
    return {key for (key,) in collect_tuples(flagged.filter("is_crowded"), "key")}


def test_skew_flag_includes_null_key(frame):
    assert get_hot_keys(frame, 2) == {"hot", None}
    assert get_hot_keys(frame, 3) == set()


def test_all_rows_are_flagged_when_hot_keys_cannot_be_broadcast(frame, large_tables):
    assert get_hot_keys(frame, 2) == {"hot", None, "two", "one"}
    assert get_hot_keys(frame, 3) == set()


def test_range_buckets_split_ties_and_preserve_order(frame):
    rng = random.Random(4)
    rows = [
        (f"video-{rng.getrandbits(64)}", rng.choice([500, n]), 0) for n in range(1000)
    ]
    bucketed = ordered.with_range_buckets(
        frame(SCHEMA, rows), col("n"), tie_break=col("key")
    )
    assert bucketed.groupBy(ordered.SLICE).count().agg(F.max("count")).first()[0] < 100
    numbered = ordered.with_running_sums(
        bucketed, ["value"], ["n", "key"], place=lit(1)
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1], row[0]))
    expected = {row[0]: n for n, row in enumerate(sorted_rows, 1)}
    assert collect_mapping(numbered, "key", "place") == expected
    assert (
        collect_mapping(
            ordered.with_row_numbers(bucketed, ["n", "key"], "no"), "key", "no"
        )
        == expected
    )


def test_collapse_streaks_handles_empty_input(frame):
    bucketed = ordered.with_range_buckets(frame(SCHEMA, []), col("n"))
    assert (
        collect_dicts(
            ordered.collapse_streaks(bucketed, ["key"], ["n"], ["value"], col("n"))
        )
        == []
    )


def test_exact_percentiles(frame):
    rows = [*skewed_rows(5), ("empty", -1, None)]
    histogram = frame(SCHEMA, rows).groupBy("key", "value").count()
    ranked = ordered.with_value_ranks(histogram, ["key"], "value", "count")
    result = ranked.groupBy("key").agg(
        ordered.exact_percentile("value", 60).alias("p60")
    )
    expected = {}
    for key, group in group_by_key(rows).items():
        values = sorted(value for *_, value in group if value is not None)
        expected[key] = values[-(-len(values) * 60 // 100) - 1] if values else None
    assert collect_mapping(result, "key", "p60") == expected


def largest_task_share(df):
    sizes = Counter(
        partition
        for partition, _ in collect_tuples(df, spark_partition_id(), F.hash("*"))
    )
    return max(sizes.values()) / sizes.total()


def check_lookup(frame):
    rows = [*skewed_rows(6), (None, -1, 0)]
    lookup = {"hot": "H", "k3": "three", "unused": "U"}
    lookup_df = frame("key string, name string", lookup.items())
    result = skew.salted_join(frame(SCHEMA, rows), lookup_df, ["key"], spread_by=["n"])
    assert collect_mapping(result, "n", "name") == {
        n: lookup.get(key) for key, n, _ in rows
    }
    return result


def test_salted_join_with_small_table_matches_left_join(frame):
    check_lookup(frame)


def test_salted_join_with_large_table_splits_hot_key(frame, large_tables):
    assert largest_task_share(check_lookup(frame)) < 0.3


@pytest.mark.parametrize("size", ["spark", "large_tables"])
def test_feed_is_deduplicated_regardless_of_lookup_size(request, frame, size):
    request.getfixturevalue(size)
    feed = frame(SCHEMA, [("k", 1, 0)] * 3)
    lookup_df = frame("key string, name string", [("k", "K")])
    assert collect_tuples(skew.deduplicate_and_join(feed, lookup_df, ["key"], "n")) == [
        ("k", 1, 0, "K")
    ]


def test_totals_and_running_sums_split_hot_key(frame, large_tables):
    df, one = frame(SCHEMA, skewed_rows(9)), lit(1)
    assert (
        largest_task_share(
            skew.with_group_totals(df, ["key"], ["n"], size=(F.sum, one))
        )
        < 0.3
    )
    bucketed = ordered.with_range_buckets(df, col("n"))
    assert (
        largest_task_share(
            ordered.with_running_sums(bucketed, ["key"], ["n"], place=one)
        )
        < 0.3
    )


def test_group_totals_include_null_key(frame):
    rows = skewed_rows(7)
    result = skew.with_group_totals(
        frame(SCHEMA, rows), ["value"], ["n"], size=(F.sum, lit(1))
    )
    sizes = Counter(value for *_, value in rows)
    assert collect_mapping(result, "n", "size") == {
        n: sizes[value] for _, n, value in rows
    }


def test_top_k_does_not_depend_on_partitioning(frame):
    rows = skewed_rows(8)
    result = skew.top_k(
        frame(SCHEMA, rows).repartition(13), ["key"], [desc("n")], 3, "place"
    )
    expected = [
        (key, rank, row[1])
        for key, group in group_by_key(rows).items()
        for rank, row in enumerate(group[::-1][:3], 1)
    ]
    assert collect_tuples(result, "key", "place", "n") == expected
