"""Skew-resistant joins, group totals and top-k for tables with hot keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which an aggregated side does not, and it never splits a window. These operators salt the key instead.
"""

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from gavelworks.domain import MIB
from gavelworks.session import (
    estimated_bytes,
    fits_broadcast,
    coalesce_if_small,
    source_bytes,
    task_count,
)
from gavelworks.sources.folders import materialize

_SHORT_LIST = 16
_SPREAD_BYTES_PER_CORE = 32 * MIB

# Sorting and then grouping rows needs about 50 times their Parquet size in memory.
_SHARE_BYTES = 4 * MIB
_MOST_SHARES_PER_TASK = 64


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few small files so that expensive text processing uses all cores.

    Larger inputs are already split by the scan and are not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(rows) < cores * _SPREAD_BYTES_PER_CORE
    return (
        rows.repartition(cores)
        if is_small and 0 < len(rows.inputFiles()) < cores / 2
        else rows
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a large input by `keys`, scaling the partition count with the input size.

    AQE sizes partitions by compressed bytes and never increases their count, which is too coarse
    for a step that holds all its rows in memory. Small inputs are left to AQE.
    """
    spark = rows.sparkSession
    n_partitions = min(
        source_bytes(rows) // _SHARE_BYTES, _MOST_SHARES_PER_TASK * task_count(spark)
    )
    return (
        rows.repartition(n_partitions, *keys)
        if n_partitions > spark.sparkContext.defaultParallelism
        else rows
    )


def with_skew_flag(rows: DataFrame, keys: list[str], most_rows: int) -> DataFrame:
    """Flag every group larger than `most_rows` in `is_crowded`. False positives are possible.

    Only key hashes are shuffled, never the rows. If the set of hot keys exceeds the session's
    broadcast threshold, all rows are therefore flagged.
    """
    key_hash = xxhash64(*keys)
    group_sizes = rows.groupBy(key_hash.alias("_group")).count()
    hot_keys = materialize(
        group_sizes.filter(col("count") > most_rows).select("_group"), "groups"
    )
    if hot_keys.isEmpty():
        return rows.withColumn("is_crowded", lit(False))
    if not fits_broadcast(hot_keys):
        return rows.withColumn("is_crowded", lit(True))
    joined = rows.join(hot_keys, key_hash == col("_group"), "left")
    return joined.withColumn("is_crowded", isnotnull("_group")).drop("_group")


def semi_join(table: DataFrame, rows: DataFrame, on: list[str]) -> DataFrame:
    """Return the rows of `table` whose join key occurs at least once in `rows`.

    An outer join cannot broadcast its preserved side. Prefiltering a large table this way
    avoids shuffling it whenever `rows` is small.
    """
    keys = coalesce_if_small(rows.select(on)).distinct()
    return table.join(keys, on, "left_semi").select(table.columns)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    spread_by: list[str],
    how: str = "left",
    may_broadcast: bool = True,
) -> DataFrame:
    """Left- or inner-join `rows`, whose join keys may be heavily skewed, to a lookup table.

    A lookup table under the session's broadcast threshold is joined directly. Otherwise `rows` is
    salted by the `spread_by` columns, and each lookup row is replicated only to the salts that
    occur with its key, so rare keys do not fan out. If `may_broadcast` is false, no data passes
    through the driver.
    """
    if may_broadcast and fits_broadcast(lookup_df):
        return rows.join(lookup_df, on, how)
    salted = rows.withColumn("_salt", _salt(rows, spread_by))
    salted = salted if may_broadcast else salted.hint("merge")
    salted_lookup = salted.select(*on, "_salt").distinct().join(lookup_df, on)
    return salted.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def deduplicate_and_join(
    feed: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    id_col: str,
    how: str = "left",
    may_broadcast: bool = True,
) -> DataFrame:
    """Deduplicate a feed of narrow rows, then apply `salted_join`.

    Exact duplicates always get the same salt, so they are dropped first.
    """
    return salted_join(feed.distinct(), lookup_df, on, [id_col], how, may_broadcast)


def with_payloads(selected: DataFrame, feed: DataFrame, id_col: str) -> DataFrame:
    """Join the feed's remaining columns onto rows unique by `id_col`, dropping redeliveries.

    Selecting rows on narrow columns first means that large payloads are shuffled only once.
    """
    payloads = feed.drop(*(name for name in selected.columns if name != id_col))
    return payloads.join(selected, id_col).dropDuplicates([id_col])


def with_group_totals(
    rows: DataFrame,
    keys: list[str],
    spread_by: list[str],
    **totals: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys form a group like any other.

    Each total is a pair of `F.sum`, `F.min` or `F.max` and the value to aggregate. Like
    `salted_join`, this reads `rows` twice, so expensive inputs should be materialized first.
    """
    salted = rows.withColumns(
        {"_group": struct(*keys), "_salt": _salt(rows, spread_by)}
    )
    partial_totals = salted.groupBy("_group", "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items())
    )
    window = Window.partitionBy("_group")
    group_totals = partial_totals.withColumns(
        {name: agg_fn(col(name)).over(window) for name, (agg_fn, _) in totals.items()}
    )
    return salted.join(group_totals, ["_group", "_salt"]).drop("_group", "_salt")


def top_k(
    rows: DataFrame, keys: list[str], order_by: list[Column], k: int, rank: str
) -> DataFrame:
    """Return the top `k` rows per group under a total order, numbered from 1 in column `rank`.

    Each task keeps only its local top `k`. For large `k`, results are merged in two stages so that
    no reducer receives rows from every task of a very large scan.
    """

    def rank_and_limit(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank, row_number).filter(col(rank) <= k)

    if k > _SHORT_LIST:
        salt = spark_partition_id() % isqrt(4 * task_count(rows.sparkSession))
        rows = rank_and_limit(rows.withColumn("_branch", salt), *keys, "_branch").drop(
            "_branch"
        )
    return rank_and_limit(rows, *keys)


def _salt(rows: DataFrame, spread_by: list[str]) -> Column:
    salt_bits = (2 * task_count(rows.sparkSession)).bit_length()
    return shiftrightunsigned(xxhash64(*spread_by), 64 - salt_bits)
