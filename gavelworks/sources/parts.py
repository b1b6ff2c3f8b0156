"""Partitioned Parquet storage for a table: partition locations, reads and rewrites.

A partition label is `<group>.<hash bucket>`, where the group is e.g. a lane or a day. A *scope*
selects partitions by full label or by dot-delimited label prefix; None selects all of them. All
table columns are stored in the data files, so no value has to round-trip through a directory name.
"""

import math
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import accumulate, batched, chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    create_map,
    expr,
    find_in_set,
    isnull,
    lit,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from gavelworks.domain import MIB, Lane
from gavelworks.session import (
    estimated_bytes,
    coalesce_if_small,
    is_tiny,
    create_local_df,
    run_concurrently,
)
from gavelworks.sources.folders import Folder, materialize_with_metrics, observe_metrics
from gavelworks.sources.tables import VIDEOS, Table

Scope = Collection[str | int] | None

_PART = "part"
_WHOLE = "all"
_FILE_BYTES = 128 * MIB
_PARTS_PER_JOB = 64
_JOBS_AT_ONCE = 16
_BROADCAST_KEYS = 1_000_000

# A merge sorts its rows twice, so each file's worth of data is split across this many tasks.
_SLICES_PER_FILE = 4

# Maximum number of values pushed down to the Parquet reader for Bloom filter pruning.
_PUSHED_VALUES = 1000


@dataclass
class WriteResult:
    """New directories by partition label and the flagged labels, or an unpartitioned `base`."""

    folders: dict[str, str] = field(default_factory=dict)
    flagged: Collection[str] = ()
    base: str | None = None


@dataclass
class Layout:
    """The physical layout of a table, as recorded in the manifest.

    `base` is Parquet data that no merge has partitioned yet, such as the initial load.
    `parts` maps each label to its directory, its append count and whether it has flagged rows.
    `held` lists the owner, directory and labels of each running job's staged rows, oldest first.
    `incoming` lists the labels and directories of appended files not yet moved to their partitions.
    `highest` is a numbered table's maximum ID, known only between an overwrite and the next write.
    """

    generation: str = ""
    buckets: dict[str, int] = field(default_factory=dict)
    base: str | None = None
    parts: dict[str, list] = field(default_factory=dict)
    held: list[list] = field(default_factory=list)
    incoming: list[list] = field(default_factory=list)
    highest: int | None = None

    def label(self, table: Table) -> Column:
        """Return an expression for each row's partition label."""
        spec, group = table.split, partition_group(table)
        n_buckets = lit(spec.buckets)
        if self.buckets:
            bucket_counts = create_map(*map(lit, chain(*self.buckets.items())))
            n_buckets = coalesce(try_element_at(bucket_counts, group), n_buckets)
        bucket = pmod(xxhash64(spec.bucket_by), n_buckets) if spec.bucket_by else lit(0)
        return concat_ws(".", group, bucket)

    def is_whole(self, table: Table) -> bool:
        """Return whether the table has a single partition."""
        return (
            not table.split.group and self.buckets.get(_WHOLE, table.split.buckets) == 1
        )

    def within(self, scope: Scope) -> tuple:
        """Return a version token for detecting changes to the rows in a scope."""
        partitions = {
            label: tuple(self.parts[label]) for label in _inside(self.parts, scope)
        }
        base = self.base if scope is None or scope else None
        return self.generation, base, partitions, self._held(scope)

    def folders(self, scope: Scope = None) -> list[str]:
        """Return the data directories for a scope, always including the base if there is one."""
        partition_dirs = [self.parts[label][0] for label in _inside(self.parts, scope)]
        appended_dirs = [
            folder for label, folder in self.incoming if _inside([label], scope)
        ]
        return [*filter(None, [self.base]), *partition_dirs, *appended_dirs]

    def layers(
        self, spark: SparkSession, table: Table, scope: Scope = None
    ) -> list[DataFrame]:
        """Return the rows in a scope's directories, followed by each job's staged rows in it."""
        # Without this option, Spark would reuse a directory's scan from before an append.
        n_appends = sum(count for _, count, _ in self.parts.values())
        layer_dfs = [table.read(spark, *self.folders(scope), appends=n_appends)]
        for folder, labels in self._held(scope):
            is_current = find_in_set(self.label(table), lit(",".join(labels))) > 0
            layer_dfs.append(table.read(spark, folder).filter(is_current))
        return layer_dfs

    def read(self, spark: SparkSession, table: Table, scope: Scope = None) -> DataFrame:
        """Read a scope's directories, with staged rows overriding stored rows by key."""
        return _merge_layers(table, self.layers(spark, table, scope))

    def switch(self, scope: Scope, result: WriteResult) -> None:
        """Replace all partitions in a scope with the newly written directories."""
        replaced = set(
            _inside([*self.parts, *chain(*(entry[2] for entry in self.held))], scope)
        )
        self.base = result.base if scope is None else self.base
        self.parts = {
            label: entry for label, entry in self.parts.items() if label not in replaced
        }
        self.incoming = [entry for entry in self.incoming if entry[0] not in replaced]
        remaining = (
            [owner, folder, sorted({*labels} - replaced)]
            for owner, folder, labels in self.held
        )
        self.held = [entry for entry in remaining if entry[2]]
        self.add(result)

    def add(self, result: WriteResult) -> None:
        """Register new directories as partitions, or as pending appends to existing partitions."""
        self.highest = None
        for label, folder in result.folders.items():
            partition_dir, count, is_flagged = self.parts.get(label, (folder, 0, False))
            self.parts[label] = [
                partition_dir,
                count + 1,
                is_flagged or label in result.flagged,
            ]
            if partition_dir != folder:
                self.incoming.append([label, folder])

    def move_in(self, spark: SparkSession) -> None:
        """Move committed appends into their partitions, including any left by a crashed job."""
        for label, folder in self.incoming:
            Folder(spark, folder).move_files_to(Folder(spark, self.parts[label][0]))
        self.incoming = []

    def _held(self, scope: Scope) -> list[tuple[str, list[str]]]:
        staged = ((folder, _inside(labels, scope)) for _, folder, labels in self.held)
        return [(folder, labels) for folder, labels in staged if labels]


def partition_group(table: Table) -> Column:
    """Return each row's group label, which as a scope selects all of the group's buckets."""
    return expr(table.split.group) if table.split.group else lit(_WHOLE)


def lane_scope(spark: SparkSession, lanes: Iterable[Lane]) -> set[str]:
    """Return the scope that selects the given lanes in the videos table."""
    lanes_df = create_local_df(spark, "state string, source string", lanes)
    return {label for (label,) in lanes_df.select(partition_group(VIDEOS)).collect()}


def prefilter_by_keys(stored_df: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Return a superset of the stored rows that match `rows` on a string column.

    A small key set is pushed down as an IN filter. If the column is in the table's `looked_up_by`,
    the reader skips row groups with no match. With many keys or a tiny table, returns all rows.
    """
    if is_tiny(stored_df) or not is_tiny(rows):
        return stored_df
    hex_keys = (
        rows.coalesce(1)
        .select(F.hex(column))
        .dropna()
        .distinct()
        .take(_PUSHED_VALUES + 1)
    )
    if len(hex_keys) > _PUSHED_VALUES:
        return stored_df
    literals = ", ".join(f"string(X'{hex_key}')" for (hex_key,) in hex_keys)
    return stored_df.filter(f"{column} IN ({literals})" if hex_keys else "false")


def write_partitions(
    table: Table, layout: Layout, layers: list[DataFrame], path: str, cut: bool = True
) -> WriteResult:
    """Merge and write layers, with later layers replacing all earlier rows that share a key.

    Small inputs are merged in the same shuffle that produces one file per partition. For medium
    inputs, that shuffle also splits each partition into a few slices by key hash, so a skewed lane
    is not merged by a single task. For large inputs, big partitions span many tasks and files.
    """
    if layout.is_whole(table) or not cut:
        df = _merge_layers(table, layers)
        df = coalesce_if_small(df) if cut and len(layers) > 1 else df
        df = df.sortWithinPartitions(*table.sorted_by) if table.sorted_by else df
        df.write.parquet(path)
        return WriteResult({f"{_WHOLE}.0": path}) if cut else WriteResult(base=path)
    layers = [_merge_layers(table, layers)] if table.split.keys_move else layers
    indexed_dfs = (
        df.selectExpr(*table.casts, f"{i} AS layer") for i, df in enumerate(layers)
    )
    union_df = reduce(DataFrame.union, indexed_dfs)
    label = layout.label(table)
    size_bytes = estimated_bytes(union_df)
    if size_bytes > _FILE_BYTES:
        labeled_df = _merge_layers(table, layers).withColumn(_PART, label)
        return _write(table, labeled_df.hint("rebalance", _PART), path)
    n_tasks = min(union_df.sparkSession.sparkContext.defaultParallelism, _PARTS_PER_JOB)
    df = union_df.withColumn(_PART, label)
    if len(layers) > 1:
        n_slices = max(math.ceil(_SLICES_PER_FILE * size_bytes / _FILE_BYTES), 1)
        latest_layer = F.max("layer").over(
            Window.partitionBy(_PART, "slice", *table.key)
        )
        df = (
            df.withColumn("slice", pmod(xxhash64(_PART, *table.key), lit(n_slices)))
            .repartition(n_tasks * n_slices, _PART, "slice")
            .withColumn("top", latest_layer)
            .filter("layer = top")
        )
    else:
        df = df.repartition(n_tasks, _PART)
    return _write(table, df.select(*table.columns, _PART), path)


def rewrite_affected_partitions(
    table: Table,
    layout: Layout,
    scope: Scope,
    keys_df: DataFrame,
    added: WriteResult,
    new_path: Callable[[], str],
) -> tuple[Scope, WriteResult]:
    """Rewrite each partition with a matching key, dropping those rows and adding its new files.

    Affected partitions are found by scanning only the key column. Each is then read and written by
    its own tasks, so retained rows are not shuffled unless a job deletes over a million rows.
    Returns the affected labels, and their new directories plus the other partitions' added files.
    """
    spark = keys_df.sparkSession
    key_cols = list(table.key)
    label = layout.label(table).alias(_PART)
    matched_df = layout.read(spark, table, scope).join(
        keys_df.select(key_cols), key_cols, "left_semi"
    )
    deletes_df, metrics = materialize_with_metrics(
        matched_df.select(*key_cols, label),
        "keys",
        labels=collect_set(_PART),
        count=F.count("*"),
    )

    def union_old_and_new(label: str, min_tasks: int) -> DataFrame:
        old_df = layout.read(spark, table, [label])
        new_df = table.read(spark, *filter(None, [added.folders.get(label)]))
        n_files = math.ceil(
            (estimated_bytes(old_df) + estimated_bytes(new_df)) / _FILE_BYTES
        )
        df = new_df.selectExpr("*", "false AS _old").unionByName(
            old_df.selectExpr("*", "true AS _old")
        )
        return df.coalesce(max(n_files, min_tasks)).withColumn(_PART, lit(label))

    def rewrite_batch(labels: tuple[str, ...]) -> WriteResult:
        batch_deletes_df = deletes_df.filter(col(_PART).isin(*labels)).select(
            struct(*key_cols).alias("_lost")
        )
        can_broadcast = (
            metrics["count"] <= _BROADCAST_KEYS
            or batch_deletes_df.count() <= _BROADCAST_KEYS
        )
        is_deleted = col("_old") & (struct(*key_cols) == col("_lost"))
        # Spark runs a union of single-partition inputs as one task, which would rewrite everything.
        df = reduce(
            DataFrame.union, (union_old_and_new(x, min(len(labels), 2)) for x in labels)
        )
        # An anti join would be pushed below the union and set up again for every file.
        retained_df = (
            df.join(
                broadcast(batch_deletes_df) if can_broadcast else batch_deletes_df,
                is_deleted,
                "left",
            )
            .filter(isnull("_lost"))
            .select(*table.columns, _PART)
        )
        return _write(
            table,
            retained_df if can_broadcast else retained_df.hint("rebalance", _PART),
            new_path(),
        )

    jobs = [
        partial(rewrite_batch, labels)
        for labels in batched(metrics["labels"], _PARTS_PER_JOB)
    ]
    results = [
        result
        for job_batch in batched(jobs, _JOBS_AT_ONCE)
        for result in run_concurrently(spark, *job_batch)
    ]
    folders = {
        label: folder for result in results for label, folder in result.folders.items()
    }
    flagged = {label for result in (added, *results) for label in result.flagged}
    return metrics["labels"], WriteResult(added.folders | folders, flagged)


def _merge_layers(table: Table, layers: list[DataFrame]) -> DataFrame:
    def upsert(rows: DataFrame, updates_df: DataFrame) -> DataFrame:
        return updates_df.unionByName(
            rows.join(updates_df.select(*table.key), list(table.key), "left_anti")
        )

    return reduce(upsert, (df.selectExpr(*table.casts) for df in layers))


def _write(table: Table, labeled_df: DataFrame, path: str) -> WriteResult:
    flagged = collect_set(when(expr(table.split.flag or "false"), col(_PART)))
    labeled_df, get_metrics = (
        observe_metrics(labeled_df, flagged=flagged)
        if table.split.flag
        else (labeled_df, dict)
    )
    writer = labeled_df.sortWithinPartitions(_PART, *table.sorted_by).write
    writer.options(**_bloom_filter_options(table)).parquet(path, partitionBy=_PART)
    dir_names = Folder(labeled_df.sparkSession, path).names()
    folders = {name.removeprefix(f"{_PART}="): f"{path}/{name}" for name in dir_names}
    return WriteResult(folders, get_metrics().get("flagged", ()))


def _bloom_filter_options(table: Table) -> dict[str, str]:
    """Return options for Bloom filters sized per row group and tuned for 1,000-value lookups."""
    settings = {"enabled": "true", "fpp": "0.00001", "candidates.number": "11"}
    return {"parquet.bloom.filter.adaptive.enabled": "true"} | {
        f"parquet.bloom.filter.{name}#{column}": value
        for column in table.looked_up_by
        for name, value in settings.items()
    }


def _inside(labels: Iterable[str], scope: Scope) -> list[str]:
    if scope is None:
        return list(labels)
    prefixes = set(map(str, scope))
    return [
        x
        for x in labels
        if not prefixes.isdisjoint(accumulate(x.split("."), "{}.{}".format))
    ]
