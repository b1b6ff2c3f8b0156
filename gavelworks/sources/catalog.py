"""Table catalog: plain partitioned Parquet plus a small manifest that tracks the current version.

A job writes new directories for the partitions it changes and then commits them to the manifest,
so an interrupted job leaves the last committed tables readable. Changes are merged on write, so
any Parquet reader can load a full table from `Catalog.paths`. Jobs that read different partitions,
such as the workers of different lanes, do not conflict.
"""

import random
import time
import uuid
from collections.abc import Callable, Collection
from copy import deepcopy
from dataclasses import asdict, dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_set, floor, unix_seconds

from gavelworks.session import configure, coalesce_if_small, is_tiny
from gavelworks.sources.folders import (
    Folder,
    Manifests,
    materialize_with_metrics,
    observe_metrics,
    write_once,
)
from gavelworks.sources.parts import (
    Layout,
    Scope,
    WriteResult,
    prefilter_by_keys,
    rewrite_affected_partitions,
    write_partitions,
)
from gavelworks.sources.tables import Table

MAX_COMMIT_ATTEMPTS = 20

# A tiny attached table is not worth partitioning when a merge touches more partitions than this.
_MANY_PARTS = 16

_Result = TypeVar("_Result")
_LayoutUpdate = Callable[[Layout], object]


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class ConflictError(RuntimeError):
    """Raised when concurrent writes invalidate a step's reads on every commit attempt."""


def existing_path(spark: SparkSession, table: Table, path: str) -> str:
    """Return the resolved table path, or raise `MissingTableError` if it does not exist."""
    folder = Folder(spark, path)
    if not folder.exists():
        raise MissingTableError(f"Table {table.name} is missing: nothing at {path}")
    return folder.path


def epoch_day(time: Column | str) -> Column:
    """Convert a timestamp to the number of UTC days since the Unix epoch."""
    return floor(unix_seconds(time) / 86_400).alias("day")


def distinct_epoch_days(rows: DataFrame, time: Column | str) -> set[int]:
    """Collect the distinct epoch days of a timestamp column."""
    return distinct_values(rows, epoch_day(time))


def distinct_values(rows: DataFrame, value: Column) -> set:
    """Collect the distinct non-null values of a low-cardinality column, e.g. partition labels."""
    return set(
        coalesce_if_small(rows.select(value.alias("value")))
        .agg(collect_set("value"))
        .first()[0]
    )


@dataclass
class _Write:
    """A staged write. `produce` writes files for a layout and reruns only if `basis` changes."""

    table: Table
    basis: Callable[[Layout], object]
    produce: Callable[[Layout], _LayoutUpdate]
    _made: tuple[object, _LayoutUpdate] | None = None

    def apply(self, layout: Layout) -> None:
        basis = self.basis(layout)
        if self._made is None or self._made[0] != basis:
            self._made = basis, self.produce(layout)
        self._made[1](layout)


class Tables:
    """A snapshot of all tables. Writes are visible only to this object until committed."""

    def __init__(self, root: Folder, version: int, manifest: dict):
        self.spark = root.spark
        self.version = version
        self._root = root
        self._manifest = manifest
        self._layouts: dict[str, Layout] = {}
        self._notes: dict[str, dict] = {}
        self._dependencies: list[tuple[str, Scope]] = []
        self._writes: list[_Write] = []

    def __contains__(self, table: Table) -> bool:
        return table.name in self._manifest or table.name in self._layouts

    def note(self, name: str) -> dict:
        """Return a small dict of job metadata from the manifest. Changes are saved on commit."""
        return self._notes.setdefault(name, deepcopy(self._manifest.get(name, {})))

    def label(self, table: Table) -> Column:
        """Return an expression for the label of the table partition that a row belongs to."""
        self.depend_on(table, ())
        return self._layout(table).label(table)

    def buckets(self, table: Table) -> dict[str, int]:
        """Return the per-group bucket count overrides."""
        return self._layout(table).buckets

    def parts_of(self, table: Table, rows: DataFrame) -> Scope:
        """Return the partitions that `rows` map to, or None (all) if the table is unpartitioned."""
        layout = self._layout(table)
        is_unpartitioned = layout.base or layout.is_whole(table)
        return None if is_unpartitioned else distinct_values(rows, self.label(table))

    def flagged_parts(self, table: Table) -> set[str]:
        """Return the partitions with rows that match the `flag` of the table's split."""
        return {
            label
            for label, (*_, flagged) in self._layout(table).parts.items()
            if flagged
        }

    def days(self, table: Table) -> set[int]:
        """Return the days for which a day-partitioned table has a directory."""
        return {int(label.partition(".")[0]) for label in self._layout(table).parts}

    def paths(self, table: Table, scope: Scope = None) -> list[str]:
        """Return the directories of the partitions in `scope`, or of all partitions by default."""
        return self._layout(table).folders(scope)

    def depend_on(self, table: Table, scope: Scope = None) -> tuple:
        """Return these partitions' state and have the step retried if they change before commit."""
        self._dependencies.append((table.name, scope))
        return self._layout(table).within(scope)

    def peek(self, table: Table, scope: Scope = None) -> DataFrame:
        """Read without conflict detection, when concurrent changes cannot invalidate the step."""
        return self._layout(table).read(self.spark, table, scope)

    def read(self, table: Table, scope: Scope = None) -> DataFrame:
        """Read a superset of the current rows in `scope`, including rows running jobs `hold`."""
        self.depend_on(table, scope)
        return self.peek(table, scope)

    def read_for(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read the partitions that may contain the keys of `rows`."""
        return self.read(table, self.parts_of(table, rows))

    def find(self, table: Table, rows: DataFrame, foreign_key: str) -> DataFrame:
        """Return a superset of the table rows whose `id` appears in `rows[foreign_key]`.

        An id does not identify its partition, so the lookup uses the files' Bloom filters. The step
        depends only on partitions with a match, so writes to other lanes or days never trigger a
        retry. An id that is not found is treated as missing even if it is inserted before commit.
        """
        if self._layout(table).base:
            return self.read(table)
        ids_df = rows.select(col(foreign_key).alias("id"))
        matched_df = prefilter_by_keys(self.peek(table), ids_df, "id").join(
            coalesce_if_small(ids_df).distinct(), "id", "semi"
        )
        materialized_df, metrics = materialize_with_metrics(
            matched_df, table.name, labels=collect_set(self.label(table))
        )
        self.depend_on(table, metrics["labels"])
        return materialized_df

    def create(self, *tables: Table) -> "Tables":
        """Create each table, empty, if it does not already exist."""
        for table in tables:
            if table not in self:
                self._write(
                    table, lambda layout: None, lambda layout: lambda layout: None
                )
        return self

    def attach(self, table: Table, path: str) -> None:
        """Register existing Parquet data as the read-only base of a table."""
        self._set(
            table, Layout(uuid.uuid4().hex, base=existing_path(self.spark, table, path))
        )

    def replace(
        self, table: Table, rows: DataFrame, buckets: dict[str, int] | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows` and read it back.

        `buckets`, if given, replaces the current per-group bucket counts.
        """
        buckets = self.create(table).buckets(table) if buckets is None else buckets
        layout = Layout(uuid.uuid4().hex, buckets)
        get_metrics = dict
        if table.numbered_by:
            rows, get_metrics = observe_metrics(
                rows.selectExpr(*table.casts), highest=F.max(table.numbered_by)
            )
        layout.add(write_partitions(table, layout, [rows], self._new_path(table)))
        layout.highest = get_metrics().get("highest")
        self._set(table, layout)
        return self.peek(table)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows with new keys. The files move into the partition directories after commit."""

        def write_files(layout: Layout) -> _LayoutUpdate:
            write_result = write_partitions(
                table, layout, [rows], self._new_path(table)
            )
            return lambda layout: layout.add(write_result)

        self._write(table, lambda layout: layout.generation, write_files)

    def upsert(
        self, table: Table, rows: DataFrame, extra_partitions: Collection = ()
    ) -> DataFrame:
        """Materialize `rows`, `merge` them, and return them with all their columns.

        If keys can move between partitions, pass their possible old ones as `extra_partitions`.
        """
        labels = collect_set(self.create(table).label(table))
        materialized_df, metrics = materialize_with_metrics(
            rows, table.name, labels=labels
        )
        self.merge(table, materialized_df, {*metrics["labels"], *extra_partitions})
        return materialized_df

    def merge(self, table: Table, rows: DataFrame, scope: Scope = None) -> None:
        """Insert or replace rows by key, rewriting only the affected partitions.

        If those partitions are already known, pass them as `scope` to avoid a scan of `rows`.
        """
        self._rewrite(table, rows, scope, inserts=True)

    def delete(self, table: Table, rows: DataFrame) -> None:
        """Delete the records whose keys appear in `rows`, rewriting only their partitions."""
        self._rewrite(table, rows, None, inserts=False)

    def hold(self, table: Table, rows: DataFrame, holder: str) -> DataFrame:
        """Save a job's small set of in-progress rows, such as its claims, as a table overlay.

        For other jobs, these rows override the table's own until the next merge of their partitions
        absorbs them. A holder must pass all its rows each time; they are returned with all columns.
        """
        path = self._new_path(table)
        extra_columns = [c for c in rows.columns if c not in table.types]
        labels = array_sort(collect_set(self.create(table).label(table)))
        typed_df, get_metrics = observe_metrics(
            rows.selectExpr(*table.casts, *extra_columns), labels=labels
        )
        materialized_df = write_once(typed_df, path)
        holder_entries = (
            [[holder, path, get_metrics()["labels"]]] if get_metrics()["labels"] else []
        )

        def update_layout(layout: Layout) -> None:
            layout.held = [
                *(entry for entry in layout.held if entry[0] != holder),
                *holder_entries,
            ]

        self._write(table, lambda layout: None, lambda layout: update_layout)
        return materialized_df

    def held_parts(self, table: Table, holder: str | None = None) -> set[str]:
        """Return the partitions with rows held by `holder`, or by any holder if None."""
        entries = self._layout(table).held
        return {
            label
            for owner, _, labels in entries
            if holder in (None, owner)
            for label in labels
        }

    def release(self, table: Table, holder: str | None = None) -> None:
        """Merge the rows held by `holder`, or by all holders if None, into their partitions."""
        self.merge(table, table.read(self.spark), self.held_parts(table, holder))

    def reserve(
        self, table: Table, count: int, highest: Callable[[], int] = int
    ) -> int:
        """Reserve `count` values from the table's sequence and return the value before the first.

        As with a database sequence, values are allocated immediately and never reused, so writers
        do not conflict. After a `replace`, the sequence resumes from the table's maximum value.
        `highest` is called only if the maximum recorded by `replace` is missing or may be stale.
        """
        self.depend_on(table, ())
        layout = self._layout(table)
        name = table.name + layout.generation
        recorded_max = None if layout.held else layout.highest
        sequence = Manifests(self._root / f"_sequences/{name}")
        offsets = []

        def allocate(content: dict) -> dict:
            last = content.get("last", recorded_max)
            offsets.append(highest() if last is None else last)
            return {"last": offsets[-1] + count}

        sequence.advance(allocate)
        return offsets[-1]

    def publish(self, manifests: Manifests) -> bool:
        """Commit the staged writes. Return False if a dependency changed since this snapshot."""

        def rebase_writes(latest_manifest: dict) -> dict | None:
            if self._relied_on(latest_manifest) != self._relied_on(self._manifest):
                return None
            rebased = Tables(self._root, self.version, latest_manifest)
            for write in self._writes:
                write.apply(rebased._loaded(write.table))
            self._layouts = rebased._layouts
            return (
                latest_manifest
                | self._notes
                | {name: asdict(x) for name, x in self._layouts.items()}
            )

        published = manifests.advance(rebase_writes)
        for layout in self._layouts.values() if published else ():
            layout.move_in(self.spark)
        return published

    def _relied_on(self, manifest: dict) -> list:
        states = (
            Layout(**manifest.get(name, {})).within(scope)
            for name, scope in self._dependencies
        )
        return [*states, *map(manifest.get, self._notes)]

    def _rewrite(
        self, table: Table, rows: DataFrame, scope: Scope, inserts: bool
    ) -> None:
        scope = self.create(table).parts_of(table, rows) if scope is None else scope

        def resolve_scope(layout: Layout) -> Scope:
            return None if layout.base else scope

        def write_files(layout: Layout) -> _LayoutUpdate:
            affected, new_path = resolve_scope(layout), lambda: self._new_path(table)
            if (
                table.split.bulky
                and layout.folders(affected)
                and not (layout.base or layout.held)
            ):
                insert_result = (
                    write_partitions(table, layout, [rows], new_path())
                    if inserts
                    else WriteResult()
                )
                affected, write_result = rewrite_affected_partitions(
                    table, layout, affected, rows, insert_result, new_path
                )
            elif inserts:
                layers = [*layout.layers(self.spark, table, affected), rows]
                spans_many_partitions = layout.base and len(scope or ()) > _MANY_PARTS
                skip_partitioning = spans_many_partitions and all(map(is_tiny, layers))
                write_result = write_partitions(
                    table, layout, layers, new_path(), cut=not skip_partitioning
                )
            else:
                remaining_df = layout.read(self.spark, table, affected).join(
                    rows, [*table.key], "left_anti"
                )
                write_result = write_partitions(
                    table, layout, [remaining_df], new_path()
                )
            return lambda layout: layout.switch(affected, write_result)

        if scope is None or scope:
            self._write(
                table, lambda layout: layout.within(resolve_scope(layout)), write_files
            )

    def _set(self, table: Table, new: Layout) -> None:
        self._write(
            table,
            lambda layout: None,
            lambda _: lambda old: vars(old).update(asdict(new)),
        )

    def _write(self, table: Table, basis: Callable, produce: Callable) -> None:
        write = _Write(table, basis, produce)
        write.apply(self._loaded(table))
        self._writes.append(write)

    def _layout(self, table: Table) -> Layout:
        if table not in self:
            raise MissingTableError(
                f"Table {table.name} is missing from {self._root.path}"
            )
        return self._loaded(table)

    def _loaded(self, table: Table) -> Layout:
        if table.name not in self._layouts:
            layout = Layout(**deepcopy(self._manifest.get(table.name, {})))
            layout.move_in(self.spark)
            self._layouts.setdefault(table.name, layout)
        return self._layouts[table.name]

    def _new_path(self, table: Table) -> str:
        return (
            f"{self._root.path}/{table.name}/{self.version + 1:08d}-{uuid.uuid4().hex}"
        )


class Catalog:
    """The tables stored under one root directory. Requires a file system with atomic renames."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = Folder(spark, root)
        self._manifests = Manifests(self.root)

    def current(self) -> Tables:
        """Return the latest committed snapshot of the tables."""
        return Tables(self.root, *self._manifests.newest())

    def read(self, table: Table, scope: Scope = None) -> DataFrame:
        """Read a snapshot of a table or some of its partitions, unaffected by later commits."""
        return self.current().read(table, scope)

    def paths(self, table: Table) -> list[str]:
        """Return the table's directories as of the last finished job, for any Parquet reader."""
        return self.current().paths(table)

    def require(self, *tables: Table) -> None:
        """Fail fast with `MissingTableError` if any of the tables is missing."""
        snapshot = self.current()
        missing = ", ".join(table.name for table in tables if table not in snapshot)
        if missing:
            raise MissingTableError(f"Missing from {self.root.path}: {missing}")

    def commit(self, step: Callable[..., _Result], *args, **kwargs) -> _Result:
        """Run `step(tables, ...)`, commit its writes atomically, and return its result.

        Uses optimistic concurrency: if another writer changed a partition that the step read, the
        step is retried after a backoff so it never commits on stale data. It must therefore have no
        other side effects. If both only wrote to the same partition, just that one is merged again.
        """
        for attempt in range(MAX_COMMIT_ATTEMPTS):
            tables = self.current()
            result = step(tables, *args, **kwargs)
            if tables.publish(self._manifests):
                return result
            time.sleep(random.uniform(0, min(0.1 * 2**attempt, 10)))
        raise ConflictError(
            f"Overtaken {MAX_COMMIT_ATTEMPTS} times in {self.root.path}"
        )
