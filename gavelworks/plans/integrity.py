"""Referential integrity checks for foreign keys to videos and runs."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gavelworks.operators import quality
from gavelworks.operators.skew import deduplicate_and_join
from gavelworks.sources.catalog import Tables
from gavelworks.sources.folders import materialize
from gavelworks.sources.tables import (
    CORE_TABLES,
    JOB_LOGS,
    JOB_RUNS,
    RUN_OUTCOMES,
    SPEECH_RESPONSES,
    STATUS_COMMANDS,
    TRANSCRIPTS,
    VIDEOS,
    Table,
)

ORPHANS = Table(
    "orphans", "table_name string, column_name string, row_id string, parent_id string"
)


class ForeignKey(NamedTuple):
    """A nullable column that references ids in a parent table."""

    table: Table
    column: str
    parent: Table

    def label(self, df: DataFrame) -> DataFrame:
        """Prepend `table_name` and `column_name` columns identifying this foreign key."""
        table_name = lit(self.table.name)
        column_name = lit(self.column)
        return df.select(
            table_name.alias("table_name"), column_name.alias("column_name"), "*"
        )

    def own(self, labeled: DataFrame) -> DataFrame:
        """Filter to the rows labeled with this foreign key."""
        matches_key = (col("table_name") == self.table.name) & (
            col("column_name") == self.column
        )
        return labeled.filter(matches_key)


FOREIGN_KEYS = [
    ForeignKey(TRANSCRIPTS, "video_id", VIDEOS),
    ForeignKey(SPEECH_RESPONSES, "video_id", VIDEOS),
    ForeignKey(STATUS_COMMANDS, "video_id", VIDEOS),
    ForeignKey(RUN_OUTCOMES, "video_id", VIDEOS),
    ForeignKey(JOB_LOGS, "run_id", JOB_RUNS),
    ForeignKey(RUN_OUTCOMES, "run_id", JOB_RUNS),
]


def check_foreign_keys(tables: Tables, read: Callable[[Table], DataFrame]) -> DataFrame:
    """Save orphaned rows and return one row of counts per foreign key.

    Missing parent ids are computed first. If there are few, selecting the orphans needs no shuffle.
    """

    def union_over_keys(build_df: Callable[[ForeignKey], DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.union, (key.label(build_df(key)) for key in FOREIGN_KEYS)
        )

    def read_child_rows(key: ForeignKey) -> DataFrame:
        return (
            read(key.table)
            .select(*key.table.key, key.column)
            .toDF("row_id", "parent_id")
        )

    def find_orphans(key: ForeignKey) -> DataFrame:
        orphans = deduplicate_and_join(
            read_child_rows(key), key.own(missing_ids), ["parent_id"], "row_id", "inner"
        )
        return orphans.select(col("row_id").cast("string"), "parent_id")

    def compute_counts(key: ForeignKey) -> DataFrame:
        child_rows = (
            read_child_rows(key)
            if key.table in CORE_TABLES
            else read_child_rows(key).distinct()
        )
        return quality.count_orphans(child_rows, key.own(saved_orphans))

    missing_parents = union_over_keys(
        lambda key: quality.find_missing_parents(read_child_rows(key), read(key.parent))
    )
    missing_ids = materialize(missing_parents, "missing")
    saved_orphans = tables.replace(ORPHANS, union_over_keys(find_orphans).distinct())
    return union_over_keys(compute_counts)
