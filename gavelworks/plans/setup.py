"""Creating the catalog and loading existing data into it."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count_if,
    inline,
    isnull,
    length,
    lit,
    zeroifnull,
)

from gavelworks.functions.binding import named_struct
from gavelworks.operators.quality import constraint_violations, find_duplicate_keys
from gavelworks.operators.skew import salted_join
from gavelworks.session import run_concurrently
from gavelworks.sources.catalog import Catalog, Tables
from gavelworks.sources.folders import materialize
from gavelworks.sources.parts import partition_group
from gavelworks.sources.tables import (
    CORE_TABLES,
    JOB_LOGS,
    JOB_RUNS,
    TRANSCRIPTS,
    VIDEOS,
    Table,
)

REJECTED_ROWS = Table(
    "refused_rows",
    "table_name string, row_id string, rule_name string, bad_value string",
)

# Maps each child table to its foreign key column and the parent table whose `id` it references.
_FOREIGN_KEYS = {TRANSCRIPTS: ("video_id", VIDEOS), JOB_LOGS: ("run_id", JOB_RUNS)}


class ConstraintError(ValueError):
    """Raised when rows violate a unique constraint."""


def set_up(tables: Tables, data: dict[Table, DataFrame], as_of: datetime) -> None:
    """Create the core tables and overwrite them with `data`. Omitted columns get defaults.

    Rows that violate a required, length or status constraint are rejected, along with the rows that
    reference them; `REJECTED_ROWS` lists each with its violations. A duplicate key fails the entire
    load, since there is no way to tell which row is correct.
    """
    tables.create(*CORE_TABLES, REJECTED_ROWS)
    filled_dfs = {table: table.with_defaults(df, as_of) for table, df in data.items()}
    if not filled_dfs:
        return
    duplicates_df = reduce(
        DataFrame.union, (_find_unique_violations(*item) for item in filled_dfs.items())
    )
    validated_dfs = {table: _with_violations(table, filled_dfs) for table in filled_dfs}
    rejected_df = reduce(
        DataFrame.union, (_refused(*item) for item in validated_dfs.items())
    )

    def load_valid_rows(table: Table, df: DataFrame) -> None:
        tables.replace(
            table,
            df.filter("size(broken) = 0"),
            _compute_bucket_counts(table, filled_dfs[table]),
        )

    duplicate_counts, *_ = run_concurrently(
        rejected_df.sparkSession,
        duplicates_df.groupBy("rule").count().collect,
        partial(tables.replace, REJECTED_ROWS, rejected_df),
        *(partial(load_valid_rows, table, df) for table, df in validated_dfs.items()),
    )
    if duplicate_counts:
        raise ConstraintError(
            "; ".join(f"{rule} ({n} times)" for rule, n in sorted(duplicate_counts))
        )


def resize(tables: Tables, table: Table, rows_per_bucket: int | None = None) -> bool:
    """Rebucket a table to fit its current size, and return whether it was rewritten.

    Update cost scales with bucket size. Bucket counts are powers of two, so rewrites are rare.
    """
    df = tables.read(table)
    target_buckets = _compute_bucket_counts(table, df, rows_per_bucket)
    if needs_resize := target_buckets != tables.buckets(table):
        tables.replace(table, df, target_buckets)
    return needs_resize


def profile_columns(catalog: Catalog) -> DataFrame:
    """Profile each stored core table column: type, row/null/character counts and max timestamp."""

    def profile_table(table: Table) -> DataFrame:
        paths = catalog.paths(table)
        df = catalog.spark.read.parquet(*paths) if paths else table.read(catalog.spark)
        profiles = array(
            *(_column_profile(table, name, data_type) for name, data_type in df.dtypes)
        )
        return df.agg(profiles.alias("columns")).select(inline("columns"))

    return reduce(DataFrame.union, map(profile_table, CORE_TABLES))


def _compute_bucket_counts(
    table: Table, df: DataFrame, rows_per_bucket: int | None = None
) -> dict[str, int]:
    """Return bucket counts for partition groups (e.g. large lanes) needing more than the default."""
    if not table.split.bucket_by:
        return {}
    bucket_size = rows_per_bucket or table.split.rows_per_bucket
    group_counts = df.groupBy(partition_group(table)).count()
    oversized_groups = group_counts.filter(
        col("count") > bucket_size * table.split.buckets
    ).collect()
    return {
        group: 1 << ((count - 1) // bucket_size).bit_length()
        for group, count in oversized_groups
    }


def _column_profile(table: Table, name: str, data_type: str) -> Column:
    null = lit(None)
    return named_struct(
        table_name=lit(table.name),
        column_name=lit(name),
        data_type=lit(data_type),
        n_rows=F.count("*"),
        n_nulls=count_if(isnull(name)),
        total_chars=zeroifnull(F.sum(length(name))) if data_type == "string" else null,
        latest=F.max(name) if data_type == "timestamp" else null,
    )


def _with_violations(table: Table, data: dict[Table, DataFrame]) -> DataFrame:
    """Add a `broken` array of each row's constraint violations, including a rejected parent."""
    df = data[table].withColumn("broken", constraint_violations(table, table.columns))
    foreign_key, parent = _FOREIGN_KEYS.get(table, (None, None))
    if parent not in data:
        return df
    violation = named_struct(
        rule_name=lit(f"{foreign_key}_refused"), bad_value=col("id")
    )
    rejected_parents = _with_violations(parent, data).filter("size(broken) > 0")
    parent_violations = rejected_parents.select(
        col("id").alias(foreign_key), violation.alias("inherited")
    )
    joined_df = salted_join(
        df, materialize(parent_violations, "refused"), [foreign_key], spread_by=["id"]
    )
    return joined_df.withColumn(
        "broken", array_compact(concat("broken", array("inherited")))
    )


def _refused(table: Table, validated_df: DataFrame) -> DataFrame:
    row_id = col("id").cast("string").alias("row_id")
    return validated_df.select(
        lit(table.name).alias("table_name"), row_id, inline("broken")
    )


def _find_unique_violations(table: Table, df: DataFrame) -> DataFrame:
    duplicate_dfs = (
        find_duplicate_keys(df, list(key)).select(
            lit(f"{table.name}: {'_'.join(key)}_repeated")
        )
        for key in (table.key, *table.also_unique)
    )
    return reduce(DataFrame.union, duplicate_dfs).toDF("rule")
