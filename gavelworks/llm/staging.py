"""Shared helpers for corpus operators: intermediate tables, row keys and running sums."""

import math
import pickle
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    struct,
    xxhash64,
)

from gavelworks.functions.binding import named_struct
from gavelworks.operators.ordered import SLICE, with_running_sums
from gavelworks.session import task_count
from gavelworks.sources.folders import scratch_path, write_once

_PART_FILE_PATTERN = r"\Apart-(\d+)-.*[.-]c(\d+)\."

_WRITE_CONF = {
    # A saved table survives executor loss, so its shuffle files can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use the sort order of bucket files, so a sort-merge join does not re-sort either table.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


@contextmanager
def saving(spark: SparkSession) -> Iterator[None]:
    """Apply the Spark config for writing intermediate tables, restoring the original on exit."""
    original_conf = {name: spark.conf.get(name) for name in _WRITE_CONF}
    try:
        for name, value in _WRITE_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def materialize(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Eagerly write `rows` to a new path and return a DataFrame that reads from it."""
    with saving(rows.sparkSession):
        return write_once(rows, path, compression="zstd", **options)


def save(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Keep rows under `spark.checkpoint.dir`, where no lost executor can take them along.

    Aggregates are saved before they are joined back to their rows. Spark then knows their size,
    broadcasts them only if that is small, and otherwise splits the join's hot keys.
    """
    return materialize(rows, scratch_path(rows.sparkSession, label), **options)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so workers do not need this package."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(cloudpickle.dumps(value)))


def document_key(*content_cols: str) -> Column:
    """Build a non-null join key from `doc_id`, with content hashes to distinguish duplicate ids."""
    hashes = {f"{name}_hash": xxhash64(name) for name in content_cols}
    return named_struct(no_id=isnull("doc_id"), doc_id=col("doc_id"), **hashes)


def write_order_key(rows: DataFrame) -> Column:
    """Build a sort key that restores the order in which Spark wrote the source Parquet files.

    Scans order files by size, so the key uses the partition and file numbers in each file name.
    Rows from any other source keep their input order.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    numbers = (
        regexp_extract(metadata["file_name"], _PART_FILE_PATTERN, group)
        for group in (1, 2)
    )
    return struct(
        *(number.try_cast("long") for number in numbers), metadata["row_index"]
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def estimate_num_partitions(rows: DataFrame, row_size: Column, target_size: int) -> int:
    """Return enough partitions to fill the cluster and keep the mean size within `target_size`."""
    total_size = rows.select(F.sum(row_size)).first()[0] or 0
    return max(task_count(rows.sparkSession), math.ceil(total_size / target_size))


def running_sums(
    rows: DataFrame, keys: list[str], order_by: list[str], **values: Column
) -> DataFrame:
    """Range-partition `rows` and add an inclusive running sum of each value, grouped by `keys`.

    A group can span any number of partitions, as only per-partition totals are exchanged.
    """
    partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
        SLICE, spark_partition_id()
    )
    summed = with_running_sums(save(partitioned, "ranges"), keys, order_by, **values)
    return summed.select(*rows.columns, *values)


class _CloudpickleWrapper(bytes):
    """Cloudpickle bytes that deserialize to the original object when a broadcast is unpickled."""

    def __reduce__(self):
        return pickle.loads, (bytes(self),)
