"""Spark session configuration, size estimation and parallelism helpers."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Below this size, a single task finishes in less time than it takes to set up a shuffle.
_TINY_BYTES = 4 << 20
_FAR_LARGER = 16

_REQUIRED = {
    # Duplicate keys in a JSON object are valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Apply top-N queue limits in each task before the shuffle, however large the limit.
    "spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1),
    # Listing partition directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

_RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings without overriding any already set on the session."""
    for name, value in _REQUIRED.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings; the master comes from the environment."""
    settings = _RECOMMENDED | (overrides or {})
    return configure(
        SparkSession.builder.appName("gavelworks").config(map=settings).getOrCreate()
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes without triggering a Spark job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's source tables, excluding those of unknown size."""
    default_size = rows.sparkSession._jconf.defaultSizeInBytes()
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(size for size in sizes if size < default_size)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def should_broadcast(rows: DataFrame, other_rows: DataFrame) -> bool:
    """Return whether one join side's source tables are tiny or much smaller than the other's.

    Otherwise a broadcast would move a lot of data through the driver for little shuffle savings.
    """
    smaller_bytes, larger_bytes = sorted(map(source_bytes, (rows, other_rows)))
    return smaller_bytes < max(_TINY_BYTES, larger_bytes / _FAR_LARGER)


def is_tiny(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is below `_TINY_BYTES`."""
    return estimated_bytes(rows) < _TINY_BYTES


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition if the DataFrame is tiny, so grouping and sorting skip the shuffle."""
    return rows.coalesce(1) if is_tiny(rows) else rows


def create_local_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from driver rows, with size statistics and no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run independent Spark jobs concurrently in the caller's context and return their results."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        thread_targets = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
