"""Helpers for streaming files from a landing directory with exactly-once micro-batch commits."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gavelworks.sources.catalog import Catalog, Tables
from gavelworks.sources.folders import scratch_path, scratch_scope
from gavelworks.sources.tables import Table


def read_landing_stream(
    spark: SparkSession, table: Table, landing_dir: str, max_files: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first and up to `max_files` per micro-batch."""
    reader = spark.readStream.schema(table.schema)
    return reader.options(
        maxFilesPerTrigger=max_files, recursiveFileLookup=True
    ).parquet(landing_dir)


def save_each_batch(
    stream_df: DataFrame,
    catalog: Catalog,
    name: str,
    process_batch: Callable[[Tables, DataFrame], object],
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Return an unstarted writer that commits `process_batch` for each transformed micro-batch.

    The batch ID is committed together with the batch's writes, so replaying a batch after a crash
    is a no-op. The stream's checkpoint is stored in the catalog alongside that ID.
    """

    def process_if_new(tables: Tables, batch_df: DataFrame, batch_id: int) -> None:
        progress = tables.note(f"stream {name}")
        if batch_id > progress.get("last_batch", -1):
            process_batch(tables, batch_df)
            progress["last_batch"] = batch_id

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that it is computed only once and has a known size.
        with scratch_scope(catalog.spark):
            transformed_df = transform_batch(batch_df)
            path = scratch_path(catalog.spark, name)
            transformed_df.write.parquet(path)
            materialized_df = catalog.spark.read.schema(transformed_df.schema).parquet(
                path
            )
            catalog.commit(process_if_new, materialized_df, batch_id)

    checkpoint_path = f"{catalog.root.path}/_streams/{name}"
    return stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_path
    )


def process_available(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
