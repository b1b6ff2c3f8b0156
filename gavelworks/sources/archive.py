"""A read-only directory of Parquet tables, each stored as `NAME.parquet`."""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gavelworks.session import configure, run_concurrently
from gavelworks.sources.catalog import Catalog, Tables, existing_path
from gavelworks.sources.folders import scratch_path
from gavelworks.sources.tables import Table

# Default `as_of` timestamp for the built-in queries.
ARCHIVE_TIME = datetime(2026, 3, 1, tzinfo=UTC)

_log = logging.getLogger(__name__)


class Archive:
    """Read-only access to exported tables and feeds used as job inputs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: Table) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        return table.read(
            self.spark, existing_path(self.spark, table, self.path(table))
        )

    def working_catalog(self, *source_tables: Table) -> Catalog:
        """Create a catalog in the shared scratch directory with the given tables attached."""
        catalog = Catalog(self.spark, scratch_path(self.spark, "catalog"))
        _log.info("Saving tables under %s", catalog.root.path)

        def attach(tables: Tables) -> None:
            for table in source_tables:
                tables.attach(table, self.path(table))

        if source_tables:
            catalog.commit(attach)
        return catalog

    def partitioned_catalog(self, *source_tables: Table) -> Catalog:
        """Create a catalog with copies of the given tables, partitioned as they are after setup."""
        catalog = self.working_catalog()

        def load(tables: Tables) -> None:
            run_concurrently(
                self.spark,
                *(
                    partial(tables.replace, table, self.read(table))
                    for table in source_tables
                ),
            )

        catalog.commit(load)
        return catalog
