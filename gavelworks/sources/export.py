"""Export transcripts as JSON Lines for a search service."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gavelworks.functions.documents import JSON_TIMESTAMP_OPTIONS
from gavelworks.session import task_count
from gavelworks.sources.folders import Folder, Manifests

DOCUMENT_SCHEMA = """video_id string, state string, source string, hearing_month string,
    slug string, title string, hearing_date timestamp, video_page_url string, language string,
    text string"""

# Partition by copies of these columns so the originals remain in every JSON document.
_PARTITION_COLUMNS = {
    "by_state": "state",
    "by_source": "source",
    "by_month": "hearing_month",
}


def export_documents(documents_df: DataFrame, root: str) -> str:
    """Write the documents as a complete new edition under `root` and return its path.

    The latest manifest points to the current edition, so readers never see a partial export or
    duplicates. Range partitioning gives a small month one file and splits a large one across tasks.
    """
    spark = documents_df.sparkSession
    edition = f"edition-{uuid.uuid4().hex}"
    (
        documents_df.withColumns(
            {alias: col(name) for alias, name in _PARTITION_COLUMNS.items()}
        )
        .repartitionByRange(task_count(spark), *_PARTITION_COLUMNS, "video_id")
        .write.partitionBy(*_PARTITION_COLUMNS)
        .options(ignoreNullFields=False, **JSON_TIMESTAMP_OPTIONS)
        .json(f"{root}/{edition}")
    )
    Manifests(Folder(spark, root)).advance(lambda _: {"edition": edition})
    return f"{root}/{edition}"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read the documents from the latest edition under `root`."""
    version, manifest = Manifests(Folder(spark, root)).newest()
    if not version:
        raise FileNotFoundError(f"Nothing has been exported to {root}")
    reader = spark.read.options(
        recursiveFileLookup=True, maxStringLen=2**31 - 1, **JSON_TIMESTAMP_OPTIONS
    )
    return reader.json(
        f"{root}/{manifest['edition']}", DOCUMENT_SCHEMA, mode="FAILFAST"
    )
