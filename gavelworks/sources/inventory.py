"""Distributed store listing. Executors traverse the directories without opening any files.

Spark's built-in file sources are unsuitable: they keep the whole listing on the driver, and skip
empty files and files whose names start with a dot or an underscore.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from gavelworks.session import create_local_df, task_count
from gavelworks.sources.folders import Folder, materialize_with_metrics

# Staging directories hold partial files during a copy and are removed when it finishes.
STAGING_PREFIX = "_incoming-"

# File system metadata: checksum files, job success markers and directory markers.
_METADATA_FILE_PATTERN = re.compile(r"(?s)\..*\.crc|_SUCCESS|.*_\$folder\$")

_ENTRY_SCHEMA = "object_key string, is_folder boolean, n_bytes bigint, micros bigint"
_ENTRY_TYPE = pa.struct(
    dict(
        object_key=pa.string(),
        is_folder=pa.bool_(),
        n_bytes=pa.int64(),
        micros=pa.int64(),
    )
)


def store_uri(spark: SparkSession, root: str) -> str:
    """Return the store's location as a URI that Arrow can open."""
    return root if "://" in root else Folder(spark, root).uri


def list_store(
    spark: SparkSession, root: str, entries_per_walk: int = 10_000
) -> DataFrame:
    """List all files under a directory or bucket in the media objects schema, with null checksums.

    Each key is the file's exact path relative to `root`. After `entries_per_walk` entries, a walk
    returns its unvisited directories to be repartitioned, so a skewed lane with a third of the
    files is still listed by many tasks. Raises an error if a directory cannot be listed.
    """
    uri = store_uri(spark, root)
    filesystem, path = fs.FileSystem.from_uri(uri)
    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"The store cannot be listed: no folder at {root}")
    walk = partial(_walk, uri, entries_per_walk)
    folders_df = create_local_df(spark, "object_key string", [("",)])
    file_dfs = []
    while True:
        entries_df, metrics = materialize_with_metrics(
            folders_df.mapInArrow(walk, _ENTRY_SCHEMA),
            "entries",
            n_folders=count_if("is_folder"),
        )
        file_dfs.append(entries_df.filter("NOT is_folder"))
        if not metrics["n_folders"]:
            break
        folders_df = entries_df.filter("is_folder").repartition(
            min(metrics["n_folders"], task_count(spark))
        )
    return reduce(DataFrame.union, file_dfs).selectExpr(
        "object_key",
        "n_bytes",
        "string(NULL) AS checksum",
        "timestamp_micros(micros) AS modified_at",
    )


def _walk(
    uri: str, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for start_folder in (
        key for batch in batches for key in batch["object_key"].to_pylist()
    ):
        pending_folders, entries, n_seen = [start_folder], [], 0
        while pending_folders and n_seen < budget:
            folder = pending_folders.pop()
            allow_not_found = folder.startswith(STAGING_PREFIX)
            for info in filesystem.get_file_info(
                fs.FileSelector(f"{root}/{folder}", allow_not_found)
            ):
                key, n_seen = folder + info.base_name, n_seen + 1
                if info.type == fs.FileType.Directory:
                    pending_folders.append(f"{key}/")
                elif info.is_file and not _METADATA_FILE_PATTERN.fullmatch(
                    info.base_name
                ):
                    entries.append((key, False, info.size, info.mtime_ns // 1000))
        entries += ((folder, True, None, None) for folder in pending_folders)
        yield pa.RecordBatch.from_struct_array(pa.array(entries, _ENTRY_TYPE))
