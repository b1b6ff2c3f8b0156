"""Helpers for directories, manifests and intermediate tables on the shared file system."""

import atexit
import json
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import to_json

from gavelworks.functions.binding import named_struct

_MANIFEST = "manifest.json"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("scratch paths")


class Folder:
    """A directory accessed via the Hadoop FileSystem API, configured like Spark's own readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        if not self._location.isAbsolute():
            self._location = self._files.makeQualified(self._location)
            self.path = self._location.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries that do not know the default file system."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """List the entries in this directory, skipping hidden files as Spark's readers do."""
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return [name for name in entries if not name.startswith(("_", "."))]

    def read_text(self, name: str) -> str:
        """Read a small text file from this directory."""
        stream = self._files.open(self._location.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file in this directory."""
        stream = self._files.create(self._location.suffix(f"/{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> bool:
        """Rename this directory. If `target` exists, this fails or moves it inside `target`."""
        return self._files.rename(self._location, target._location)

    def remove(self) -> None:
        """Delete this directory recursively. Callers must only delete what they created."""
        self._files.delete(self._location, True)

    def move_files_to(self, target: "Folder") -> None:
        """Move this directory's files into `target`, tolerating an identical concurrent move."""
        for name in self.names() if self.exists() else ():
            source, dest = (
                folder._location.suffix(f"/{name}") for folder in (self, target)
            )
            with suppress(Py4JJavaError):
                self._files.rename(source, dest)
            if not self._files.exists(dest):
                raise OSError(
                    f"Could not move {name} from {self.path} to {target.path}"
                )


class Manifests:
    """Small versioned JSON manifests. The latest describes a directory's current contents."""

    def __init__(self, root: Folder):
        self._root = root
        self._known = 0

    def newest(self) -> tuple[int, dict]:
        """Return the latest version and its content, or `(0, {})` if none has been published.

        Versions are contiguous, so an exponential search finds the latest without a full listing.
        """
        version, step = self._known, 1
        while self._folder(version + step).exists():
            version, step = version + step, step * 2
        candidates = range(version + 1, version + step)
        version += bisect_left(
            candidates, True, key=lambda n: not self._folder(n).exists()
        )
        self._known = version
        if not version:
            return 0, {}
        return (
            version,
            json.loads(self._folder(version).read_text(_MANIFEST))["content"],
        )

    def advance(self, update_fn: Callable[[dict], dict | None]) -> bool:
        """Apply `update_fn` to the latest content and publish. Return False if it returns None."""
        while True:
            version, content = self.newest()
            updated = update_fn(content)
            if updated is None or self._publish(version + 1, updated):
                return updated is not None

    def _publish(self, version: int, content: dict) -> bool:
        """Try to publish `version` by atomic rename. Exactly one concurrent writer succeeds."""
        writer_id = uuid.uuid4().hex
        payload = json.dumps({"writer": writer_id, "content": content}, indent=1)
        staging = self._root / f"_versions/_{writer_id}"
        target = self._folder(version)
        staging.write_text(_MANIFEST, payload)
        staging.move_to(target)
        return target.read_text(_MANIFEST) == payload

    def _folder(self, version: int) -> Folder:
        return self._root / f"_versions/{version:08d}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under `spark.checkpoint.dir`, which outlives any executor."""
    path = f"{_scratch_root(spark).rstrip('/')}/gavelworks/{label}-{uuid.uuid4().hex}"
    _scoped_scratch_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in this block. Use in long-running jobs."""
    created_paths = []
    token = _scoped_scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in created_paths:
            Folder(spark, path).remove()


def write_once(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `rows` as Parquet to a path that must not exist yet, and read them back."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write `rows` to shared scratch storage and read them back.

    Unlike a cache, the result survives executor loss, so calls to external services are not
    repeated. Spark also gets its actual size, which determines whether later joins broadcast it.
    """
    return write_once(rows, scratch_path(rows.sparkSession, label))


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return a DataFrame that collects metrics when written, and a function to fetch them later.

    Retried tasks are counted only once, provided there is no shuffle between here and the write.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, to_json(named_struct(**aggregates)).alias("values")
    )
    return observed_df, cache(lambda: json.loads(observation.get["values"]))


def materialize_with_metrics(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and collect aggregate metrics without an extra Spark job."""
    observed_df, get_metrics = observe_metrics(rows, **aggregates)
    return materialize(observed_df, label), get_metrics()


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="gavelworks-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()
