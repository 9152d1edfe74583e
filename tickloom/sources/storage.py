"""Utilities for Hadoop-compatible file systems and temporary data on shared storage."""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
_WRITE_CONFIG = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Shuffle files aren't needed once the result is written. By default, Spark keeps them until a GC.
_MATERIALIZE_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A cache that is read once or twice isn't worth compressing. Let AQE coalesce its small shuffle
# partitions, or each would be written as a separate file.
_CACHE_CONFIG = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_MADE_IN_THIS_RUN: set[str] = set()


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to it.

    Publishing relies on atomic renames, as Spark's own streaming checkpoints do.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically in every session."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._fs.isFile(self._hadoop_path(self.path))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all entries matching a glob pattern, in path order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def paths(self, pattern: str) -> list[str]:
        """Return the full paths of all entries matching a glob pattern."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def partition_columns(self) -> list[str]:
        """Discover partition columns from ``column=value`` subdirectories, outermost first."""
        columns, path = [], self._hadoop_path(self.path)
        while self._fs.isDirectory(path):
            entries = self._fs.listStatus(path, self._glob_filter("*=*"))
            path = next(
                (entry.getPath() for entry in entries if entry.isDirectory()), None
            )
            if path is None:
                break
            columns.append(path.getName().partition("=")[0])
        return columns

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        source = self._hadoop_path(self / name)
        target = self._hadoop_path(self / new_name)
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise OSError(
                f"cannot publish {self / new_name}; is another writer at work?"
            )

    def new_name(self, prefix: str) -> str:
        """Generate a unique subdirectory name and register it so this run can :meth:`discard` it."""
        name = prefix + generate_unique_name()
        _MADE_IN_THIS_RUN.add(self / name)
        return name

    def discard(self, name: str) -> bool:
        """Delete all or part of a subdirectory created by this run; return ``False`` for other paths."""
        if self / name.partition("/")[0] not in _MADE_IN_THIS_RUN or ".." in name:
            return False
        self._fs.delete(self._hadoop_path(self / name), True)
        _MADE_IN_THIS_RUN.discard(self / name)
        return True

    def read_json(self, name: str):
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content) -> None:
        """Atomically create a small JSON file."""
        self.write_bytes(name, [json.dumps(content).encode()])

    def write_bytes(self, name: str, chunks: Iterable[bytes]) -> None:
        """Atomically create a file from chunks without loading them all into memory."""
        temp_name = f"_draft-{generate_unique_name()}"
        stream = self._fs.create(self._hadoop_path(self / temp_name))
        try:
            for chunk in chunks:
                stream.write(chunk)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._hadoop_path(self / pattern)) or []


class CommitLog:
    """A directory of sequentially numbered JSON entries. The latest holds the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known = 0

    def entry(self, version: int) -> dict:
        """Read the entry for ``version``. Versions start at 1; lower values return an empty dict."""
        return self._folder.read_json(f"{version:012d}.json") if version > 0 else {}

    def last(self) -> dict:
        """Return the latest entry, using exponential search to avoid listing the directory."""
        step = 1
        while step:
            if self._folder.has(f"{self._known + step:012d}.json"):
                self._known, step = self._known + step, 2 * step
            else:
                step //= 2
        return self.entry(self._known)

    def follow(self, previous: dict, **content) -> None:
        """Add the entry after ``previous``. Fails if another writer has done so already."""
        version = previous.get("number", 0) + 1
        self._folder.write_json(f"{version:012d}.json", {**content, "number": version})


def generate_unique_name() -> str:
    """Generate a random name that is unique across runs."""
    return uuid.uuid4().hex[:16]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in the session.

    Only local sessions may leave it unset; they use a temporary directory that is removed on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tickloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique temporary path in the shared directory."""
    return f"{get_shared_dir(spark)}/tickloom/{prefix}-{generate_unique_name()}"


@contextmanager
def _override_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def write_parquet(
    rows: DataFrame, path: str, *, small: bool = False, **options
) -> None:
    """Write ``rows`` to a new Parquet directory.

    Dictionary encoding of numeric columns saves 10% of the space but costs 25% of the write time,
    so only string and binary columns use it unless ``small`` is set.
    """
    if not small:
        non_string_columns = (
            name for name, dtype in rows.dtypes if dtype not in ("string", "binary")
        )
        options |= {
            f"parquet.enable.dictionary#{name}": "false" for name in non_string_columns
        }
    with _override_config(rows.sparkSession, _WRITE_CONFIG):
        rows.write.save(path, "parquet", **options)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    The result is computed once, survives executor loss and has accurate size statistics, so Spark
    broadcasts it in a join if and only if it is actually small.
    """
    path = generate_temp_path(rows.sparkSession, prefix)
    with _override_config(rows.sparkSession, _MATERIALIZE_CONFIG):
        write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with a reliable checkpoint in the shared directory."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    with _override_config(rows.sparkSession, _CACHE_CONFIG):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
