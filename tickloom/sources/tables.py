"""Atomic Parquet tables: append-only batch tables and versioned tables.

Both write with Spark and then commit with a single rename, so readers never see a partial write
and a failed job leaves the table unchanged.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.functions.clock import utc_date
from tickloom.functions.columns import extend
from tickloom.sources.storage import Folder, CommitLog, cached, write_parquet

DATE_PARTITION_COLUMN = "trade_date"
MAX_ROWS_PER_FILE = 10_000_000
SUPERSEDED_DIR = "_superseded"

_STREAM_LABEL_PATTERN = re.compile(r"(.+)-(\d{10})")


class AppendTable:
    """An append-only table of labelled batches. Appends are idempotent per label.

    With ``split_by``, each batch is partitioned by the UTC date of that timestamp column and sorted
    by it, so readers can prune partitions by date and skip most data outside the requested hours.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        split_by: str | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.split_by = split_by
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)
        self._folder.create()

    def labels(self) -> list[str]:
        """Return the labels of all committed batches."""
        return [name.removeprefix("batch=") for name in self._folder.names("batch=*")]

    def labels_after(
        self, high_water_marks: Mapping[str, int]
    ) -> tuple[list[str], dict[str, int]]:
        """Return the labels newer than ``high_water_marks``, and the updated marks.

        A stream commits its batches in order, so one mark covers all batches up to that batch ID.
        """
        new_labels = []
        updated_marks = dict(high_water_marks)
        for label in self.labels():
            match = _STREAM_LABEL_PATTERN.fullmatch(label)
            stream_name, batch_id = (match[1], int(match[2])) if match else (label, 0)
            if batch_id > high_water_marks.get(stream_name, -1):
                new_labels.append(label)
                updated_marks[stream_name] = max(
                    batch_id, updated_marks.get(stream_name, 0)
                )
        return new_labels, updated_marks

    def has(self, label: str) -> bool:
        """Return whether the batch with this label has been committed."""
        return self._folder.has(f"batch={label}")

    def append(
        self,
        rows: DataFrame,
        label: str,
        before_commit: Callable[[], None] | None = None,
    ) -> None:
        """Atomically append ``rows`` as one batch, unless ``label`` is already committed."""
        if self.has(label):
            return
        if self.split_by:
            dated_df = extend(rows, **{DATE_PARTITION_COLUMN: utc_date(self.split_by)})
            rows = dated_df.sortWithinPartitions(DATE_PARTITION_COLUMN, self.split_by)
        staging_dir = self._folder.new_name("_draft-")
        try:
            write_parquet(
                rows,
                self._folder / staging_dir,
                partitionBy=DATE_PARTITION_COLUMN if self.split_by else None,
                maxRecordsPerFile=MAX_ROWS_PER_FILE,
            )
            if before_commit:
                before_commit()
            self._folder.rename(staging_dir, f"batch={label}")
        finally:
            self._folder.discard(staging_dir)

    def read(
        self,
        labels: Iterable[str] | None = None,
        days: Iterable[date | None] | None = None,
    ) -> DataFrame:
        """Read the currently committed rows, optionally filtered by batch label or date.

        Partitioned tables also include the ``trade_date`` column.
        """
        schema = StructType(list(self.schema))
        if self.split_by:
            schema.add(DATE_PARTITION_COLUMN, "date")
        return _read_parquet_paths(
            self.spark, self.path, self._paths(labels, days), schema
        )

    def _paths(
        self, labels: Iterable[str] | None, days: Iterable[date | None] | None
    ) -> list[str]:
        if labels is None and days is None:
            return [self.path]
        if days is None:
            return [
                self._folder / f"batch={label}" for label in labels if self.has(label)
            ]
        batch_glob = "*" if labels is None else _build_glob_pattern(labels)
        return self._folder.paths(
            f"batch={batch_glob}/{DATE_PARTITION_COLUMN}={_build_glob_pattern(map(_format_partition_date, days))}"
        )


class DateIndexedTable(AppendTable):
    """A partitioned table for a single streaming writer that reads it by date in every batch.

    Listing all batches gets more expensive the longer the stream runs, so partition paths are
    listed once when the table is opened and kept in an in-memory index that each append updates.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, split_by: str
    ):
        super().__init__(spark, path, schema, split_by)
        self._by_day: dict[str, set[str]] = defaultdict(set)
        self._remember("*")

    def append(
        self,
        rows: DataFrame,
        label: str,
        before_commit: Callable[[], None] | None = None,
    ) -> None:
        super().append(rows, label, before_commit)
        self._remember(label)

    def _remember(self, batch_glob: str) -> None:
        for path in self._folder.paths(f"batch={batch_glob}/{DATE_PARTITION_COLUMN}=*"):
            self._by_day[path.rpartition("=")[2]].add(path)

    def _paths(
        self, labels: Iterable[str] | None, days: Iterable[date | None] | None
    ) -> list[str]:
        if labels is not None or days is None:
            return super()._paths(labels, days)
        return sorted(
            {
                path
                for day in days
                for path in self._by_day.get(_format_partition_date(day), ())
            }
        )


class VersionedTable:
    """A single-writer table that is overwritten in full or by date partition.

    Each write goes to its own directory, and a commit log entry lists the directories that make up
    the table. With ``split_by``, rows are partitioned by the UTC date of that timestamp column
    (or by ``trade_date``, if present), and unchanged partitions are not rewritten.
    ``notes`` is metadata committed atomically with the rows, which lets a job record its progress.

    The previous ``keep_versions`` versions stay readable. Expired directories are deleted if this
    run wrote them; those from other runs are moved under ``_superseded``, which Spark ignores.
    With no earlier versions retained, a plain Parquet read of the path returns the current table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split_by: str | None = None,
        keep_versions: int = 1,
    ):
        self.spark = spark
        self.path = str(path)
        self.split_by = split_by
        self.keep_versions = keep_versions
        self._folder = Folder(spark, path)
        self._journal = CommitLog(spark, self._folder / "_versions")

    def version(self) -> int:
        """Return the current version number, or 0 before the first commit."""
        return self._journal.last().get("number", 0)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._journal.last())

    def notes(self) -> dict:
        """Return the commit metadata accumulated since the last full overwrite."""
        return self._journal.last().get("notes", {})

    def live_folders(self) -> list[str]:
        """Return the current version's directories, relative to the table root, in date order."""
        return [
            folder
            for _, folder in sorted(self._journal.last().get("folders", {}).items())
        ]

    def days_written_since(self, version: int) -> list[date | None]:
        """Return the dates of the current partitions that were written after ``version``."""
        old_folders = self._journal.entry(version).get("folders", {}).items()
        partitions = sorted(
            name
            for name, _ in self._journal.last().get("folders", {}).items() - old_folders
        )
        return [
            date.fromisoformat(name) if name[:1].isdigit() else None
            for name in partitions
        ]

    def days(self) -> list[date]:
        """Return the stored partition dates in ascending order."""
        folders = self._journal.last().get("folders", {})
        return sorted(
            date.fromisoformat(name) for name in folders if name[:1].isdigit()
        )

    def days_of(self, rows: DataFrame) -> list[date]:
        """Return the distinct partition dates that ``rows`` would be written to."""
        return [
            day
            for (day,) in self._with_day(rows)
            .select(DATE_PARTITION_COLUMN)
            .distinct()
            .collect()
        ]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current version, optionally only the partitions for ``days``."""
        commit = self._journal.last()
        if not commit:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        folders = commit["folders"]
        partitions = (
            folders.keys()
            if days is None
            else folders.keys() & map(_format_partition_date, days)
        )
        return self._read(commit, (folders[name] for name in partitions))

    def rewritten_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the old and new rows of partitions changed since a still-retained ``version``."""
        commit = self._journal.last()
        old_folders = set(self._journal.entry(version).get("folders", {}).values())
        new_folders = set(commit["folders"].values())
        return self._read(commit, old_folders - new_folders), self._read(
            commit, new_folders - old_folders
        )

    def replace(
        self,
        rows: DataFrame,
        days: Iterable[date] | None = None,
        notes: dict | None = None,
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ) -> None:
        """Overwrite the table, or only the partitions for ``days``, which may end up empty."""
        commit = self._journal.last()
        write_dir = self._folder.new_name("write=w")
        folders = {} if days is None else dict(commit.get("folders", {}))
        for day in days or ():
            folders.pop(_format_partition_date(day), None)
        try:
            write_parquet(
                self._with_day(rows) if self.split_by else rows,
                self._folder / write_dir,
                small=True,
                partitionBy=DATE_PARTITION_COLUMN if self.split_by else None,
                maxRecordsPerFile=max_rows_per_file,
            )
            written_folders = self._folders_in(write_dir)
            if overlap := sorted(folders.keys() & written_folders.keys()):
                raise ValueError(
                    f"rows fall on days that were not to be replaced: {overlap}"
                )
        except Exception:
            self._folder.discard(write_dir)
            raise
        if not written_folders:
            self._folder.discard(write_dir)

        folders |= written_folders
        superseded = sorted(
            set(commit.get("folders", {}).values()) - set(folders.values())
        )
        superseded_history = [superseded, *commit.get("earlier", [])]
        self._journal.follow(
            commit,
            schema=rows.schema.jsonValue(),
            folders=folders,
            earlier=superseded_history[: self.keep_versions],
            notes=({} if days is None else commit.get("notes", {})) | (notes or {}),
        )
        for expired_folders in superseded_history[self.keep_versions :]:
            for folder in expired_folders:
                self._expire(folder)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        notes: dict | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``rows`` with ``combine(existing_rows, rows)``."""
        if not self.exists():
            self.replace(combine(rows.limit(0), rows), notes=notes)
        elif not self.split_by:
            self.replace(combine(self.read(), rows), notes=notes)
        else:
            with cached(rows):
                days = self.days_of(rows)
                self.replace(combine(self.read(days), rows), days, notes)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], notes: dict | None = None
    ) -> None:
        """Insert ``rows``, replacing any existing rows with the same non-null keys."""

        def replace_matching_rows(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            return updates_df.unionByName(
                existing_df.join(updates_df, list(keys), "left_anti")
            )

        self.merge(rows, replace_matching_rows, notes)

    def annotate(self, notes: dict) -> None:
        """Record ``notes`` in a metadata-only commit."""
        commit = self._journal.last()
        self._journal.follow(commit, **commit | {"notes": commit["notes"] | notes})

    def _read(self, commit: dict, folders: Iterable[str]) -> DataFrame:
        paths = [self._folder / name for name in sorted(folders)]
        return _read_parquet_paths(
            self.spark, self.path, paths, StructType.fromJson(commit["schema"])
        )

    def _expire(self, folder: str) -> None:
        write_dir = folder.partition("/")[0]
        if len(
            self._folder.names(f"{write_dir}/{DATE_PARTITION_COLUMN}=*")
        ) <= 1 and self._folder.has(folder):
            folder = write_dir
        if self._folder.has(folder) and not self._folder.discard(folder):
            Folder(self.spark, self._folder / SUPERSEDED_DIR).create()
            self._folder.rename(folder, f"{SUPERSEDED_DIR}/{folder.replace('/', '-')}")

    def _with_day(self, rows: DataFrame) -> DataFrame:
        if DATE_PARTITION_COLUMN in rows.columns:
            return rows
        return extend(rows, **{DATE_PARTITION_COLUMN: utc_date(self.split_by)})

    def _folders_in(self, write_dir: str) -> dict[str, str]:
        if not self.split_by:
            return {"all": write_dir}
        partition_dirs = self._folder.names(f"{write_dir}/{DATE_PARTITION_COLUMN}=*")
        return {
            name.partition("=")[2]: f"{write_dir}/{name}" for name in partition_dirs
        }


def _read_parquet_paths(
    spark: SparkSession, base_path: str, paths: list[str], schema: StructType
) -> DataFrame:
    reader = spark.read.schema(schema)
    if paths:
        reader = reader.option("basePath", base_path)
    return reader.parquet(*paths).selectExpr(*(f"`{name}`" for name in schema.names))


def _build_glob_pattern(names: Iterable[str]) -> str:
    """Build a glob pattern that matches any of ``names``."""
    return "{" + ",".join(names) + "}"


def _format_partition_date(day: date | None) -> str:
    """Format a date as Spark writes it in a partition directory name."""
    return day.isoformat() if day else "__HIVE_DEFAULT_PARTITION__"
