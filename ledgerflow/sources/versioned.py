"""Versioned Parquet tables with atomic commits.

Rows are written to a staging folder, validated there, and published by renaming that folder to the next
``table_version=N``. Published files are never modified or deleted, so a crash can't lose them, and a reader or a
retried task keeps seeing the version it started with. A table supports one writer at a time, and its file system
must support atomic folder renames.

Versions are stored under ``_versions``, which Parquet readers skip. Reading a table's folder directly therefore fails
instead of returning the union of all versions.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from itertools import groupby
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ledgerflow.errors import TableError
from ledgerflow.runtime import create_local_df, union_all
from ledgerflow.sources.folders import Folder, StagingFolder
from ledgerflow.specs import MONTH, VERSION, Columns, to_ddl

# Name prefixes of marker and checksum files.
_HIDDEN_PREFIXES = ("_", ".")
_BASE, _NOTE = "base.json", "_note.json"


@dataclass(frozen=True)
class StagedVersion:
    """Staged, unpublished rows and their target version number."""

    folder: StagingFolder
    rows: DataFrame
    version: int

    def add_note(self, **facts) -> None:
        """Attach metadata that is published atomically with the version."""
        self.folder.add_file(_NOTE, json.dumps(facts))


class _VersionedTable(ABC):
    def __init__(self, spark: SparkSession, path: str, columns: Columns):
        self.spark = spark
        self.folder = Folder(spark, path).absolute()
        self.history = self.folder / "_versions"
        self.columns = columns

    def versions(self) -> list[int]:
        """List the published versions. Raise on data in any other layout, which would otherwise be silently ignored."""
        if not self._is_own_folder:
            raise TableError(f"{self.folder.path} is not a versioned table")
        return sorted(map(int, self.history.partition_values(VERSION)))

    def exists(self) -> bool:
        return bool(self.versions()) or self._base is not None

    def branch_from(self, source: Self) -> None:
        """Initialize this table as a shallow clone of ``source``, referencing its current folders without copying."""
        self._base = source.current_paths()
        self.history.add_file(_BASE, json.dumps(self._base))

    def note(self, version: int) -> dict:
        """Return the metadata attached to a version, or an empty dict if there is none."""
        folder = self._version_folder(version)
        return json.loads(folder.read_file(_NOTE)) if (folder / _NOTE).exists() else {}

    def discard_staging(self, load_time: datetime) -> None:
        """Delete a run's leftover staging folder. Only the run that owns it may call this."""
        StagingFolder(self.history, load_time).discard()

    def superseded_paths(self) -> list[str]:
        """List superseded and staging folders, which a retention policy may expire while no writer is active."""
        current = set(self.current_paths())
        staged = [
            (self.history / name).path
            for name in self.history.names()
            if name.startswith(StagingFolder.PREFIX)
        ]
        return [path for path in self._own_paths() if path not in current] + staged

    @abstractmethod
    def current_paths(self) -> list[str]:
        """Return the paths of the current data, which change whenever the table does."""

    def empty(self) -> DataFrame:
        return create_local_df(self.spark, [], to_ddl(self.columns))

    @contextmanager
    def stage(
        self, df: DataFrame, load_time: datetime | None = None
    ) -> Iterator[StagedVersion]:
        """Write ``df`` to a staging folder hidden from readers, and delete it unless the ``with`` block publishes it.

        ``load_time`` identifies the run, so that a retry can clean up after a crash.
        """
        version = max(self.versions(), default=0) + 1
        folder = StagingFolder(self.history, load_time)
        try:
            writer = self._writer(df.select(*self.columns))
            writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                folder.path
            )
            yield StagedVersion(folder, self._scan(folder.path, [folder.path]), version)
        except Exception:
            folder.discard()
            raise
        folder.discard()

    @cached_property
    def _is_own_folder(self) -> bool:
        return all(name.startswith(_HIDDEN_PREFIXES) for name in self.folder.names())

    @cached_property
    def _base(self) -> list[str] | None:
        return (
            json.loads(self.history.read_file(_BASE))
            if (self.history / _BASE).exists()
            else None
        )

    def _version_folder(self, version: int) -> Folder:
        return self.history / f"{VERSION}={version}"

    def _commit(self, staging: StagedVersion) -> None:
        try:
            staging.folder.move_to(self._version_folder(staging.version))
        except FileExistsError as error:
            raise TableError(
                f"another writer has changed {self.folder.path} in the meantime"
            ) from error

    def _scan(self, base_path: str, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", base_path
        )
        return reader.parquet(*paths).select(*self.columns)

    @abstractmethod
    def _own_paths(self) -> list[str]:
        """Return every data folder published by this table, oldest first."""

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer configured for this table type's storage layout."""


class SnapshotTable(_VersionedTable):
    """A table in which each version is a full snapshot."""

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if nothing has been published."""
        paths = self.current_paths()
        return self._scan(paths[0], paths) if paths else self.empty()

    def written_columns(self) -> list[str]:
        """Return the columns in the data files. Files with an older schema may lack some declared columns."""
        paths = self.current_paths()
        return self.spark.read.parquet(*paths).columns if paths else list(self.columns)

    def publish(self, staging: StagedVersion) -> None:
        self._commit(staging)

    def replace(self, df: DataFrame, load_time: datetime | None = None) -> None:
        """Stage and publish in one step."""
        with self.stage(df, load_time) as staging:
            self.publish(staging)

    def current_paths(self) -> list[str]:
        return self._own_paths()[-1:] or self._base or []

    def _own_paths(self) -> list[str]:
        return [
            f"{self.history.path}/{VERSION}={version}" for version in self.versions()
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write


class MonthlyTable(_VersionedTable):
    """A table partitioned by ``month_column``, which holds the first day of the month.

    A version contains only the partitions that it overwrote, and each partition is read from the latest version
    that contains it. An empty partition folder is a tombstone: all rows of that month were deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        sort_key: Sequence[str] = (),
        month_column: str = MONTH,
    ):
        super().__init__(spark, path, {**columns, month_column: "date"})
        self.sort_key = sort_key
        self.month_column = month_column
        self._months_by_version: dict[int, list[date]] = {}

    def partitions(self) -> dict[date, str]:
        """Return the current partition path for each month."""
        return {
            parse_partition_month(path): path
            for path in [*(self._base or []), *self._own_paths()]
        }

    def current_paths(self) -> list[str]:
        return list(self.partitions().values())

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the current rows of the given months (all by default), without listing files in other partitions."""
        paths = sorted(
            path
            for month, path in self.partitions().items()
            if months is None or month in months
        )
        paths_by_table = groupby(paths, lambda path: path.rsplit("/", 2)[0])
        return union_all(
            [self._scan(root, list(group)) for root, group in paths_by_table]
            or [self.empty()]
        )

    def publish(
        self, staging: StagedVersion, months: Collection[date] | None = None
    ) -> None:
        """Overwrite the given month partitions (the whole table by default) with their staged data."""
        staged_months = set(self._months_in(staging.folder))
        target_months = (
            staged_months | set(self.partitions()) if months is None else set(months)
        )
        for month in staged_months - target_months:
            staging.folder.discard_month(self.month_column, month)
        for month in target_months - staged_months:
            (staging.folder / f"{self.month_column}={month}").create()
        self._commit(staging)

    def replace(
        self,
        df: DataFrame,
        months: Collection[date] | None = None,
        load_time: datetime | None = None,
    ) -> None:
        """Stage and publish in one step."""
        with self.stage(df, load_time) as staging:
            self.publish(staging, months)

    def _own_paths(self) -> list[str]:
        """Return the published partition paths. Versions are immutable, so their listings are cached."""
        versions = self.versions()
        for version in set(versions).difference(self._months_by_version):
            self._months_by_version[version] = self._months_in(
                self._version_folder(version)
            )
        return [
            f"{self.history.path}/{VERSION}={version}/{self.month_column}={month}"
            for version in versions
            for month in self._months_by_version[version]
        ]

    def _months_in(self, version_folder: Folder) -> list[date]:
        prefix = f"{self.month_column}="
        entries = [
            name
            for name in version_folder.names()
            if not name.startswith(_HIDDEN_PREFIXES)
        ]
        if not all(name.startswith(prefix) for name in entries):
            raise TableError(
                f"{self.folder.path} is not partitioned by {self.month_column}"
            )
        return [date.fromisoformat(name.removeprefix(prefix)) for name in entries]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Unlike a repartition, a rebalance splits a skewed month across multiple tasks.
        rebalanced_df = df.hint("rebalance", self.month_column)
        sorted_df = rebalanced_df.sortWithinPartitions(
            self.month_column, *self.sort_key
        )
        return sorted_df.write.partitionBy(self.month_column)


def parse_partition_month(path: str) -> date:
    """Parse the month from a MonthlyTable partition path."""
    return date.fromisoformat(path.rpartition("=")[2])
