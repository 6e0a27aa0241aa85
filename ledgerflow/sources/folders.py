"""Folder operations through Spark's Hadoop FileSystem API."""

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.dates import format_run_label
from ledgerflow.runtime import new_scratch_path


class Folder:
    """A path on a Hadoop file system: local, HDFS or cloud storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def absolute(self) -> "Folder":
        """Return this folder with an absolute path."""
        return (
            self
            if self._path.isAbsolute()
            else Folder(self.spark, self._files.makeQualified(self._path).toString())
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of entries named ``column=value``."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def add_file(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_file = self / f"_{name}.draft"
        stream = self._files.create(temp_file._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_file(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._files.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class StagingFolder(Folder):
    """A per-run staging subfolder, and the only part of a table that this library deletes.

    It is named after the run's ``load_time``, or a random UUID if there is none. The retry of a killed run therefore
    reuses and cleans up the leftover folder, and no run modifies another run's folder.
    """

    PREFIX = "staging-"

    def __init__(self, table: Folder, load_time: datetime | None):
        super().__init__(
            table.spark,
            f"{table.path}/{self.PREFIX}{format_run_label(load_time) if load_time else uuid4().hex}",
        )

    def discard(self) -> None:
        self._files.delete(self._path, True)

    def discard_month(self, column: str, month: date) -> None:
        self._files.delete((self / f"{column}={month.isoformat()}")._path, True)


class ScratchTable(Folder):
    """A DataFrame written to a new scratch folder. Wrap its last use in a ``with`` block to delete the folder."""

    def __init__(self, rows: DataFrame, label: str):
        super().__init__(rows.sparkSession, new_scratch_path(rows.sparkSession, label))
        rows.write.parquet(self.path, compression="zstd")
        self.rows = self.spark.read.schema(rows.schema).parquet(self.path)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self._files.delete(self._path, True)
