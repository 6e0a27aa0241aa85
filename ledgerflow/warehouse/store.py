"""A warehouse of versioned tables under one folder, with support for loading typed batches."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.catalog import TABLES
from ledgerflow.errors import TableError
from ledgerflow.functions.dates import resolve_load_time
from ledgerflow.operators.constraints import validate_batch
from ledgerflow.operators.dimensions import DimensionUpsertResult, upsert
from ledgerflow.operators.facts import FactMergeResult, merge_batch
from ledgerflow.runtime import for_each_table, new_scratch_path
from ledgerflow.sources.folders import Folder
from ledgerflow.sources.tables import (
    Tables,
    TableSource,
    versioned_table,
    with_event_month,
)
from ledgerflow.sources.versioned import MonthlyTable, SnapshotTable
from ledgerflow.specs import FactSpec, TableSpec
from ledgerflow.warehouse.summary_view import refresh_summary_view

WriteResult = DimensionUpsertResult | FactMergeResult


class Warehouse:
    """A set of tables stored under one folder, defaulting to the seven catalog tables.

    ``outside`` supplies parent tables that are stored externally, such as in a database.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        specs: Iterable[TableSpec] = TABLES.values(),
        outside: TableSource | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.specs = {spec.name: spec for spec in specs}
        self._outside = outside
        self._tables = {
            name: versioned_table(self.folder, spec)
            for name, spec in self.specs.items()
        }

    @classmethod
    def working_copy(
        cls, source: Tables, specs: Iterable[TableSpec] = TABLES.values()
    ) -> "Warehouse":
        """Create a scratch warehouse from the selected source tables, without ever modifying the source.

        Versioned tables are copy-on-write: only the data a load replaces is written. Exported tables are imported.
        """
        warehouse = cls(
            source.spark,
            new_scratch_path(source.spark, "warehouse"),
            specs,
            outside=source,
        )

        def initialize_table(spec: TableSpec) -> None:
            if source_table := source.versioned(spec.name):
                warehouse.table(spec.name).branch_from(source_table)
            else:
                warehouse._import(source, spec)

        for_each_table(source.spark, warehouse.specs.values(), initialize_table)
        return warehouse

    def __getitem__(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        if name in self._tables:
            return self._tables[name].read()
        if self._outside is None:
            raise TableError(f"the warehouse has no table {name}")
        return self._outside[name]

    def table(self, name: str) -> SnapshotTable | MonthlyTable:
        return self._tables[name]

    def import_tables(self, source: TableSource) -> None:
        """Create or overwrite every table with the source rows as is, without validation."""
        with self.changing():
            for_each_table(
                self.spark, self.specs.values(), partial(self._import, source)
            )

    @contextmanager
    def changing(self) -> Iterator[None]:
        """Wrap table writes and refresh the session's summary view of this warehouse on exit."""
        try:
            yield
        finally:
            refresh_summary_view(self.folder)

    def load(
        self, name: str, batch_df: DataFrame, loaded_at: datetime | None = None
    ) -> WriteResult:
        """Validate a typed batch and merge it into a table, creating the table if needed.

        The batch is read several times, so cache it if it is expensive to compute.
        """
        validate_batch(batch_df, self.specs[name])
        with self.changing():
            return self.merge(name, batch_df, loaded_at)

    def merge(
        self,
        name: str,
        batch_df: DataFrame,
        loaded_at: datetime | None = None,
        before_publish: Callable[[], None] = lambda: None,
    ) -> WriteResult:
        """Merge an already validated batch. ``before_publish`` runs after the data is staged and checked."""
        spec = self.specs[name]
        merge_fn = merge_batch if isinstance(spec, FactSpec) else upsert
        return merge_fn(
            self.table(name),
            spec,
            batch_df,
            self,
            resolve_load_time(loaded_at),
            before_publish,
        )

    def _import(self, source: TableSource, spec: TableSpec) -> None:
        df = source[spec.name]
        self.table(spec.name).replace(
            with_event_month(df, spec) if isinstance(spec, FactSpec) else df
        )
