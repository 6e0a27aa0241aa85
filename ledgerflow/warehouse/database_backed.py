"""Table source that combines players and exchange rates in a relational database with file-based fact tables."""

from contextlib import AbstractContextManager, nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.catalog import EXCHANGE_RATES, PLAYERS
from ledgerflow.functions.dates import resolve_load_time
from ledgerflow.operators.dimensions import DimensionUpsertResult, prepare_upsert
from ledgerflow.sources.database import Database
from ledgerflow.sources.tables import Tables, TableSource

_DATABASE_SPECS = {spec.name: spec for spec in (PLAYERS, EXCHANGE_RATES)}


class DatabaseTables:
    """A table source that reads and writes players and rates in a database and reads other tables from ``fallback``."""

    def __init__(self, spark: SparkSession, database: Database, fallback: TableSource):
        self.spark = spark
        self.database = database
        self._others = fallback

    def __getitem__(self, name: str) -> DataFrame:
        """Return the named table. Database tables are re-read by every Spark job."""
        return (
            self.database.read(self.spark, _DATABASE_SPECS[name])
            if name in _DATABASE_SPECS
            else self._others[name]
        )

    def create_missing(self) -> "DatabaseTables":
        """Create any missing database tables and populate them from the fallback source."""
        for name, spec in _DATABASE_SPECS.items():
            if not self.database.has_table(self.spark, name):
                self.database.export(self._others[name], spec)
        return self

    def merge(
        self, name: str, batch: DataFrame, loaded_at: datetime | None = None
    ) -> DimensionUpsertResult:
        """Atomically upsert the new and changed rows of a validated batch."""
        changes, result = prepare_upsert(
            batch, self[name], _DATABASE_SPECS[name], self, resolve_load_time(loaded_at)
        )
        if result.inserted_rows or result.updated_rows:
            self.database.merge(changes, _DATABASE_SPECS[name])
        return result

    def changing(self) -> AbstractContextManager[None]:
        """Return a no-op context manager, since views over database tables need no refresh."""
        return nullcontext()


def reporting_tables(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> TableSource:
    """Return the tables in ``data_dir``, with players and rates from the given or configured database, if any."""
    tables = Tables(spark, data_dir)
    database = database or Database.configured(spark)
    return DatabaseTables(spark, database, tables) if database else tables
