"""Read access to the tables in a data folder."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.catalog import FACTS, TABLES
from ledgerflow.errors import TableError
from ledgerflow.functions.dates import month_start
from ledgerflow.runtime import union_all
from ledgerflow.sources.folders import Folder
from ledgerflow.sources.versioned import MonthlyTable, SnapshotTable
from ledgerflow.specs import MONTH, FactSpec, TableSpec, to_ddl

# The common schema of the three fact tables.
FACT_COLUMNS = (
    "fact",
    "id",
    "player_id",
    "event_date",
    "provider_id",
    "game_id",
    "amount",
    "currency",
    "loaded_at",
)
# Ids are unique only within a table, so the key includes the table name.
FACT_KEY = ["id", "fact"]
# Value columns that can differ between two versions of the same id.
FACT_VALUES = (
    "player_id",
    "event_date",
    "provider_id",
    "amount",
    "currency",
    "game_id",
)


class TableSource(Protocol):
    """Table lookup by name, implemented by a data folder, a warehouse or a plain dict of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class Tables:
    """The tables stored in a data folder, which is either an export or a warehouse.

    An export stores each table as ``<name>.parquet``; a warehouse stores it as a versioned table ``<name>``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Folder(spark, data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        if table := self.versioned(name):
            return table.read()
        return self.spark.read.schema(to_ddl(TABLES[name].stored_columns)).parquet(
            export_path(self.folder.path, name)
        )

    def versioned(self, name: str) -> SnapshotTable | MonthlyTable | None:
        """Return the versioned table, or None if the table is stored as an export."""
        if Folder(self.spark, export_path(self.folder.path, name)).exists():
            return None
        table = versioned_table(self.folder, TABLES[name])
        if not table.exists():
            raise TableError(f"{self.folder.path} has no table {name}")
        return table


def export_path(data_dir: str, name: str) -> str:
    """Return the path of an exported table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def versioned_table(warehouse: Folder, spec: TableSpec) -> SnapshotTable | MonthlyTable:
    """Return the warehouse table for a spec: a MonthlyTable for facts, a SnapshotTable for dimensions."""
    path = f"{warehouse.path}/{spec.name}"
    if isinstance(spec, FactSpec):
        return MonthlyTable(warehouse.spark, path, spec.stored_columns, spec.sort_key)
    return SnapshotTable(warehouse.spark, path, spec.stored_columns)


def with_event_month(df: DataFrame, spec: FactSpec) -> DataFrame:
    """Add ``event_month`` if it is missing. An existing column is kept to preserve partition pruning."""
    return (
        df
        if MONTH in df.columns
        else df.withColumn(MONTH, month_start(spec.date_column))
    )


def to_common_schema(df: DataFrame, spec: FactSpec) -> DataFrame:
    """Add ``fact`` (the table name) and ``event_month``, and rename the date column to ``event_date``."""
    tagged_df = with_event_month(df, spec).withColumn("fact", F.lit(spec.name))
    return tagged_df.withColumnRenamed(spec.date_column, "event_date")


def to_table_schema(df: DataFrame, spec: FactSpec) -> DataFrame:
    """Reverse ``to_common_schema``: filter to one fact table and restore its date column name."""
    return df.filter(F.col("fact") == spec.name).withColumnRenamed(
        "event_date", spec.date_column
    )


def union_facts(tables: TableSource, *specs: FactSpec) -> DataFrame:
    """Union the given fact tables (all three by default) in the common schema."""
    return union_all(
        to_common_schema(tables[spec.name], spec) for spec in specs or FACTS
    )
