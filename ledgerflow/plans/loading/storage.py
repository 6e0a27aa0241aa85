"""Jobs that write, scan, migrate and repair month-partitioned fact tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.catalog import BETS, FACTS
from ledgerflow.functions.dates import month_key
from ledgerflow.functions.money import CENTS_TYPE
from ledgerflow.runtime import new_scratch_path
from ledgerflow.sources.tables import FACT_COLUMNS, Tables, union_facts
from ledgerflow.specs import MONTH
from ledgerflow.warehouse.repair import quarantined_rows_table, repair_facts
from ledgerflow.warehouse.store import Warehouse
from ledgerflow.warehouse.upkeep import migrate_facts


def fact_partitioned_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact tables partitioned by month in sort-key order, and return control totals for the output."""
    warehouse = Warehouse(
        spark, output_dir or new_scratch_path(spark, "warehouse"), FACTS
    )
    warehouse.import_tables(Tables(spark, data_dir))
    return (
        union_facts(warehouse)
        .groupBy("fact", MONTH)
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.sum("amount").cast(CENTS_TYPE).alias("amount_sum"),
        )
    )


def fact_month_scan(
    spark: SparkSession,
    data_dir: str,
    month_keys: Sequence[int] = (202402, 202412, 202506, 202601),
) -> DataFrame:
    """Write the bets partitioned by month, then read only the partitions in ``month_keys`` (YYYYMM)."""
    table = Warehouse.working_copy(Tables(spark, data_dir), [BETS]).table(BETS.name)
    months = [date(*divmod(key, 100), 1) for key in month_keys]
    return table.read(months).select(
        month_key(MONTH).alias("month_key"), *BETS.stored_columns
    )


def migrate_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a working copy of the fact tables to the latest version of each row, and return the result."""
    warehouse = Warehouse.working_copy(Tables(spark, data_dir), FACTS)
    migrate_facts(warehouse)
    return union_facts(warehouse).select(*FACT_COLUMNS)


def repair_fact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine superseded and orphaned rows in a working copy, and return every row with its outcome."""
    warehouse = Warehouse.working_copy(Tables(spark, data_dir), FACTS)
    repair_facts(warehouse)
    quarantined = union_facts(
        {spec.name: quarantined_rows_table(warehouse, spec).read() for spec in FACTS}
    )
    return (
        union_facts(warehouse)
        .select(*FACT_COLUMNS, F.lit("kept").alias("outcome"))
        .union(quarantined.select(*FACT_COLUMNS, "reason"))
    )
