"""Idempotent migrations and audits across all tables of a warehouse."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.catalog import DIMENSIONS, FACTS
from ledgerflow.functions.dates import resolve_load_time
from ledgerflow.operators.dimensions import add_audit_columns
from ledgerflow.operators.maintenance import deduplicate_versions, count_misplaced_rows
from ledgerflow.runtime import for_each_table, union_all
from ledgerflow.specs import LOADED_AT, UPDATED_AT, DimensionSpec, FactSpec
from ledgerflow.warehouse.quarantine import fact_quarantine
from ledgerflow.warehouse.repair import quarantined_rows_table
from ledgerflow.warehouse.report import REPORT, earlier_reports
from ledgerflow.warehouse.store import Warehouse
from ledgerflow.warehouse.summary import summary_table

log = logging.getLogger(__name__)

# Deduplication keeps the most recently loaded version of a fact, breaking ties by highest amount, then provider ID.
VERSION_ORDER = (LOADED_AT, "amount", "provider_id")


def migrate_facts(warehouse: Warehouse) -> dict[str, str]:
    """Deduplicate fact row versions and return each table's status: created, unchanged or migrated."""

    def migrate_table(spec: FactSpec) -> str:
        return deduplicate_versions(
            warehouse.table(spec.name), spec, newest_by=VERSION_ORDER
        )

    with warehouse.changing():
        results = for_each_table(warehouse.spark, FACTS, migrate_table)
    log.info("fact migration: %s", results)
    return results


def migrate_dimensions(
    warehouse: Warehouse, now: datetime | None = None
) -> dict[str, list[str]]:
    """Add missing audit columns to dimensions with a legacy schema and return the columns added to each table."""
    now = resolve_load_time(now)

    def migrate_table(spec: DimensionSpec) -> list[str]:
        return add_audit_columns(warehouse.table(spec.name), now)

    results = for_each_table(warehouse.spark, DIMENSIONS, migrate_table)
    log.info("audit columns added: %s", results)
    return results


def get_audit_timestamps(warehouse: Warehouse) -> DataFrame:
    """Return the first load and last update time of each dimension row, keyed by ``table_name`` and ``row_key``."""
    return union_all(
        warehouse[spec.name].select(
            F.lit(spec.name).alias("table_name"),
            F.concat_ws(":", *spec.key).alias("row_key"),
            LOADED_AT,
            UPDATED_AT,
        )
        for spec in DIMENSIONS
    )


def audit_layout(warehouse: Warehouse) -> DataFrame:
    """Check that every fact is in the partition for its event month; ``layout_ok`` is the table-level result."""
    partitions_df = union_all(
        count_misplaced_rows(warehouse.table(spec.name), spec).select(
            F.lit(spec.name).alias("fact"), "*"
        )
        for spec in FACTS
    )
    return partitions_df.withColumn(
        "layout_ok", F.max("misfiled_rows").over(Window.partitionBy("fact")) == 0
    )


def superseded_paths(warehouse: Warehouse) -> list[str]:
    """List the folders of superseded versions and orphaned staging data. Deletion is left to a retention policy."""
    spark = warehouse.spark
    folder = warehouse.folder.path
    tables = [
        *map(warehouse.table, warehouse.specs),
        summary_table(spark, folder),
        fact_quarantine(warehouse).table,
    ]
    tables += [quarantined_rows_table(warehouse, spec) for spec in FACTS]
    paths = [path for table in tables for path in table.superseded_paths()]
    return paths + earlier_reports(spark, f"{folder}/{REPORT}")
