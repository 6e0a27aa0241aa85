"""Restore id uniqueness and referential integrity in fact tables, so months blocked by existing rows can load again."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.catalog import FACTS
from ledgerflow.errors import TableError
from ledgerflow.functions.dates import in_months
from ledgerflow.operators.joins import is_orphan, lookup_parents
from ledgerflow.operators.keys import last_per_key
from ledgerflow.runtime import for_each_table, materialize
from ledgerflow.sources.versioned import MonthlyTable
from ledgerflow.specs import LOADED_AT, MONTH, FactSpec
from ledgerflow.warehouse.quarantine import SUPERSEDED
from ledgerflow.warehouse.store import Warehouse


def quarantined_rows_table(warehouse: Warehouse, spec: FactSpec) -> MonthlyTable:
    """Return a fact's quarantine table. Each row has a ``reason`` and the table version it was ``removed_in``."""
    columns = {**spec.stored_columns, "reason": "string", "removed_in": "int"}
    return MonthlyTable(
        warehouse.spark,
        f"{warehouse.folder.path}/{spec.name}_removed",
        columns,
        spec.sort_key,
    )


def repair_facts(warehouse: Warehouse) -> dict[str, int]:
    """Keep the latest row per id unless it is an orphan, and return the number of quarantined rows per table.

    Only month partitions with removed rows are overwritten. The repair is idempotent, even after a crash.
    """
    with warehouse.changing():
        return for_each_table(
            warehouse.spark, FACTS, lambda spec: _repair(warehouse, spec)
        )


def _repair(warehouse: Warehouse, spec: FactSpec) -> int:
    table = warehouse.table(spec.name)
    duplicate_ids = materialize(
        table.read().groupBy("id").count().filter("count > 1").select("id"),
        "repeated-ids",
    )
    # Materialize so that the nondeterministic ids used to distinguish exact duplicates stay stable.
    numbered = (
        table.read()
        .join(duplicate_ids, "id", "left_semi")
        .withColumn("copy_no", F.monotonically_increasing_id())
    )
    row_versions = materialize(numbered, "versions")
    order_columns = (
        LOADED_AT,
        "amount",
        "provider_id",
        spec.date_column,
        "player_id",
        "game_id",
        "currency",
    )
    latest = last_per_key(
        row_versions, ["id"], [name for name in order_columns if name in table.columns]
    )

    def deduplicate_and_flag_orphans(df: DataFrame) -> DataFrame:
        deduplicated = df.join(duplicate_ids, "id", "left_anti").unionByName(
            latest.drop("copy_no")
        )
        return lookup_parents(deduplicated, spec.foreign_keys, warehouse).select(
            *table.columns, _orphan_reason(spec)
        )

    superseded = row_versions.join(latest.select("copy_no"), "copy_no", "left_anti")
    orphans = deduplicate_and_flag_orphans(table.read()).filter("reason IS NOT NULL")
    removed = materialize(
        orphans.union(superseded.select(*table.columns, F.lit(SUPERSEDED))),
        "removed-rows",
    )
    removed_count, months = removed.agg(F.count("*"), F.collect_set(MONTH)).first()
    if not removed_count:
        _quarantine_rows(warehouse, spec, removed, None)
        return 0

    existing = table.read(months)
    with table.stage(
        deduplicate_and_flag_orphans(existing).filter(
            F.isnull("reason") & in_months(MONTH, months)
        )
    ) as staging:
        if (retained_count := staging.rows.count()) + removed_count != (
            original_count := existing.count()
        ):
            raise TableError(
                f"{spec.name} would keep {retained_count} and set aside {removed_count} of {original_count} rows"
            )
        _quarantine_rows(warehouse, spec, removed, staging.version)
        staging.add_note(repair=True)
        table.publish(staging, months)
    return removed_count


def _orphan_reason(spec: FactSpec) -> Column:
    return F.coalesce(
        *(F.when(is_orphan(key), f"no_{key.name}") for key in spec.foreign_keys)
    ).alias("reason")


def _quarantine_rows(
    warehouse: Warehouse, spec: FactSpec, removed: DataFrame, version: int | None
) -> None:
    """Add rows to the quarantine, and roll back rows quarantined by any repair that never committed."""
    table = warehouse.table(spec.name)
    quarantine = quarantined_rows_table(warehouse, spec)
    repair_versions = quarantine.read().agg(F.collect_set("removed_in")).first()[0]
    is_uncommitted = F.col("removed_in").isin(
        [v for v in repair_versions if not table.note(v).get("repair")]
    )
    affected_months = (
        quarantine.read()
        .filter(is_uncommitted)
        .select(MONTH)
        .union(removed.select(MONTH))
    )
    if months := affected_months.agg(F.collect_set(MONTH)).first()[0]:
        new_rows = removed.withColumn("removed_in", F.lit(version))
        quarantine.replace(
            quarantine.read(months).filter(~is_uncommitted).unionByName(new_rows),
            months,
        )
