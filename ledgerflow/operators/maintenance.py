"""Maintenance of stored fact tables: deduplicating row versions and auditing partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.errors import TableError
from ledgerflow.functions.dates import month_start
from ledgerflow.operators.keys import last_per_key
from ledgerflow.runtime import run_concurrently, materialize
from ledgerflow.sources.versioned import MonthlyTable
from ledgerflow.specs import LOADED_AT, MONTH, FactSpec


def deduplicate_versions(
    table: MonthlyTable,
    spec: FactSpec,
    key: Sequence[str] = (),
    newest_by: Sequence[str] = (LOADED_AT,),
) -> str:
    """Rewrite a table to keep only the latest version per ``key``, which defaults to its sort key.

    Only months with duplicate keys are staged, and they are published once the row count is verified. Returns
    "created" if the table did not exist, "unchanged" if it had no duplicates, and "migrated" otherwise.
    """
    if not table.exists():
        table.replace(table.empty())
        return "created"

    # Shuffle only key hashes to find the few candidate duplicates, then compare actual keys to rule out collisions.
    key = key or spec.sort_key
    key_hash = F.xxhash64(*key)
    dup_hashes = (
        table.read()
        .groupBy(key_hash.alias("_hash"))
        .count()
        .filter("count > 1")
        .select("_hash")
    )
    candidates = materialize(
        table.read().join(dup_hashes.hint("rebalance"), key_hash == F.col("_hash")),
        "versions",
    )
    months, dup_count = candidates.agg(
        F.collect_set(MONTH), F.count("*") - F.count_distinct(F.struct(*key))
    ).first()
    if not dup_count:
        return "unchanged"

    stored = table.read(months)
    unique_rows = stored.join(
        candidates.select("_hash"), key_hash == F.col("_hash"), "left_anti"
    )
    with table.stage(
        unique_rows.union(last_per_key(candidates.drop("_hash"), key, newest_by))
    ) as staging:
        staged_count, stored_count = run_concurrently(
            table.spark, staging.rows.count, stored.count
        )
        if staged_count != (expected_count := stored_count - dup_count):
            raise TableError(
                f"{spec.name} was staged with {staged_count} rows instead of {expected_count}"
            )
        table.publish(staging, months)
    return "migrated"


def count_misplaced_rows(table: MonthlyTable, spec: FactSpec) -> DataFrame:
    """Count all rows (``fact_rows``) and rows dated in another month (``misfiled_rows``) per ``partition_month``.

    Raises TableError if the table doesn't exist or isn't partitioned by month.
    """
    if not table.exists():
        raise TableError(f"{table.folder.path} has no month partitions")
    is_misplaced = ~month_start(spec.date_column).eqNullSafe(F.col(MONTH))
    return (
        table.read()
        .groupBy(F.col(MONTH).alias("partition_month"))
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(is_misplaced).alias("misfiled_rows"),
        )
    )
